"""Vectors as short codes: each of 16 equal parts becomes the number of its nearest codebook entry.

Components are first rounded down to whole 256ths, and all that follows is exact integer work, so codes don't
depend on how rows are spread over tasks.

Codebooks are fitted on all vectors, by Lloyd's rounds over blocks that are built once. A task sorts the parts
of a few thousand vectors along a Hilbert curve, so that neighbours in space share a flat block, and stores
the smallest box around each block with its sum. In a round, the distances from the box to the entries tell
which entries can be nearest to any part of the block. Where only one is left, the stored sum stands for the
whole block; elsewhere the parts are compared with the entries on the shortlist. Tasks return sums per entry,
so no round shuffles more than a few thousand numbers a task, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.session import cut_lineage, scratch_path
from shardline.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS_A_UNIT = 256
LARGEST = 1 << 17  # components beyond this size count as this size
CHUNK_VECTORS, BLOCK_PARTS = 4_096, 128


def curve_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points (n, dimensions) along a Hilbert curve; of many dimensions, the first 64 count."""
    axes = (points - points.min(axis=0)).astype(np.uint64).T[:64].copy()
    bits = max(1, 64 // max(1, len(axes)))
    axes >>= np.uint64(max(0, int(axes.max(initial=0)).bit_length() - bits))
    for level in range(bits - 1, 0, -1):
        top, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in axes:
            high = (axis & top) != 0
            swap = np.where(high, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros(len(points), dtype=np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    place = np.zeros(len(points), dtype=np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << np.uint64(1)) | (((axis ^ turn) >> np.uint64(level)) & np.uint64(1))
    return np.argsort(place, kind="stable")


@dataclass
class Blocks:
    """The parts of some vectors at one position in curve order, with the box and the sum of each block."""

    order: np.ndarray
    parts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, parts: np.ndarray) -> Blocks:
        order = curve_order(parts)
        ordered = parts[order]
        first = np.arange(0, len(parts), BLOCK_PARTS)
        return cls(order.astype(np.int32), ordered.astype(np.int32), np.minimum.reduceat(ordered, first).astype(np.int32),
                   np.maximum.reduceat(ordered, first).astype(np.int32), np.add.reduceat(ordered, first))

    def fields(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in vars(self).items()}

    @classmethod
    def read(cls, stored: dict[str, bytes], width: int) -> Blocks:
        def table(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(stored[name], dtype=kind).reshape(-1, width).astype(np.int64)
        return cls(np.frombuffer(stored["order"], dtype=np.int32), table("parts", np.int32), table("low", np.int32), table("high", np.int32), table("total", np.int64))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """(block, entry): whether the entry can be the nearest one to some point of the block's box."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray | None]]:
        """Per block: its first and last part, the entries on its shortlist, and which of them each part takes.

        The last is None where the whole block takes the only one. Of equally near entries, the first counts.
        """
        for block, possible in enumerate(self.shortlists(entries)):
            first, listed = block * BLOCK_PARTS, np.flatnonzero(possible)
            parts = self.parts[first : first + BLOCK_PARTS]
            yield first, first + len(parts), listed, None if len(listed) == 1 else squares(parts, entries[listed]).argmin(axis=1)

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts each entry takes, and their sum."""
        count, total = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
        for block, (first, last, listed, taken) in enumerate(self.assign(entries)):
            if taken is None:
                count[listed] += last - first
                total[listed] += self.total[block]
            else:
                np.add.at(count, listed[taken], 1)
                np.add.at(total, listed[taken], self.parts[first:last])
        return count, total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each vector's part and its squared distance, in the order of the vectors."""
        code, error = np.zeros(len(self.order), dtype=np.int64), np.zeros(len(self.order), dtype=np.int64)
        for first, last, listed, taken in self.assign(entries):
            found = listed[taken] if taken is not None else np.repeat(listed, last - first)
            code[self.order[first:last]] = found
            error[self.order[first:last]] = ((self.parts[first:last] - entries[found]) ** 2).sum(axis=1)
        return code, error


def squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all parts and entries, one component at a time."""
    out = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for k in range(parts.shape[1]):
        out += (parts[:, k, None] - entries[None, :, k]) ** 2
    return out


def whole_steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as integers, filled up with zeros to PARTS parts of `width`."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.asarray(vectors.flatten(), dtype=np.float64)
    out = np.zeros((len(lengths), PARTS * width), dtype=np.int64)
    out[np.arange(PARTS * width) < lengths[:, None]] = np.floor(np.clip(values, -LARGEST, LARGEST) * STEPS_A_UNIT)
    return out


_BLOCKS = "array<struct<`order`: binary, parts: binary, low: binary, high: binary, total: binary>>"


def build_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Rows of up to CHUNK_VECTORS vectors: the lists vec_id and label, and the blocks of each part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK_VECTORS):
                rows = batch.slice(first, CHUNK_VECTORS)
                points = whole_steps(rows.column("embedding"), width)
                blocks = [Blocks.build(points[:, k * width : (k + 1) * width]).fields() for k in range(PARTS)]
                ends = pa.array([0, rows.num_rows], pa.int32())
                yield pa.record_batch({
                    "vec_id": pa.ListArray.from_arrays(ends, rows.column("vec_id").cast(pa.int64())), "label": pa.ListArray.from_arrays(ends, rows.column("label")),
                    "blocks": pa.array([blocks], pa.list_(pa.struct([(name, pa.binary()) for name in blocks[0]])))})
    return vectors.select("vec_id", "label", "embedding").mapInArrow(build, f"vec_id array<long>, label array<{vectors.schema["label"].dataType.simpleString()}>, blocks {_BLOCKS}")


def _each_chunk(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[Blocks]]]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1), [Blocks.read(stored, width) for stored in batch.column("blocks")[at].as_py()]


def refit(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace every entry by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), dtype=np.int64), np.zeros_like(codebooks)
        for _, chunk in _each_chunk(batches, width):
            for part, found in enumerate(chunk):
                more = found.sums(codebooks[part])
                count[part] += more[0]
                total[part] += more[1]
        used = np.flatnonzero(np.repeat(count, width))
        yield pa.record_batch({"at": pa.array(used), "n": pa.array(np.repeat(count, width)[used]), "total": pa.array(total.ravel()[used])})
    sums = blocks.select("blocks").mapInArrow(add_up, "at long, n long, total long").groupBy("at").agg(F.sum("n"), F.sum("total"))
    fitted = codebooks.ravel().copy()
    for at, count, total in sums.collect():  # one row for each component of the codebooks
        fitted[at] = total // count
    return fitted.reshape(codebooks.shape)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits a part) and error, the squared distance to the entries."""
    width = codebooks.shape[2]
    label = blocks.schema["label"].dataType.elementType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _each_chunk(batches, width):
            found = [part.codes(entries) for part, entries in zip(chunk, codebooks)]
            digits = np.stack([code for code, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            yield pa.record_batch({
                "vec_id": row.column("vec_id").flatten(), "label": row.column("label").flatten(),
                "code": pa.array([digits[at : at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)], pa.string()),
                "error": pa.array(sum(error for _, error in found))})
    return blocks.mapInArrow(look_up, f"vec_id long, label {label}, code string, error long")


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows of `vectors` (vec_id, embedding, label), and the codebooks (part, entry, component).

    Rows whose vector is null or holds null or non-finite components are left out. Vectors shorter than the
    longest count as filled up with zeros, and so does a length that isn't a multiple of PARTS. Repeated rows
    are encoded each. The codebooks start from the ENTRIES smallest vec_ids, null ids last; with fewer
    vectors they have fewer entries.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").where(F.col("embedding").isNotNull() & finite)
    width = max(1, -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS))
    path = scratch_path(vectors.sparkSession, "vector-blocks")
    build_blocks(kept, width).write.parquet(path)
    blocks = vectors.sparkSession.read.parquet(path)
    first = [row.embedding for row in kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()]
    codebooks = whole_steps(pa.array(first, pa.list_(pa.float64())), width).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    for _ in range(ROUNDS if first else 0):
        codebooks = refit(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of each label and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, base_dir, "embeddings"))
    codes = cut_lineage(codes)
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
