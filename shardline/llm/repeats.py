"""Long passages that occur more than once in a corpus, found in suffix order and cut out.

A suffix that agrees with another for `length` bytes starts a repeated string. In suffix order, equal beginnings
stand together, ordered by position: the nearest smaller position is the entry above, the next one below. So
the longest previous factor reaches `length` where an entry above agrees that far.

The order of all suffixes of a corpus doesn't fit a task. It is built in parts that can't miss a match:

- Every string of `length` bytes has one anchor, the 64-byte piece in it with the smallest hash. Equal strings
  have equal anchors. All strings that share one occurrence of an anchor form a stretch of text.
- Stretches are compared by hash first. What an equal stretch covers is repeated, whatever the number of copies.
- Only stretches that share an anchor but differ go on, one of each kind, to a suffix order of their own.
  An anchor with very many kinds is split further, by the hash of each single string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.words import NULL_KEY, key_column, mix, powers, slices
from shardline.session import scratch_path
from shardline.sources.tables import read_table

LENGTH = 200
ANCHOR_BYTES = 64
PIECE_BYTES = 1 << 16
PART_STRETCHES = 4_096
MOST_KINDS = 16_384

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 20
_KEY = ["doc_id", "text_key"]


def _running(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def _between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def stretches_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, stretch hash, and the first and last string start of each stretch of some bytes."""
    count = len(data) - length + 1
    sums = _running(data)
    starts = np.arange(len(data) - ANCHOR_BYTES + 1)
    anchors = _between(sums, starts, starts + ANCHOR_BYTES)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (anchors & ~low) | starts.astype(np.uint64)
    width, reach = length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach:width - reach + count])
    place = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.r_[first[1:], count] - 1
    return anchors[place[first]], _between(sums, first, last + length), first, last


def stretch_table(docs: DataFrame, length: int) -> DataFrame:
    """anchor, kind, first and last for every stretch of every text; long texts are taken in overlapping pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            text_keys = batch.column("text_key").to_numpy()
            whole = next(slices([batch], "doc_id", "text", batch.nbytes + 1), None)
            for row in range(batch.num_rows):
                data = whole.data[whole.starts[row]:whole.starts[row + 1]]
                for offset in range(0, len(data) - length + 1, PIECE_BYTES):
                    anchor, kind, first, last = stretches_of(data[offset:offset + PIECE_BYTES + length - 1], length)
                    out.append((anchor.view(np.int64), kind.view(np.int64), first + offset, last + offset, np.full(len(first), whole.keys[row]), np.full(len(first), text_keys[row])))
            if out:
                names = ("anchor", "kind", "first", "last", *_KEY)
                yield pa.record_batch({name: pa.array(np.concatenate(column), pa.int64()) for name, column in zip(names, zip(*out, strict=True), strict=True)})

    return docs.mapInArrow(run, "anchor long, kind long, first long, last long, doc_id long, text_key long")


def _cut_out(wanted: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The bytes of some stretches, by way of their documents."""
    lists = wanted.groupBy(_KEY).agg(F.collect_list(F.struct("anchor", "first", "last", "copies")).alias("stretches"))
    one = F.explode("stretches").alias("s")
    data = F.substring(F.col("data"), (F.col("s.first") + 1).cast("int"), (F.col("s.last") - F.col("s.first") + length).cast("int"))
    return docs.join(lists.hint("shuffle_hash"), _KEY).select(*_KEY, F.col("text").cast("binary").alias("data"), one).select(*_KEY, "s.anchor", "s.first", "s.copies", data.alias("data"))


def suffix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix by its first `length` bytes, by doubling from 8; past the end count zeros."""
    padded = np.concatenate([data, np.zeros(length + 8, dtype=np.uint8)])
    key = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(data)]
    rank, reach = np.unique(key, return_inverse=True)[1].astype(np.int64), 8
    while reach < length:
        step = min(reach, length - reach)
        further = np.zeros_like(rank)
        further[:len(rank) - step] = rank[step:] + 1
        rank, reach = np.unique(rank * (len(rank) + 1) + further, return_inverse=True)[1], reach + step
    return rank


def _repeated_in_part(table: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """String starts of some stretches that repeat another, as ranges within their documents."""
    table = table.sort_by([(name, "ascending") for name in (*_KEY, "first")])
    pieces = [value.as_buffer() for value in table.column("data").combine_chunks()]
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([piece.size for piece in pieces])
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    rank = suffix_classes(data, length)[begin[owner] + offset]
    order = np.argsort(rank, kind="stable")
    same = rank[order][1:] == rank[order][:-1]
    above, below = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    above[order[1:]], below[order[:-1]] = same, same
    copies = table.column("copies").to_numpy()
    repeated = above if keep_first else (above | below) & (copies[owner] == 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)) | np.r_[False, (np.diff(owner) > 0) & repeated[1:] & repeated[:-1], False])
    cut = np.unique(np.r_[edges, 0, len(repeated)])
    low, high = cut[:-1], cut[1:] - 1
    low, high = low[repeated[low]], high[repeated[low]]
    first = table.column("first").to_numpy()
    return pa.table({name: table.column(name).to_numpy()[owner[low]] for name in _KEY} | {"first": first[owner[low]] + offset[low], "last": first[owner[high]] + offset[high]})


def _single_strings(stretches: DataFrame, length: int) -> DataFrame:
    """Each string of some stretches by its hash, for anchors with more kinds than a task should hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column("data")[row].as_buffer(), dtype=np.uint8)
                start = np.arange(len(data) - length + 1)
                sums = _running(data)
                here = {name: np.full(len(start), batch.column(name)[row].as_py()) for name in (*_KEY, "copies")}
                yield pa.record_batch({"h1": _between(sums, start, start + length).view(np.int64), "h2": _between(sums, start, start + length // 2).view(np.int64),
                                       "first": start + batch.column("first")[row].as_py(), **here})

    return stretches.mapInArrow(run, "h1 long, h2 long, first long, doc_id long, text_key long, copies long")


def repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """doc_id, text_key, first, last: ranges of positions where a string of `length` bytes starts that occurs elsewhere.

    `docs` has doc_id, text and text_key, a hash of the text. With `keep_first`, only strings that occurred
    before count, in the order of doc_id and position.
    """
    spark, kind, path = docs.sparkSession, Window.partitionBy("anchor", "kind"), scratch_path(docs.sparkSession, "stretches")
    stretch_table(docs, length).repartition("anchor") \
        .withColumn("copies", F.count("*").over(kind)).withColumn("turn", F.row_number().over(kind.orderBy(*_KEY, "first"))) \
        .withColumn("kinds", F.sum(F.when(F.col("turn") == 1, 1)).over(Window.partitionBy("anchor"))) \
        .where("copies > 1 or kinds > 1").drop("kind").write.parquet(path)
    found = spark.read.parquet(path)
    whole = found.where("copies > 1 and turn > 1" if keep_first else "copies > 1").select(*_KEY, "first", "last")
    differing = found.where(f"kinds > 1 and turn = 1 and kinds <= {MOST_KINDS}")
    parts = max(1, differing.count() // PART_STRETCHES)
    apart = _cut_out(differing, docs, length).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part")).applyInArrow(
        lambda rows: _repeated_in_part(rows, length, keep_first), "doc_id long, text_key long, first long, last long")
    result = whole.union(apart)
    crowded = found.where(f"kinds > {MOST_KINDS}")
    if not crowded.isEmpty():
        string = Window.partitionBy("h1", "h2")
        singles = _single_strings(_cut_out(crowded.where("turn = 1"), docs, length), length)
        again = (F.row_number().over(string.orderBy(*_KEY, "first")) > 1) if keep_first else (F.count("*").over(string) > 1) & (F.col("copies") == 1)
        result = result.union(singles.withColumn("again", again).where("again").select(*_KEY, "first", F.col("first").alias("last")))
    return result


def _removal(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, firsts, lasts in zip(*(batch.column(name) for name in ("text", "firsts", "lasts")), strict=True):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8) if text.is_valid else np.zeros(0, dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if firsts.is_valid:
                np.add.at(change, np.asarray(firsts.values), 1)
                np.add.at(change, np.asarray(lasts.values) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch({"doc_id": key_column(batch.column("doc_id").to_numpy())} | {name: pa.array([row[k] for row in rows], kinds[k]) for k, name in enumerate(("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"))})


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """For each row of `docs`: n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept, the bytes left.

    Every byte of a repeated string goes; with `keep_first`, the first occurrence stays. Strings are judged on
    the texts as given and don't cross documents. A null text is an empty one. Cuts may fall inside a
    character, so what is left is binary.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY)).alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    ranges = repeated_strings(docs, length, keep_first).groupBy(_KEY).agg(F.collect_list(F.struct("first", "last")).alias("r")) \
        .select(*_KEY, F.col("r.first").alias("firsts"), F.col("r.last").alias("lasts"))
    return docs.join(ranges.hint("shuffle_hash"), _KEY, "left").select("doc_id", "text", "firsts", "lasts").mapInArrow(
        lambda batches: _removal(batches, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that occur elsewhere."""
    return remove_repeats(read_table(spark, base_dir, "documents")).drop("kept")
