"""Texts as piece ids and back, with the n best segmentations of each text.

Forward Viterbi scores serve as exact estimates for a backward A-star search over the pieces of each word
(see `pieces`); the text's best segmentations are put together from those of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shardline.llm.pieces import Vocabulary, default_model, shared_segmenter
from shardline.sources.tables import read_table

BEST = 2
PORTION_BYTES = 1 << 20


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about a megabyte of text each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(size // PORTION_BYTES)) + 1).tolist(), batch.num_rows]
    for first, end in zip(cuts, cuts[1:]):
        if first < end:
            yield batch.slice(first, end - first)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, best: int = BEST) -> DataFrame:
    """doc_id, n_pieces, `segmentations`: up to `best` pairs of score and ids, the best first; and `restored`.

    `restored` says whether the best ids decode to the very text. Fewer segmentations come back where a text has
    no more. A null or empty text has one, without ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared_segmenter(vocabulary, best)
        for batch in batches:
            for rows in _portions(batch):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                owner, scores, ends, flat = segmenter.encode_all(texts)
                ids = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(flat))
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
                first = ids.take(pa.array(offsets[:-1]))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").cast(pa.int64()),
                    "n_pieces": pc.list_value_length(first).cast(pa.int64()),
                    "segmentations": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(scores), ids], ["score", "ids"])),
                    "restored": pa.array([text == back for text, back in zip(texts, segmenter.decode_all(first))], pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces long, segmentations array<struct<score: double, ids: array<int>>>, restored boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and text of rows with doc_id and ids; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared_segmenter(vocabulary, 1)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "text": pa.array(segmenter.decode_all(batch.column("ids")), pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece vocabulary, keeping the two best segmentations, and decode it again."""
    return encode_documents(read_table(spark, base_dir, "documents"), Vocabulary.load(default_model()))


def encode_corpus(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents that a corpus has kept; the tables of `base_dir` aren't needed."""
    return encode_documents(docs, Vocabulary.load(default_model()))
