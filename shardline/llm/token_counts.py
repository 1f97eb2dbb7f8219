"""Token counts of whole texts, without keeping the tokens.

A count-only Viterbi pass: the automaton of the vocabulary lists the pieces ending at each character, and
dynamic programming carries the best score and the number of pieces on that path (see `pieces`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardline.llm.pieces import Vocabulary, default_model, shared_segmenter
from shardline.sources.tables import read_table


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_chars (code points) and n_tokens of each text; a null or empty one has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared_segmenter(vocabulary, 1)
        for batch in batches:
            sizes = [(len(text), segmenter.count(text)) for text in (t.as_py() or "" for t in batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64())} | {
                name: pa.array([s[k] for s in sizes], pa.int64()) for k, name in enumerate(("n_chars", "n_tokens"))})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_chars long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every document's tokens in the 32,000-piece vocabulary."""
    return count_tokens(read_table(spark, base_dir, "documents"), Vocabulary.load(default_model()))
