"""From crawled documents to the token ids that a language model is trained on.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, with their columns; the last one
returns token ids. A stage's result is written before the next one reads it, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardline.llm import decontamination, ngram_join, segmentation, surrogates, toxicity
from shardline.session import scratch_path
from shardline.sources.tables import read_table

STAGES = [
    ("drop toxic documents", toxicity.keep_harmless),
    ("keep one of each group of near copies", ngram_join.keep_one_of_each),
    ("drop documents with benchmark passages", decontamination.drop_contaminated),
    ("replace personal data", surrogates.mask_documents),
    ("encode as token ids", segmentation.encode_corpus),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a base folder."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
