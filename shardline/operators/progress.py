"""Reader progress: compaction of commit logs and positions per consumer and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions.sequence import seq_key

COMMIT_ID = ["consumer", "stream_arn", "shard_id", "commit_no"]
SHARD_OF_CONSUMER = ["consumer", "stream_arn", "shard_id"]


def distinct_commits(progress: DataFrame) -> DataFrame:
    """Commits once each: a replayed commit repeats its row exactly."""
    return progress.dropDuplicates(COMMIT_ID)


def compact_progress(progress: DataFrame) -> DataFrame:
    """One current row per (consumer, stream_arn, shard_id).

    ``position`` is the numerically largest valid last sequence number over
    the commits (null if none), ``position_key`` its padded key; commit_no,
    drained and committed_at come from the highest commit; n_records sums all
    commits.
    """
    commits = distinct_commits(progress)
    agg = commits.groupBy(*SHARD_OF_CONSUMER).agg(
        F.max(F.struct("commit_no", "drained", "committed_at")).alias("_cur"),
        F.max(F.when(seq_key("last_sequence_number").isNotNull(),
                     F.struct(seq_key("last_sequence_number").alias("k"), F.col("last_sequence_number").alias("v"))))
        .alias("_pos"),
        F.sum("n_records").alias("n_records"))
    return agg.select(*SHARD_OF_CONSUMER, F.col("_cur.commit_no").alias("commit_no"),
                      F.col("_pos.v").alias("position"), F.col("_pos.k").alias("position_key"),
                      F.col("n_records").cast("bigint").alias("n_records"),
                      F.col("_cur.drained").alias("drained"), F.col("_cur.committed_at").alias("committed_at"))


def next_commits(resumed: DataFrame, compacted: DataFrame, open_shards: DataFrame, committed_at) -> DataFrame:
    """New progress rows after a resumed read: one commit per shard read, continuing commit numbers.

    ``resumed`` holds (consumer, stream_arn, shard_id, seq_key) of the records
    read; ``open_shards`` holds (stream_arn, shard_id, is_open).  A closed
    shard read to its end is drained.
    """
    read = resumed.groupBy(*SHARD_OF_CONSUMER).agg(F.max(F.struct("seq_key", "sequence_number")).alias("_last"),
                                                   F.count(F.lit(1)).alias("n_records"))
    return (read.join(compacted.select(*SHARD_OF_CONSUMER, "commit_no"), on=SHARD_OF_CONSUMER, how="left")
            .join(open_shards, on=["stream_arn", "shard_id"], how="left")
            .select("consumer", "stream_arn", "shard_id",
                    (F.coalesce("commit_no", F.lit(0)) + 1).cast("int").alias("commit_no"),
                    F.col("_last.sequence_number").alias("last_sequence_number"),
                    F.col("n_records").cast("bigint").alias("n_records"),
                    (~F.coalesce("is_open", F.lit(True))).alias("drained"),
                    F.lit(committed_at).cast("timestamp").alias("committed_at")))
