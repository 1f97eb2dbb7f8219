"""Jobs over consumers' progress commits: checkpoints, lag, drain state and resumption."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.functions.sequence import seq_key
from shardline.operators.ordering import number_rows
from shardline.operators.ranges import interval_join
from shardline.operators.progress import (SHARD_OF_CONSUMER, compact_progress, distinct_commits,
                                          next_commits)
from shardline.operators.reads import listed_shards, replay_order
from shardline.operators.records import positioned
from shardline.session import scratch_path
from shardline.sources.sinks import VersionedTable
from shardline.sources.tables import Tables


def write_checkpoint_table(spark: SparkSession, compacted: DataFrame, root: str) -> DataFrame:
    """Commit the compacted progress as a new version of the checkpoint table at ``root``."""
    path = VersionedTable(spark, root).commit(compacted)
    return spark.read.parquet(path)


def progress_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The progress log compacted to one current row per consumer and shard, written as a checkpoint table."""
    compacted = compact_progress(Tables(spark, base_dir).reader_progress).drop("position_key")
    return write_checkpoint_table(spark, compacted, scratch_path(spark, "progress-checkpoint"))


def _consumer_shards(t: Tables) -> DataFrame:
    """Every (consumer, listed shard) of the streams each consumer reads, with its compacted progress."""
    prog = t.reader_progress
    pairs = prog.select("consumer", "stream_arn").distinct()
    shards = listed_shards(t.shard_listing).select("stream_arn", "shard_id", "is_open", "depth", "start_key",
                                                   "listed_parent")
    compacted = compact_progress(prog)
    return (pairs.join(shards, on="stream_arn", how="inner")
            .join(compacted, on=SHARD_OF_CONSUMER, how="left"))


def _records(t: Tables) -> DataFrame:
    return positioned(t.change_records.select("stream_arn", "shard_id", "sequence_number", "fetched_at",
                                              "event_id", "event_name", "approximate_creation_time"))


def _unread(work: DataFrame, recs: DataFrame) -> DataFrame:
    """Records above each (consumer, shard) position; a shard's records are joined once per consumer."""
    joined = work.join(recs, on=["stream_arn", "shard_id"], how="inner")
    return joined.where(F.col("position_key").isNull() | (F.col("seq_key") > F.col("position_key")))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer and stream: unread shards and records, and the age of the oldest unread record."""
    t = Tables(spark, base_dir)
    work = _consumer_shards(t)
    pending = work.where(~F.coalesce(F.col("drained"), F.lit(False)))
    unread = _unread(pending.select("consumer", "stream_arn", "shard_id", "position_key"), _records(t))
    lag = unread.groupBy("consumer", "stream_arn").agg(
        F.count(F.lit(1)).alias("pending_records"), F.min("approximate_creation_time").alias("oldest_pending"))
    counts = pending.groupBy("consumer", "stream_arn").agg(F.count(F.lit(1)).alias("pending_shards"))
    pairs = t.reader_progress.select("consumer", "stream_arn").distinct()
    out = pairs.join(counts, on=["consumer", "stream_arn"], how="left").join(
        lag, on=["consumer", "stream_arn"], how="left")
    return out.select("consumer", "stream_arn",
                      F.coalesce("pending_shards", F.lit(0)).cast("bigint").alias("pending_shards"),
                      F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records"),
                      "oldest_pending")


def shard_drain_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer and listed shard: drained, still reading or untouched, with position and records left."""
    t = Tables(spark, base_dir)
    work = _consumer_shards(t)
    unread = _unread(work.select("consumer", "stream_arn", "shard_id", "position_key"), _records(t))
    left = unread.groupBy(*SHARD_OF_CONSUMER).agg(F.count(F.lit(1)).alias("_left"))
    status = (F.when(F.coalesce(F.col("drained"), F.lit(False)), "drained")
              .when(F.col("commit_no").isNotNull(), "reading").otherwise("untouched"))
    out = work.join(left, on=SHARD_OF_CONSUMER, how="left")
    return out.select("consumer", "stream_arn", "shard_id", status.alias("status"), "position",
                      F.when(status == "drained", F.lit(0)).otherwise(F.coalesce("_left", F.lit(0)))
                      .cast("bigint").alias("remaining"))


def resume(records: DataFrame, listing: DataFrame, progress: DataFrame, consumer: DataFrame) -> DataFrame:
    """Every record not yet committed by the consumers in ``consumer`` (a one-column frame), replay ordered.

    Drained shards yield nothing; other shards of the latest listing yield
    their records above the consumer's position.
    """
    prog = progress.join(consumer, on="consumer", how="left_semi")
    pairs = prog.select("consumer", "stream_arn").distinct()
    shards = listed_shards(listing).select("stream_arn", "shard_id", "is_open", "depth", "start_key")
    work = (pairs.join(shards, on="stream_arn").join(compact_progress(prog), on=SHARD_OF_CONSUMER, how="left")
            .where(~F.coalesce(F.col("drained"), F.lit(False))))
    unread = _unread(work.select("consumer", "stream_arn", "shard_id", "position_key", "depth", "start_key",
                                 "is_open"), records)
    return number_rows(unread, ["consumer", "stream_arn"], replay_order(), out="replay_pos")


def first_consumer(progress: DataFrame) -> DataFrame:
    """The consumer whose name sorts first, as a one-column frame."""
    return progress.agg(F.min("consumer").alias("consumer"))


def resume_from_progress(spark: SparkSession, base_dir: str, consumer: str | None = None) -> DataFrame:
    """For one consumer (by default the first by name), every record it has not yet committed."""
    t = Tables(spark, base_dir)
    who = first_consumer(t.reader_progress) if consumer is None else spark.createDataFrame(
        [(consumer,)], "consumer string")
    rows = resume(_records(t), t.shard_listing, t.reader_progress, who)
    return rows.select("consumer", "stream_arn", "replay_pos", "shard_id", "sequence_number", "event_id",
                       "event_name")


def commit_resumed(spark: SparkSession, resumed: DataFrame, progress: DataFrame, listing: DataFrame,
                   committed_at: _dt.datetime | None = None) -> DataFrame:
    """Progress rows to append after ``resumed`` (the output of :func:`resume`) has been delivered."""
    when = committed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    shards = listed_shards(listing).select("stream_arn", "shard_id", "is_open")
    return next_commits(resumed, compact_progress(progress), shards, when)


def late_records_behind_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that landed after a consumer had already committed past them.

    A record is passed by the consumer's earliest commit whose position is at
    or above it.  Positions of a consumer's commits on a shard are turned into
    disjoint ranges (a commit owns the keys above the running maximum of the
    commits before it), so each record matches at most one range per
    consumer; records meet ranges through a bucketed interval join.
    """
    t = Tables(spark, base_dir)
    recs = positioned(t.change_records.select("stream_arn", "shard_id", "sequence_number", "fetched_at",
                                              "event_id"))
    landed = t.change_records.where(seq_key("sequence_number").isNotNull()).groupBy(
        "stream_arn", "shard_id", "sequence_number").agg(F.min("fetched_at").alias("landed_at"))
    commits = distinct_commits(t.reader_progress).withColumn("_k", seq_key("last_sequence_number")).where(
        F.col("_k").isNotNull())
    w = Window.partitionBy(*SHARD_OF_CONSUMER).orderBy("commit_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (commits.withColumn("_lo", F.max("_k").over(w))
              .where(F.col("_lo").isNull() | (F.col("_k") > F.col("_lo")))
              .select(*SHARD_OF_CONSUMER, F.coalesce("_lo", F.lit("")).alias("_from"), F.col("_k").alias("_to"),
                      "committed_at", F.lit(False).alias("_open")))
    # Each commit range owns (lo, hi]; the join takes lo inclusively and the
    # exact test below drops a record equal to lo, which the previous range owns.
    passed = interval_join(recs, ranges, ["stream_arn", "shard_id"], "seq_key", ["sequence_number"], "_from", "_to",
                           "_open", ["consumer", "_to"])
    passed = passed.where(F.col("seq_key") > F.col("_from"))
    out = passed.join(landed, on=["stream_arn", "shard_id", "sequence_number"], how="inner")
    return out.where(F.col("landed_at") > F.col("committed_at")).select(
        "consumer", "stream_arn", "shard_id", "sequence_number", "landed_at", "committed_at")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

COMPACTED_PROGRESS_SQL = """
WITH c AS (SELECT DISTINCT ON (consumer, stream_arn, shard_id, commit_no) * FROM reader_progress)
SELECT consumer, stream_arn, shard_id, max(commit_no) AS commit_no,
       arg_max(last_sequence_number, lpad(last_sequence_number, 40, '0'))
         FILTER (WHERE regexp_full_match(last_sequence_number, '[0-9]{1,40}')) AS position,
       sum(n_records) AS n_records, arg_max(drained, commit_no) AS drained,
       arg_max(committed_at, commit_no) AS committed_at
FROM c GROUP BY consumer, stream_arn, shard_id
"""
