"""Bounded reads of the landed log and summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.numbers import PLAIN_DECIMAL_PATTERN
from shardline.functions.values import as_map, payload_text, tag_of
from shardline.operators.ordering import number_rows, top_k
from shardline.operators.reads import listed_shards, replay_order, single_pass
from shardline.operators.records import POSITION_ID
from shardline.session import scratch_path
from shardline.sources.sinks import VersionedTable
from shardline.sources.tables import Tables

READ_COLUMNS = ["stream_arn", "replay_pos", "shard_id", "sequence_number", "event_id", "event_name",
                "keys", "new_image", "old_image"]

DEFAULT_TABLE = "ledger"
DEFAULT_ATTRIBUTE = "amount"


def _streams_of_table(t: Tables, table_name: str) -> DataFrame:
    return t.stream_catalog.where(F.col("table_name") == table_name).select("stream_arn").distinct()


def single_pass_read(spark: SparkSession, base_dir: str, position: str = "TRIM_HORIZON",
                     number: str | None = None, rejected_root: str | None = None) -> DataFrame:
    """Bounded read of every stream from one checkpoint, records in replay order.

    Records of the selected shards that have no valid sequence number can't be placed. They are written as a new
    version of the table at ``rejected_root``, by default in a new folder.
    """
    t = Tables(spark, base_dir)
    res = single_pass(t.change_records, t.shard_listing, position, number)
    VersionedTable(spark, rejected_root or scratch_path(spark, "rejected")).commit(res.rejected)
    return res.rows.select(*READ_COLUMNS)


def change_summary(rows: DataFrame, attribute: str) -> DataFrame:
    """Count rows per event name and total the exact value of one numeric attribute of their new images.

    Only N values that are plain decimals with at most 36 integer and 2
    fraction digits are summed; other N values are counted as skipped.
    """
    value = F.try_element_at(as_map("new_image"), F.lit(attribute))
    payload = payload_text(value)
    is_n = F.coalesce(tag_of(value) == "N", F.lit(False))
    int_part = F.regexp_extract(payload, r"\A-?([0-9]+)", 1)
    frac_part = F.regexp_extract(payload, r"\.([0-9]+)\z", 1)
    plain = (F.coalesce(payload.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
             & (F.length(int_part) <= 36) & (F.length(frac_part) <= 2))
    summed = F.when(is_n & plain, payload.try_cast("decimal(38,2)"))
    skipped = F.when(is_n & ~plain, 1).otherwise(0)
    return (rows.groupBy("event_name")
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.sum(summed).cast("decimal(38,2)").alias("total"),
                 F.sum(skipped).cast("bigint").alias("n_skipped")))


def first_root_checkpoints(shards: DataFrame) -> DataFrame:
    """Per stream, the starting number of the first listed root shard of its latest listing."""
    roots = shards.where((F.col("depth") == 0) & F.col("start_key").isNotNull())
    first = roots.groupBy("stream_arn").agg(F.min(F.struct("listing_pos", "start_key")).alias("_m"))
    return first.select("stream_arn", F.col("_m.start_key").alias("bound_key"))


def change_summary_after_checkpoint(spark: SparkSession, base_dir: str, table_name: str = DEFAULT_TABLE,
                                    number: str | None = None,
                                    attribute: str = DEFAULT_ATTRIBUTE) -> DataFrame:
    """Resume a table's stream after sequence number ``number`` and summarise what follows.

    Inserts, updates and deletes along the lineage of the shard holding the
    checkpoint are counted, and ``attribute`` of their new images is totalled.
    Without ``number`` the read resumes after the start of the first listed
    root shard of the stream's latest listing.
    """
    t = Tables(spark, base_dir)
    shards = listed_shards(t.shard_listing).join(_streams_of_table(t, table_name), on="stream_arn",
                                                  how="left_semi")
    checkpoints = None if number is not None else first_root_checkpoints(shards)
    records = t.change_records.select(*POSITION_ID, "fetched_at", "event_id", "event_name", "new_image")
    res = single_pass(records, t.shard_listing, "AFTER_SEQUENCE_NUMBER", number,
                      checkpoints=checkpoints, shards=shards)
    return change_summary(res.selected, attribute)


def oldest_records(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """The first ``k`` records of each stream read from the trim horizon."""
    t = Tables(spark, base_dir)
    selected = single_pass(t.change_records, t.shard_listing, "TRIM_HORIZON").selected
    first = top_k(selected, ["stream_arn"], replay_order(), k, out="replay_pos", bucket_cols=POSITION_ID)
    return first.withColumn("replay_pos", F.col("replay_pos").cast("long")).select(*READ_COLUMNS)


def new_image_batches_after_sequence(spark: SparkSession, base_dir: str, number: str | None = None,
                                     size: int = 10) -> DataFrame:
    """New images after a sequence number, in consecutive groups of ``size`` per stream.

    Without ``number`` each stream resumes after the start of its first listed
    root shard.  Groups cross shard boundaries and the last one may be short.  Each group
    is assembled from its own members only, so no stream is gathered whole.
    """
    t = Tables(spark, base_dir)
    shards = listed_shards(t.shard_listing)
    checkpoints = None if number is not None else first_root_checkpoints(shards)
    records = t.change_records.select(*POSITION_ID, "fetched_at", "event_id", "new_image")
    res = single_pass(records, t.shard_listing, "AFTER_SEQUENCE_NUMBER", number,
                      checkpoints=checkpoints, shards=shards)
    with_images = res.selected.where(F.col("new_image").isNotNull())
    numbered = number_rows(with_images, ["stream_arn"], replay_order(), out="image_no")
    grouped = numbered.withColumn("batch_no", ((F.col("image_no") - 1) / size).cast("bigint") + 1)
    batches = grouped.groupBy("stream_arn", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("image_no", "new_image", "sequence_number"))).alias("_m"))
    return batches.select(
        "stream_arn", "batch_no",
        F.transform("_m", lambda x: x["new_image"]).alias("images"),
        F.col("_m")[0]["sequence_number"].alias("first_sequence_number"),
        F.element_at("_m", -1)["sequence_number"].alias("last_sequence_number"))


def read_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard a single pass from the trim horizon selects: records read, last position, drained."""
    t = Tables(spark, base_dir)
    listed = listed_shards(t.shard_listing)
    res = single_pass(t.change_records.select(*POSITION_ID, "fetched_at", "event_id"), t.shard_listing, "TRIM_HORIZON", shards=listed)
    shards = listed.where(F.col("depth").isNotNull()).select("stream_arn", "shard_id", "is_open")
    per_shard = res.selected.groupBy("stream_arn", "shard_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.max(F.struct("seq_key", "sequence_number")).alias("_last"))
    return (shards.join(per_shard, on=["stream_arn", "shard_id"], how="left")
            .select("stream_arn", "shard_id",
                    F.col("_last.sequence_number").alias("last_sequence_number"),
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    (~F.col("is_open")).alias("drained")))
