"""Reads of fetched pages that carry on past shards which fail.

A shard fails at a page that no fetch has brought over whole. What comes before that page is delivered; the
shard's descendants wait, because their records must follow those still missing; all other shards go on. Once
the page has been fetched again, the next run delivers the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.sequence import seq_key
from shardline.operators.errors import FAIL, REPORT
from shardline.operators.reads import listed_shards, replay_order
from shardline.operators.records import POSITION_ID, keep_first
from shardline.session import cut_lineage, scratch_path
from shardline.sources.pages import PAGE_ID, page_chains, page_elements, with_elements
from shardline.sources.sinks import VersionedTable
from shardline.sources.tables import Tables

SHARD = ["stream_arn", "shard_id"]


def readable_pages(fetches: DataFrame) -> DataFrame:
    """One row per page: its earliest fetch that holds a JSON array, else its earliest fetch, marked ``unreadable``."""
    marked = fetches.withColumn("unreadable", F.from_json("records_json", "array<string>").isNull())
    return keep_first(marked, PAGE_ID, ("unreadable", "fetched_at", "next_token", "records_json"))


def shard_states(shards: DataFrame, chain: DataFrame) -> DataFrame:
    """Add ``status``, ``failed_page`` and ``failed_token`` to the listed shards that a root leads to.

    ``held``: some listed ancestor is not read to its end. ``failed``: the page chain meets an unreadable page.
    ``processed``: the chain reaches the shard's end. ``pending``: it does not yet, or no page was fetched.
    """
    read = chain.groupBy(*SHARD).agg(
        F.min(F.when(F.col("unreadable"), F.struct("page_no", "page_token"))).alias("_failure"),
        F.max(F.col("is_last") & F.col("next_token").isNull()).alias("_drained"))
    own = (F.when(F.col("_failure").isNotNull(), "failed").when(F.col("_drained"), "processed").otherwise("pending"))
    known = shards.join(read, on=SHARD, how="left").withColumn("_own", own)
    unfinished = known.where("_own <> 'processed'").select("stream_arn", F.col("shard_id").alias("_above"))
    held = (known.select(*SHARD, F.explode("ancestors").alias("_above")).join(unfinished, on=["stream_arn", "_above"], how="left_semi")
            .select(*SHARD).distinct().withColumn("_held", F.lit(True)))
    failed = F.col("status") == "failed"
    return (known.join(held, on=SHARD, how="left").withColumn("status", F.when(F.col("_held"), "held").otherwise(F.col("_own")))
            .select(*SHARD, "depth", "start_key", "status", F.when(failed, F.col("_failure.page_no")).alias("failed_page"),
                    F.when(failed, F.col("_failure.page_token")).alias("failed_token")))


def deliverable_records(pages: DataFrame, chain: DataFrame, states: DataFrame) -> DataFrame:
    """Raw records of all pages before a failure, one per valid sequence number, with what orders a replay."""
    open_pages = (chain.join(states.where("status <> 'held'"), on=SHARD, how="inner")
                  .where("failed_page IS NULL OR page_no < failed_page").select(*PAGE_ID, "page_no", "depth", "start_key"))
    number = F.from_json("raw", "struct<dynamodb:struct<SequenceNumber:string>>")["dynamodb"]["SequenceNumber"]
    records = (page_elements(with_elements(pages)).join(open_pages, on=list(PAGE_ID), how="inner")
               .withColumn("sequence_number", number).withColumn("seq_key", seq_key("sequence_number")).where("seq_key IS NOT NULL"))
    return keep_first(records.select(*POSITION_ID, "seq_key", "depth", "start_key", "page_no", "element_no", "raw"),
                      POSITION_ID, ("page_no", "element_no"))


def read_past_failures(spark: SparkSession, base_dir: str, root: str | None = None, policy: str = REPORT) -> DataFrame:
    """Deliver what can be read of every fetched stream, and report each shard's status.

    Under ``root``, by default a new folder, each run adds a version to ``records`` with the records that no
    earlier run delivered, sorted so that parents come before children, and replaces the error table ``failures``.
    The policy ``fail`` stops the job at the first failed shard instead, before anything is written.
    """
    if policy not in (REPORT, FAIL):
        raise ValueError(f"unknown error policy: {policy!r}")
    tables, root = Tables(spark, base_dir), root or scratch_path(spark, "past-failures")
    pages = readable_pages(tables.record_pages)
    chain = cut_lineage(page_chains(pages.drop("records_json")))
    listing = tables.shard_listing.join(tables.record_pages.select("stream_arn").distinct(), on="stream_arn", how="left_semi")
    states = cut_lineage(shard_states(listed_shards(listing).where("depth IS NOT NULL"), chain))

    failures = states.where("status = 'failed'")
    if policy == FAIL:
        for first in failures.orderBy("depth", "start_key", *SHARD).limit(1).collect():
            raise RuntimeError(f"shard {first.stream_arn}/{first.shard_id} can't be read at page {first.failed_token}")
    VersionedTable(spark, f"{root}/failures").commit(failures.select(*SHARD, F.col("failed_token").alias("page_token")))

    delivered = VersionedTable(spark, f"{root}/records")
    records, before = deliverable_records(pages, chain, states), delivered.all_versions()
    if before is not None:
        records = records.join(before.select(*POSITION_ID), on=list(POSITION_ID), how="left_anti")
    delivered.commit(records.orderBy("stream_arn", *replay_order()))
    counts = delivered.all_versions().groupBy(*SHARD).agg(
        F.count("*").alias("n_records"), F.max_by("sequence_number", "seq_key").alias("last_sequence_number"))
    return states.join(counts, on=SHARD, how="left").select(
        *SHARD, "status", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"), "last_sequence_number", "failed_token")
