"""Bounded reads: shard selection from a checkpoint and replay order.

A read starts from a position: TRIM_HORIZON (every shard reachable from a
root, read whole), LATEST (after the tip of each open shard, so a bounded read
yields nothing), or AT / AFTER a sequence number n (the first listed shard
whose range holds n, from n inclusive or exclusive, plus all its descendants
read whole).  Records are then numbered per stream, parents first:
shards by (depth, start number, shard id), then sequence number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.operators.lineage import (latest_listing, shard_closure, shard_lineage, with_bounds)
from shardline.operators.ordering import number_rows
from shardline.operators.ranges import interval_join
from shardline.operators.records import invalid_positions, positioned

AT = "AT_SEQUENCE_NUMBER"
AFTER = "AFTER_SEQUENCE_NUMBER"


def listed_shards(listing: DataFrame) -> DataFrame:
    """Each stream's latest listing with bounds, lineage depth and root."""
    latest = with_bounds(latest_listing(listing))
    lin = shard_lineage(latest).select("stream_arn", "shard_id", "listed_parent", "root_shard_id", "depth",
                                       "ancestors", "above")
    return latest.join(lin, on=["stream_arn", "shard_id"], how="inner")


def contains(key, start_key="start_key", end_key="end_key", is_open="is_open"):
    """Shard range test: start <= n <= end, an open end unbounded, an inverted or invalid range never."""
    k = F.col(key) if isinstance(key, str) else key
    s, e, o = F.col(start_key), F.col(end_key), F.col(is_open)
    return s.isNotNull() & k.isNotNull() & (s <= k) & (o | (e.isNotNull() & (e >= s) & (k <= e)))


def located(shards: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per checkpoint row (``stream_arn``, ``bound_key`` plus any id columns), the
    lowest-listing_pos shard of its stream whose range holds the key.

    Checkpoints without a match are dropped.  Matching is an exact interval
    join bucketed by the shards' start numbers.
    """
    extra = [c for c in checkpoints.columns if c not in ("stream_arn", "bound_key")]
    ids = extra or ["_cid"]
    points = checkpoints if extra else checkpoints.withColumn("_cid", F.monotonically_increasing_id())
    ranges = shards.select("stream_arn", "shard_id", "listing_pos", "start_key", "end_key", "is_open")
    hits = interval_join(points, ranges, ["stream_arn"], "bound_key", ids, "start_key", "end_key", "is_open",
                         ["shard_id"])
    first = hits.groupBy("stream_arn", "bound_key", *ids).agg(F.min(F.struct("listing_pos", "shard_id")).alias("_m"))
    return first.select("stream_arn", "bound_key", *extra, F.col("_m.shard_id").alias("shard_id"),
                        F.col("_m.listing_pos").alias("listing_pos"))


def select_shards(shards: DataFrame, position: str, number: str | None = None,
                  checkpoints: DataFrame | None = None) -> DataFrame:
    """Shards a read from ``position`` takes, with ``rule`` ('all', 'at', 'after', 'tip') and ``bound_key``.

    ``shards`` is the output of :func:`listed_shards`.  For AT and AFTER the
    number is either a literal applied to every stream or ``checkpoints``, a
    frame of (stream_arn, bound_key) with one key per stream.
    """
    pos = position.strip().upper().replace("-", "_")
    cols = ["stream_arn", "shard_id", "depth", "start_key", "listing_pos"]
    if pos == "TRIM_HORIZON":
        return (shards.where(F.col("depth").isNotNull()).select(*cols)
                .withColumn("rule", F.lit("all")).withColumn("bound_key", F.lit(None).cast("string")))
    if pos == "LATEST":
        return (shards.where(F.col("is_open")).select(*cols)
                .withColumn("rule", F.lit("tip")).withColumn("bound_key", F.lit(None).cast("string")))
    if pos not in (AT, AFTER):
        raise ValueError(f"unknown position: {position!r}")
    if checkpoints is None:
        if not (number is not None and number.isascii() and number.isdigit() and 1 <= len(number) <= 40):
            raise ValueError(f"{pos} needs a sequence number of 1 to 40 digits, got {number!r}")
        checkpoints = shards.select("stream_arn").distinct().withColumn("bound_key", F.lit(number.rjust(40, "0")))
    # A stream has one checkpoint here, so an ordinary join compares each shard with one number.
    hits = shards.join(checkpoints.select("stream_arn", "bound_key"), on="stream_arn", how="inner").where(contains("bound_key"))
    start = (hits.groupBy("stream_arn", "bound_key").agg(F.min(F.struct("listing_pos", "shard_id")).alias("_m"))
             .select("stream_arn", "bound_key", "_m.shard_id"))
    closure = shard_closure(shards)
    below = (closure.join(start.select("stream_arn", F.col("shard_id").alias("ancestor")),
                          on=["stream_arn", "ancestor"], how="inner")
             .select("stream_arn", "shard_id")
             .withColumn("rule", F.lit("all")).withColumn("bound_key", F.lit(None).cast("string")))
    rule = "at" if pos == AT else "after"
    chosen = start.select("stream_arn", "shard_id", F.lit(rule).alias("rule"), "bound_key").unionByName(below)
    return chosen.join(shards.select(*cols), on=["stream_arn", "shard_id"], how="inner")


def apply_rule(records: DataFrame) -> DataFrame:
    """Keep records by their shard's rule (records carry ``seq_key``, ``rule`` and ``bound_key``)."""
    r, k, b = F.col("rule"), F.col("seq_key"), F.col("bound_key")
    return records.where((r == "all") | ((r == "at") & (k >= b)) | ((r == "after") & (k > b)))


def replay_order():
    return [F.col("depth").asc_nulls_last(), F.col("start_key").asc_nulls_last(),
            F.col("shard_id"), F.col("seq_key")]


@dataclass
class ReadResult:
    """Records that a bounded read selects, and those left out for invalid sequence numbers."""
    selected: DataFrame
    rejected: DataFrame
    shards: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """The selected records with ``replay_pos``; this sorts and writes them, so ask only where positions count."""
        return number_rows(self.selected, ["stream_arn"], replay_order(), out="replay_pos")


def single_pass(records: DataFrame, listing: DataFrame, position: str, number: str | None = None,
                streams: DataFrame | None = None, checkpoints: DataFrame | None = None,
                shards: DataFrame | None = None) -> ReadResult:
    """Bounded read of every stream (or of ``streams``) from one checkpoint over its latest listing."""
    shards = listed_shards(listing) if shards is None else shards
    if streams is not None:
        shards = shards.join(streams, on="stream_arn", how="left_semi")
    chosen = select_shards(shards, position, number, checkpoints)
    on_shards = records.join(chosen.select("stream_arn", "shard_id"), on=["stream_arn", "shard_id"],
                             how="left_semi")
    rejected = invalid_positions(on_shards)
    recs = positioned(on_shards).join(chosen, on=["stream_arn", "shard_id"], how="inner")
    return ReadResult(selected=apply_rule(recs), rejected=rejected, shards=chosen)
