"""Shard listings and lineage.

A stream's shards form a forest: each shard names at most one parent, and a
shard whose parent is null or not listed is a root.  Depth and root are found
by pointer doubling (each round every unfinished shard jumps to its pointer's
pointer), so a chain of depth d takes about log2(d) rounds of one self-join,
with no recursion limit.  Shards on a parent cycle never reach a root; they
are recognised once their jump distance exceeds the size of their graph.

Every join is keyed by the graph columns (the stream, and the listing call
where lineage is per call), so one job serves many streams.  Each round's
state is checkpointed to cut the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions.sequence import is_blank, open_end, seq_key
from shardline.operators.records import keep_first
from shardline.session import cut_lineage

TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
LISTING_ID = ("stream_arn", "described_at", "shard_id")


def distinct_listing(listing: DataFrame) -> DataFrame:
    """One row per (stream_arn, described_at, shard_id); repeated rows are copies and count once."""
    return listing.dropDuplicates(list(LISTING_ID))


def with_bounds(listing: DataFrame) -> DataFrame:
    """Add ``is_open`` (end null or blank), the normalised end, and padded ``start_key`` / ``end_key``."""
    return (listing
            .withColumn("is_open", is_blank("ending_sequence_number"))
            .withColumn("ending_sequence_number", open_end("ending_sequence_number"))
            .withColumn("start_key", seq_key("starting_sequence_number"))
            .withColumn("end_key", seq_key("ending_sequence_number")))


def latest_listing(listing: DataFrame) -> DataFrame:
    """Rows of each stream's latest listing call (the greatest described_at with rows), repeats once."""
    latest = listing.groupBy("stream_arn").agg(F.max("described_at").alias("described_at"))
    rows = listing.join(latest, on=["stream_arn", "described_at"], how="left_semi")
    return distinct_listing(rows)


def shards_over_all_calls(listing: DataFrame) -> DataFrame:
    """Distinct (stream_arn, shard_id) over all calls, described by the latest call listing each shard."""
    dl = distinct_listing(listing)
    return keep_first(
        dl.withColumn("_neg", F.col("described_at").cast("long") * F.lit(-1)),
        ("stream_arn", "shard_id"), ("_neg", "listing_pos")).drop("_neg")


def shard_lineage(nodes: DataFrame, graph_cols: Sequence[str] = ("stream_arn",),
                  rounds_per_cut: int = 3) -> DataFrame:
    """Root, depth and ancestor path of every shard of ``nodes`` (unique per graph and shard_id).

    Returns the graph columns, ``shard_id``, ``parent_shard_id``,
    ``listed_parent`` (the parent when it is listed in the same graph, else
    null), ``root_shard_id``, ``depth`` and ``ancestors`` (listed ancestors,
    nearest first); the last three are null on or below a cycle.  ``above``
    holds the other shards met on the way up, cycle or not.

    Each round is one left self-join: an unfinished shard takes over its
    pointer's pointer, distance and path segment.  The number of rounds follows
    from the largest graph; the state is checkpointed every ``rounds_per_cut``
    rounds.
    """
    g = list(graph_cols)
    base = nodes.select(*g, "shard_id", "parent_shard_id")
    ids = base.select(*g, F.col("shard_id").alias("_p")).withColumn("_listed", F.lit(True))
    linked = (base.withColumn("_p", F.col("parent_shard_id"))
              .join(ids, on=[*g, "_p"], how="left")
              .withColumn("listed_parent", F.when(F.col("_listed"), F.col("_p")))
              .drop("_p", "_listed"))
    sizes = base.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    has_parent = F.col("listed_parent").isNotNull()
    state = (linked.join(sizes, on=g, how="inner")
             .withColumn("_ptr", F.col("listed_parent"))
             .withColumn("_dist", F.when(has_parent, 1).otherwise(0).cast("bigint"))
             .withColumn("_root", F.when(~has_parent, F.col("shard_id")))
             .withColumn("_done", ~has_parent)
             .withColumn("_cyc", F.lit(False))
             .withColumn("_seg", F.when(has_parent, F.array(F.col("listed_parent")))
                         .otherwise(F.array().cast("array<string>"))))
    # After k rounds an unfinished shard points 2^k levels up, and a shard on or
    # below a cycle is marked once that exceeds its graph's size, so
    # floor(log2(n)) + 2 rounds settle every shard of a graph of n shards.
    state = cut_lineage(state)
    largest = state.agg(F.max("_n")).first()[0] or 0
    rounds = max(1, int(largest).bit_length() + 1)
    done_rounds = 0
    while done_rounds < rounds:
        for _ in range(min(rounds_per_cut, rounds - done_rounds)):
            done_rounds += 1
            look = state.select(*g, F.col("shard_id").alias("_ptr"), F.col("_ptr").alias("_ptr2"),
                                F.col("_dist").alias("_d2"), F.col("_root").alias("_r2"),
                                F.col("_done").alias("_done2"), F.col("_cyc").alias("_c2"),
                                F.col("_seg").alias("_s2"))
            nxt = state.join(look, on=[*g, "_ptr"], how="left")
            act = ~F.col("_done") & F.col("_d2").isNotNull()
            nxt = nxt.select(
                *g, "shard_id", "parent_shard_id", "listed_parent", "_n",
                F.when(act, F.col("_ptr2")).otherwise(F.col("_ptr")).alias("_ptr"),
                F.when(act, F.col("_dist") + F.col("_d2")).otherwise(F.col("_dist")).alias("_dist"),
                F.when(act, F.col("_r2")).otherwise(F.col("_root")).alias("_root"),
                F.when(act, F.col("_done2")).otherwise(F.col("_done")).alias("_done"),
                F.when(act, F.col("_c2")).otherwise(F.col("_cyc")).alias("_cyc"),
                F.when(act, F.concat(F.col("_seg"), F.col("_s2"))).otherwise(F.col("_seg")).alias("_seg"))
            lost = ~F.col("_done") & (F.col("_dist") > F.col("_n"))
            state = (nxt.withColumn("_cyc", F.col("_cyc") | lost)
                     .withColumn("_root", F.when(lost, None).otherwise(F.col("_root")))
                     .withColumn("_done", F.col("_done") | lost))
        state = cut_lineage(state)
    # A shard marked as lost points at an ancestor further away than the graph
    # has shards, which lies on the cycle; cycle members all jump alike, so
    # those pointers cover every member.
    members = (state.where(F.col("_cyc")).select(*g, F.col("_ptr").alias("shard_id")).distinct()
               .withColumn("on_cycle", F.lit(True)))
    return (state.join(members, on=[*g, "shard_id"], how="left").select(
        *g, "shard_id", "parent_shard_id", "listed_parent",
        F.when(~F.col("_cyc"), F.col("_root")).alias("root_shard_id"),
        F.when(~F.col("_cyc"), F.col("_dist")).cast("int").alias("depth"),
        F.when(~F.col("_cyc"), F.col("_seg")).alias("ancestors"),
        F.array_remove(F.array_distinct("_seg"), F.col("shard_id")).alias("above"),
        F.coalesce(F.col("on_cycle"), F.lit(False)).alias("on_cycle")))


def shard_closure(lineage: DataFrame, graph_cols: Sequence[str] = ("stream_arn",)) -> DataFrame:
    """All (shard, listed ancestor, distance) pairs, also for shards on or below a cycle.

    ``lineage`` is the output of :func:`shard_lineage`; the pairs are its
    ancestor paths exploded, so their number is the sum of the depths.
    """
    g = list(graph_cols)
    return (lineage.select(*g, "shard_id", F.posexplode("above").alias("_pos", "ancestor"))
            .select(*g, "shard_id", "ancestor", (F.col("_pos") + 1).cast("int").alias("distance")))


def rank_shards(shards: DataFrame, group_cols: Sequence[str] = ("stream_arn",), out: str = "shard_rank") -> DataFrame:
    """Rank shards 1.. per group by depth, start number (invalid last), then shard id."""
    from shardline.operators.ordering import number_rows
    order = [F.col("depth").asc_nulls_last(), F.col("start_key").asc_nulls_last(), F.col("shard_id")]
    return number_rows(shards, group_cols, order, out=out)
