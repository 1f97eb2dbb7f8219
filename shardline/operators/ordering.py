"""Positions and top-k without putting a whole group into one task.

``number_rows`` numbers rows 1.. within each group in a total order.  A
window over a group would sort the whole group in one task, and a stream or
shard may hold a third of all rows.  Instead the rows are range-partitioned on
(group, order) across all tasks and sorted there; each task's rows get their
index inside the task, and a small table of per-task, per-group counts
(at most tasks + groups rows) supplies the offset of each task's first row.

``top_k`` ranks within (group, hash bucket) first, so no task sees more than
a bucket, and finishes with at most ``k * buckets`` candidates per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.session import cut_lineage


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, out: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1.. within each group, in ``order_cols`` (which must make rows unique in a group)."""
    group_cols = list(group_cols)
    keys = _cols(group_cols) + _cols(order_cols)
    n = _partitions(df, num_partitions)
    # Written to the checkpoint folder so that the counts and the numbered rows see
    # the same partitions: range bounds are sampled per exchange, and two exchanges
    # could split rows differently.  Nothing stays cached on executors.
    spread = cut_lineage(df.repartitionByRange(n, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_idx", F.monotonically_increasing_id()))
    stats = spread.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = spread.join(stats.drop("_cnt"), on=["_pid", *group_cols], how="inner")
    joined = joined.withColumn(out, (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
    return joined.drop("_pid", "_idx", "_first", "_off")


def with_previous(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], carry: Sequence[str],
                  out: str = "previous", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``carry`` columns of the row before in the same group, null for a group's first row.

    ``order_cols`` must make rows unique in a group.  Rows are range-partitioned
    and looked up inside each partition; each partition's first row takes the
    last row of the partition before, so a group may span any number of tasks.
    """
    group_cols, keys = list(group_cols), [*group_cols, *order_cols]
    spread = cut_lineage(df.repartitionByRange(_partitions(df, num_partitions), *keys).withColumn("_pid", F.spark_partition_id()))
    row = F.struct(F.struct(*group_cols).alias("group"), F.struct(*carry).alias("carried"))
    inside = spread.withColumn("_before", F.lag(row).over(Window.partitionBy("_pid").orderBy(*keys)))
    # One row for each partition.
    lasts = spread.groupBy("_pid").agg(F.max_by(row, F.struct(*keys)).alias("_last"))
    handed_on = lasts.select(F.lead("_pid").over(Window.orderBy("_pid")).alias("_pid"), "_last")
    before = F.coalesce("_before", "_last")
    return (inside.join(F.broadcast(handed_on), "_pid", "left")
            .withColumn(out, F.when(before["group"].eqNullSafe(F.struct(*group_cols)), before["carried"]))
            .drop("_pid", "_before", "_last"))


def top_k(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, k: int, out: str = "rank",
          bucket_cols: Sequence[str] | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order_cols`` (a total order), exactly.

    Rows are first ranked inside (group, hash of ``bucket_cols``) buckets and
    only each bucket's top k go on to the final ranking.
    """
    group_cols = list(group_cols)
    order = _cols(order_cols)
    bucket_cols = list(bucket_cols) if bucket_cols else [c for c in df.columns if c not in group_cols]
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*_cols(bucket_cols)), F.lit(buckets)))
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    first = bucketed.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_bucket")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return first.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k)


def count_before(items: DataFrame, probes: DataFrame, group_cols: Sequence[str], key: str,
                 probe_id: Sequence[str], inclusive, out: str = "n_before") -> DataFrame:
    """For each probe, how many items of its group have a key below the probe's key.

    With ``inclusive`` items equal to the key count too; ``inclusive`` is a
    bool for all probes or the name of a boolean column of ``probes``.  Items
    and probes are numbered together and probes alone (both with
    :func:`number_rows`), and the difference of the two positions is the
    count, so no item is paired with any probe.  ``probes`` carries
    ``group_cols``, ``key`` and the unique ``probe_id`` columns; ``items``
    carries ``group_cols`` and ``key``.
    """
    group_cols, probe_id = list(group_cols), list(probe_id)
    # Items sort with tie 1; a probe sorts before equal items (0) or after them (2).
    tie = (F.when(F.col(inclusive), 2).otherwise(0) if isinstance(inclusive, str)
           else F.lit(2 if inclusive else 0))
    it = items.select(*group_cols, F.col(key).alias("_k"), F.lit(1).alias("_t"),
                      *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_id])
    pr = probes.select(*group_cols, F.col(key).alias("_k"), tie.alias("_t"), *probe_id)
    both = number_rows(it.unionByName(pr), group_cols, ["_k", "_t", *probe_id], out="_pos_all")
    alone = number_rows(pr, group_cols, ["_k", "_t", *probe_id], out="_pos_probe")
    mixed = both.where(F.col("_t") != 1).select(*group_cols, *probe_id, "_pos_all")
    return (mixed.join(alone.select(*group_cols, *probe_id, "_pos_probe"), on=[*group_cols, *probe_id])
            .select(*group_cols, *probe_id, (F.col("_pos_all") - F.col("_pos_probe")).alias(out)))
