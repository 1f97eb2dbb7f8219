"""An exact interval join without pairing every point with every range of its group.

The starts of the ranges, numbered per group, cut the key space into
buckets.  A point falls in the bucket of the greatest start at or below it;
a range covers the buckets from its own start to the last start at or below
its end (all later buckets when it is open).

A run of buckets is put together from at most two blocks of each size 1, 2, 4,
and so on, and a point lies in one block of each size.  Points and ranges meet
on an equi-join of (group, size, block), so a range costs a number of rows
that grows with the logarithm of the number of starts, however long it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.operators.ordering import count_before, number_rows


def _block_sizes(last: Column) -> Column:
    """0 for single buckets, 1 for blocks of two, ..., up to one block that holds buckets 0 to ``last``."""
    return F.sequence(F.lit(0), F.length(F.bin(last)))


def covering_blocks(low: Column, high: Column, last: Column) -> Column:
    """The fewest aligned blocks, as structs (size, block), that make up the buckets ``low`` to ``high``."""

    def within(size: Column, block: Column) -> Column:
        width = F.pow(F.lit(2.0), size).cast("bigint")
        return (block * width >= low) & ((block + 1) * width <= high + 1)

    def of_size(size: Column) -> Column:
        width = F.pow(F.lit(2.0), size).cast("bigint")
        ends = F.array_distinct(F.array(F.floor((low + width - 1) / width), F.floor((high + 1) / width) - 1))
        own = F.filter(ends, lambda block: within(size, block) & ~within(size + 1, F.floor(block / 2)))
        return F.transform(own, lambda block: F.struct(size.alias("size"), block.alias("block")))

    return F.flatten(F.transform(_block_sizes(last), of_size))


def interval_join(points: DataFrame, ranges: DataFrame, group_cols: Sequence[str], point_key: str,
                  point_id: Sequence[str], start: str, end: str, is_open: str, range_id: Sequence[str]) -> DataFrame:
    """Pairs of (point, range) of the same group with start <= key <= end.

    An open range has no upper bound; a range whose end is null without being
    open, or lies below its start, or whose start is null, matches nothing.
    Returns the point's columns and the range's columns.
    """
    g, pid, rid = list(group_cols), list(point_id), list(range_id)
    valid = ranges.where(F.col(start).isNotNull() & (F.col(is_open) | (F.col(end).isNotNull() & (F.col(end) >= F.col(start)))))
    k = F.col(point_key)
    starts = number_rows(valid.select(*g, F.col(start).alias("_key")).distinct(), g, ["_key"], out="_b")
    last = starts.groupBy(*g).agg(F.max("_b").alias("_last"))
    items = starts.select(*g, "_key")
    p_probe = points.select(*g, k.alias("_key"), *pid).where(F.col("_key").isNotNull())
    p_bucket = count_before(items, p_probe, g, "_key", pid, inclusive=True, out="_bucket").where(F.col("_bucket") > 0)
    p_blocks = (p_bucket.join(last, on=g).withColumn("_size", F.explode(_block_sizes(F.col("_last"))))
                .withColumn("_block", F.floor(F.col("_bucket") / F.pow(F.lit(2.0), F.col("_size")))).drop("_bucket", "_last"))
    r_lo = valid.join(starts.withColumnRenamed("_key", start).withColumnRenamed("_b", "_lo"), on=[*g, start])
    r_probe = valid.where(~F.col(is_open)).select(*g, F.col(end).alias("_key"), *rid)
    r_hi = count_before(items, r_probe, g, "_key", rid, inclusive=True, out="_hi")
    spans = (r_lo.join(r_hi, on=[*g, *rid], how="left").join(last, on=g)
             .withColumn("_hi", F.when(F.col(is_open), F.col("_last")).otherwise(F.col("_hi")))
             .withColumn("_c", F.explode(covering_blocks(F.col("_lo"), F.col("_hi"), F.col("_last"))))
             .withColumn("_size", F.col("_c.size")).withColumn("_block", F.col("_c.block"))
             .drop("_lo", "_hi", "_last", "_c"))
    pairs = points.join(p_blocks, on=[*g, *pid]).join(spans, on=[*g, "_size", "_block"]).drop("_size", "_block")
    return pairs.where((F.col(start) <= k) & (F.col(is_open) | (k <= F.col(end))))
