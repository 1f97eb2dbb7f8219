"""Record identity: one row per record out of repeated and re-landed rows.

A landed log holds exact repeats and records landed again later.  Both
helpers below keep one copy per key with a min-over-struct aggregate, which
Spark evaluates with a map-side partial aggregation, so repeats are combined
before the shuffle and no key is ever sorted whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.functions.sequence import seq_key

RECORD_ID = ("stream_arn", "shard_id", "event_id")
POSITION_ID = ("stream_arn", "shard_id", "sequence_number")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               count_col: str | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row that is least by ``order`` (then by all other columns).

    Column order of the input is kept; ``count_col`` adds the number of input
    rows per key, and ``also`` further named aggregates.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_first")
    aggs = [F.min(packed).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs, *also)
    cols = [F.col(c) if c in keys else F.col("_first." + c).alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols, *[c for c in out.columns if c not in (*keys, "_first", count_col)])


def first_landing(records: DataFrame, count_col: str | None = None) -> DataFrame:
    """One row per (stream_arn, shard_id, event_id): the copy fetched first, then least sequence number text."""
    return keep_first(records, RECORD_ID, ("fetched_at", "sequence_number"), count_col)


def positioned(records: DataFrame) -> DataFrame:
    """Records with a valid sequence number, one per (stream_arn, shard_id, sequence_number).

    Values come from the earliest fetched copy, then the least event id; a
    ``seq_key`` column is added.  Records with invalid numbers are left out
    (see :func:`invalid_positions` to report them).
    """
    valid = records.where(seq_key("sequence_number").isNotNull())
    kept = keep_first(valid, POSITION_ID, ("fetched_at", "event_id"))
    return kept.withColumn("seq_key", seq_key("sequence_number"))


def invalid_positions(records: DataFrame) -> DataFrame:
    """Records whose sequence number is not 1 to 40 ASCII digits."""
    return records.where(seq_key("sequence_number").isNull())


def with_seq_key(df: DataFrame, source: str = "sequence_number", out: str = "seq_key") -> DataFrame:
    return df.withColumn(out, seq_key(source))


def col_list(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]
