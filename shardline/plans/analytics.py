"""Volume reports over the change log: daily net changes, shard throughput, hot items and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.values import canonical_json
from shardline.operators.ordering import top_k
from shardline.operators.records import first_landing
from shardline.sources.tables import Tables


def _records(t: Tables) -> DataFrame:
    return first_landing(t.change_records.select("stream_arn", "shard_id", "event_id", "event_name", "keys",
                                                 "size_bytes", "sequence_number", "fetched_at",
                                                 "approximate_creation_time"))


def _tables(t: Tables) -> DataFrame:
    return t.stream_catalog.groupBy("stream_arn").agg(F.first("table_name").alias("table_name"))


def net_changes_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily inserts, updates and deletes per store table."""
    t = Tables(spark, base_dir)
    per_stream = _records(t).groupBy("stream_arn", F.to_date("approximate_creation_time").alias("day")).agg(
        F.count(F.when(F.col("event_name") == "INSERT", 1)).alias("n_insert"),
        F.count(F.when(F.col("event_name") == "MODIFY", 1)).alias("n_modify"),
        F.count(F.when(F.col("event_name") == "REMOVE", 1)).alias("n_remove"))
    out = per_stream.join(_tables(t), on="stream_arn").groupBy("table_name", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_insert", "n_modify", "n_remove")])
    return out.withColumn("net", F.col("n_insert") - F.col("n_remove"))


def shard_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and bytes per shard per hour, to find hot partitions."""
    recs = _records(Tables(spark, base_dir))
    return recs.groupBy("stream_arn", "shard_id", F.date_trunc("hour", "approximate_creation_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("size_bytes").cast("bigint").alias("total_bytes"))


def shard_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream, the share of records in its busiest shard and in its busiest shard hour, to size splits."""
    hours = shard_throughput(spark, base_dir)
    shards = hours.groupBy("stream_arn", "shard_id").agg(
        F.sum("n_records").alias("n"), F.min(F.struct((-F.col("n_records")).alias("less"), "hour", "shard_id")).alias("peak"))
    streams = shards.groupBy("stream_arn").agg(
        F.sum("n").alias("n_records"), F.min(F.struct((-F.col("n")).alias("less"), "shard_id")).alias("busiest"), F.min("peak").alias("peak"))
    return streams.select(
        "stream_arn", "n_records", F.col("busiest.shard_id").alias("busiest_shard"), (-F.col("busiest.less") / F.col("n_records")).alias("shard_share"),
        F.col("peak.shard_id").alias("peak_shard"), F.col("peak.hour").alias("peak_hour"), (-F.col("peak.less")).alias("peak_records"),
        (-F.col("peak.less") / F.col("n_records")).alias("peak_share"))


def hot_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most changed items of each stream."""
    recs = _records(Tables(spark, base_dir)).withColumn("item_key", canonical_json("keys"))
    counts = recs.groupBy("stream_arn", "item_key").agg(F.count(F.lit(1)).alias("n_records"),
                                                       F.min("keys").alias("keys"))
    ranked = top_k(counts, ["stream_arn"], [F.col("n_records").desc(), F.col("keys"), F.col("item_key")], k,
                   out="item_rank", bucket_cols=["item_key"])
    return ranked.select("stream_arn", F.col("item_rank").cast("int").alias("item_rank"), "keys", "n_records")


def approx_distinct_items(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct items changed per store table and day (HyperLogLog++)."""
    t = Tables(spark, base_dir)
    recs = t.change_records.select("stream_arn", "keys", "approximate_creation_time").join(_tables(t), on="stream_arn")
    return recs.groupBy("table_name", F.to_date("approximate_creation_time").alias("day")).agg(
        F.approx_count_distinct(canonical_json("keys"), rsd).cast("double").alias("est_items"))


def approx_record_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record size per stream."""
    recs = _records(Tables(spark, base_dir))
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    out = recs.groupBy("stream_arn").agg(q.alias("_q"))
    return out.select("stream_arn", *[F.col("_q")[i].cast("bigint").alias(n)
                                      for i, n in enumerate(("p50", "p90", "p99"))])


# Reference SQL (DuckDB, tables as views under their names) for the exact reports above.

_FIRST_LANDING = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY stream_arn, shard_id, event_id
                               ORDER BY fetched_at, sequence_number) AS rn
  FROM change_records),
f AS (SELECT * FROM r WHERE rn = 1),
t AS (SELECT stream_arn, first(table_name) AS table_name FROM stream_catalog GROUP BY stream_arn)
"""

DAILY_NET_CHANGES_SQL = _FIRST_LANDING + """
SELECT t.table_name, CAST(timezone('UTC', f.approximate_creation_time) AS DATE) AS day,
       count(*) FILTER (WHERE event_name = 'INSERT') AS n_insert,
       count(*) FILTER (WHERE event_name = 'MODIFY') AS n_modify,
       count(*) FILTER (WHERE event_name = 'REMOVE') AS n_remove,
       count(*) FILTER (WHERE event_name = 'INSERT') - count(*) FILTER (WHERE event_name = 'REMOVE') AS net
FROM f JOIN t USING (stream_arn) GROUP BY 1, 2
"""

SHARD_SKEW_SQL = _FIRST_LANDING + """,
h AS (SELECT stream_arn, shard_id, date_trunc('hour', timezone('UTC', approximate_creation_time)) AS hour, count(*) AS n FROM f GROUP BY 1, 2, 3),
s AS (SELECT stream_arn, shard_id, sum(n) AS n FROM h GROUP BY 1, 2),
b AS (SELECT *, sum(n) OVER (PARTITION BY stream_arn) AS total, row_number() OVER (PARTITION BY stream_arn ORDER BY n DESC, shard_id) AS k FROM s),
p AS (SELECT *, row_number() OVER (PARTITION BY stream_arn ORDER BY n DESC, hour, shard_id) AS k FROM h)
SELECT b.stream_arn, CAST(b.total AS BIGINT) AS n_records, b.shard_id AS busiest_shard, b.n / b.total AS shard_share,
       p.shard_id AS peak_shard, p.hour AS peak_hour, p.n AS peak_records, p.n / b.total AS peak_share
FROM b JOIN p USING (stream_arn) WHERE b.k = 1 AND p.k = 1
"""

HOURLY_SHARD_THROUGHPUT_SQL = _FIRST_LANDING + """
SELECT stream_arn, shard_id, date_trunc('hour', timezone('UTC', approximate_creation_time)) AS hour,
       count(*) AS n_records, sum(size_bytes) AS total_bytes
FROM f GROUP BY 1, 2, 3
"""
