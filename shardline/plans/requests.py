"""Jobs over read requests: checkpoint validation, shard location and read sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.sequence import is_valid_seq, normalise_position, seq_key
from shardline.operators.lineage import shard_closure
from shardline.operators.ordering import count_before
from shardline.operators.reads import AFTER, AT, listed_shards, located
from shardline.operators.records import positioned
from shardline.sources.tables import Tables


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``position_norm``, ``status`` and ``seq_key``."""
    norm = normalise_position("position")
    num = F.col("sequence_number")
    status = (F.when(norm.isNull(), "unknown_position")
              .when(norm.isin(AT, AFTER),
                    F.when(num.isNull(), "missing_number").when(~is_valid_seq(num), "invalid_number")
                    .otherwise("ok"))
              .when(num.isNotNull(), "number_ignored").otherwise("ok"))
    return requests.select("*", norm.alias("position_norm"), status.alias("status"),
                           seq_key(num).alias("seq_key"))


def validate_read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise and check every read request's checkpoint."""
    return checked_requests(Tables(spark, base_dir).read_requests).select(
        "request_id", "position_norm", "status", "seq_key")


def _sequence_requests(t: Tables) -> DataFrame:
    req = checked_requests(t.read_requests)
    return req.where(F.col("position_norm").isin(AT, AFTER) & F.col("seq_key").isNotNull())


def _locate(t: Tables, shards: DataFrame) -> DataFrame:
    req = _sequence_requests(t)
    found = located(shards, req.select("stream_arn", F.col("seq_key").alias("bound_key"), "request_id"))
    return req.select("request_id", "stream_arn", "position_norm", "seq_key").join(
        found.select("request_id", "shard_id", "listing_pos"), on="request_id", how="left")


def locate_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each sequence-number request, the first listed shard whose range holds the number."""
    t = Tables(spark, base_dir)
    return _locate(t, listed_shards(t.shard_listing)).select("request_id", "stream_arn", "shard_id",
                                                              "listing_pos")


def shards_from_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each sequence-number request, the matching shard and all its descendants."""
    t = Tables(spark, base_dir)
    shards = listed_shards(t.shard_listing)
    hit = _locate(t, shards).where(F.col("shard_id").isNotNull())
    closure = shard_closure(shards)
    below = closure.join(hit.select("request_id", "stream_arn", F.col("shard_id").alias("ancestor")),
                         on=["stream_arn", "ancestor"]).select("request_id", "shard_id", "distance")
    return hit.select("request_id", "shard_id", F.lit(0).alias("distance")).unionByName(below)


def _records_per_shard(t: Tables) -> tuple[DataFrame, DataFrame]:
    recs = positioned(t.change_records.select("stream_arn", "shard_id", "sequence_number", "fetched_at",
                                              "event_id"))
    counts = recs.groupBy("stream_arn", "shard_id").agg(F.count(F.lit(1)).alias("n_total"))
    return recs, counts


def _kept_in_start_shard(recs: DataFrame, counts: DataFrame, hit: DataFrame) -> DataFrame:
    """Records of each request's start shard kept by AT (>= n) or AFTER (> n)."""
    g = ["stream_arn", "shard_id"]
    items = recs.select(*g, F.col("seq_key").alias("key"))
    probes = hit.select(*g, F.col("seq_key").alias("key"), "request_id",
                        (F.col("position_norm") == AFTER).alias("_after"))
    before = count_before(items, probes, g, "key", ["request_id"], inclusive="_after")
    return (hit.join(before, on=[*g, "request_id"], how="left").join(counts, on=g, how="left")
            .withColumn("n_kept", F.coalesce(F.col("n_total"), F.lit(0)) - F.coalesce(F.col("n_before"), F.lit(0))))


def filter_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each valid request, how many records of each starting shard its position rule keeps."""
    t = Tables(spark, base_dir)
    shards = listed_shards(t.shard_listing)
    req = checked_requests(t.read_requests).where(F.col("status") == "ok")
    recs, counts = _records_per_shard(t)
    g = ["stream_arn", "shard_id"]
    horizon = (req.where(F.col("position_norm") == "TRIM_HORIZON").select("request_id", "stream_arn")
               .join(shards.where(F.col("listed_parent").isNull()).select(*g), on="stream_arn")
               .join(counts, on=g, how="left")
               .select("request_id", "shard_id", F.lit("all").alias("rule"),
                       F.coalesce("n_total", F.lit(0)).alias("n_records")))
    latest = (req.where(F.col("position_norm") == "LATEST").select("request_id", "stream_arn")
              .join(shards.where("is_open").select(*g), on="stream_arn")
              .select("request_id", "shard_id", F.lit("tip").alias("rule"), F.lit(0).cast("bigint").alias("n_records")))
    hit = _locate(t, shards).where(F.col("shard_id").isNotNull()).join(
        req.select("request_id"), on="request_id", how="left_semi")
    kept = _kept_in_start_shard(recs, counts, hit).select(
        "request_id", "shard_id",
        F.when(F.col("position_norm") == AT, "at").otherwise("after").alias("rule"),
        F.col("n_kept").alias("n_records"))
    return horizon.unionByName(latest).unionByName(kept).withColumn("n_records", F.col("n_records").cast("bigint"))


def request_read_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every valid request, how many shards and records a single pass from its checkpoint returns."""
    t = Tables(spark, base_dir)
    shards = listed_shards(t.shard_listing)
    req = checked_requests(t.read_requests).where(F.col("status").isin("ok", "number_ignored"))
    recs, counts = _records_per_shard(t)
    g = ["stream_arn", "shard_id"]
    reach = shards.where(F.col("depth").isNotNull()).select(*g).join(counts, on=g, how="left")
    per_stream = reach.groupBy("stream_arn").agg(F.count(F.lit(1)).alias("_s"),
                                                 F.sum(F.coalesce("n_total", F.lit(0))).alias("_r"))
    horizon = (req.where(F.col("position_norm") == "TRIM_HORIZON").select("request_id", "stream_arn")
               .join(per_stream, on="stream_arn", how="left")
               .select("request_id", F.col("_s").alias("n_shards"), F.col("_r").alias("n_records")))
    closure = shard_closure(shards)
    below = (closure.join(counts, on=g, how="left")
             .groupBy("stream_arn", F.col("ancestor").alias("shard_id"))
             .agg(F.count(F.lit(1)).alias("_ds"), F.sum(F.coalesce("n_total", F.lit(0))).alias("_dr")))
    hit = _locate(t, shards).where(F.col("shard_id").isNotNull()).join(
        req.select("request_id"), on="request_id", how="left_semi")
    kept = _kept_in_start_shard(recs, counts, hit).join(below, on=g, how="left").select(
        "request_id", (F.lit(1) + F.coalesce("_ds", F.lit(0))).alias("n_shards"),
        (F.col("n_kept") + F.coalesce("_dr", F.lit(0))).alias("n_records"))
    sized = horizon.unionByName(kept)
    out = req.select("request_id").join(sized, on="request_id", how="left")
    return out.select("request_id", F.coalesce("n_shards", F.lit(0)).cast("bigint").alias("n_shards"),
                      F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

CHECKED_REQUESTS_SQL = """
WITH n AS (SELECT *, replace(upper(trim(position)), '-', '_') AS p FROM read_requests),
k AS (
  SELECT *, CASE WHEN p IN ('TRIM_HORIZON', 'LATEST', 'AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER') THEN p END AS pn,
         coalesce(regexp_full_match(sequence_number, '[0-9]{1,40}'), false) AS ok_number
  FROM n)
SELECT request_id, pn AS position_norm,
       CASE WHEN pn IS NULL THEN 'unknown_position'
            WHEN pn IN ('AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER') THEN
              CASE WHEN sequence_number IS NULL THEN 'missing_number'
                   WHEN NOT ok_number THEN 'invalid_number' ELSE 'ok' END
            WHEN sequence_number IS NOT NULL THEN 'number_ignored' ELSE 'ok' END AS status,
       CASE WHEN ok_number THEN lpad(sequence_number, 40, '0') END AS seq_key
FROM k
"""
