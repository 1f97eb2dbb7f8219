"""Block and allow rules for urls, matched by a sorted sweep.

A rule names a host and the beginning of a path; it fits the host and all its subdomains. With the host's
labels reversed, everything below a rule lies in one interval of the sorted keys, and the intervals are
nested or apart, never crossing. One range-partitioned sort puts urls and the two ends of each interval in
order. Along that order, the number of open intervals is a running sum, and the rule in force at a depth is
the last one opened at that depth: the top of a stack, kept by two window functions. An interval that
reaches into later partitions is opened again at the head of each, so partitions need no common task,
however many urls share a host.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.session import cut_lineage
from shardline.sources.tables import read_table

#: (verdict, host and path): rules of the crawl.
CRAWL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_CLOSE, _OPEN, _URL = 0, 1, 2


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(path_start: Column, host: Column) -> Column:
    """Sorts a host next to its subdomains, apart for each beginning of a path."""
    return F.concat(path_start, F.lit("\0"), F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host/path)."""
    return spark.createDataFrame([(v, r, *r.partition("/")[::2]) for v, r in rules], "verdict string, rule string, host string, path string") \
        .withColumn("path", F.concat(F.lit("/"), "path"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """For every row of `pages` (page_id, url): host, path, the longest rule that fits, and its verdict.

    Rules that differ only in their verdict count as one that blocks. Without a fitting rule the verdict is
    `otherwise`; so it is for a null url or one without ://, whose host and path are empty.
    """
    rules = rules.groupBy("rule", "host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = [r.n for r in rules.select(F.length("path").alias("n")).distinct().collect()]
    key = host_key(F.col("path"), F.col("host"))
    judged = F.struct("rule", "verdict")
    nothing = F.lit(None)
    ends = rules.select(judged.alias("rule"), F.explode(F.array(
        F.struct(key.alias("key"), F.lit(_OPEN).alias("kind")),
        F.struct(F.concat(key.substr(F.lit(1), F.length(key) - 1), F.lit("/")).alias("key"), F.lit(_CLOSE).alias("kind")))).alias("at")) \
        .select("at.key", "at.kind", "rule", nothing.cast("long").alias("row"), nothing.cast("long").alias("page_id"),
                nothing.cast("string").alias("host"), nothing.cast("string").alias("path"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.monotonically_increasing_id().alias("row"))
    starts = F.filter(F.array(*[F.lit(n) for n in sorted({0, *lengths})]), lambda n: n <= F.length("path"))
    points = urls.withColumn("n", F.explode(starts)) \
        .select(host_key(F.substring("path", F.lit(1), F.col("n")), F.col("host")).alias("key"), F.lit(_URL).alias("kind"),
                nothing.cast(ends.schema["rule"].dataType).alias("rule"), "row", "page_id", "host", "path")
    order = ["key", "kind", "row"]
    events = cut_lineage(points.unionByName(ends).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    reaching = events.where(F.col("kind") != _URL).groupBy("rule").agg(
        F.min("part").alias("first"), F.max("part").alias("last"), F.max(F.when(F.col("kind") == _OPEN, F.col("key"))).alias("key")) \
        .where("last > first").withColumn("part", F.explode(F.sequence(F.col("first") + 1, F.col("last")))) \
        .select("key", F.lit(_OPEN).alias("kind"), "rule", "part")
    swept = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("part", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("kind") == _OPEN, 1).when(F.col("kind") == _CLOSE, -1).otherwise(0)
    found = events.unionByName(reaching, allowMissingColumns=True) \
        .withColumn("depth", F.sum(step).over(swept)) \
        .withColumn("top", F.when(F.col("depth") > 0, F.last(F.when(F.col("kind") == _OPEN, F.col("rule")), ignorenulls=True).over(level))) \
        .where(F.col("kind") == _URL)
    best = F.max(F.when(F.col("top").isNotNull(), F.struct(F.length("top.rule").alias("n"), "top.rule", "top.verdict")))
    return found.groupBy("row", "page_id", "host", "path").agg(best.alias("best")) \
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def crawl_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every crawled page's url by the rules of the crawl."""
    return judge_urls(read_table(spark, base_dir, "pages"), rule_table(spark, CRAWL_RULES))
