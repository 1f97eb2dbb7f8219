"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, its component's smallest node, for each node of `links` (a, b; longs) but the roots.

    Alternates two steps: every node's larger neighbours are tied to its smallest neighbour, then its
    smaller ones are. Each shortens long chains, so the rounds grow with the logarithm of their length.
    Neighbourhoods are only reduced to a minimum and joined, never gathered. A null end makes no link.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(smaller.union(least).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
