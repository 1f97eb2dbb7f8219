"""Lineage over small listings: a chain with an unlisted root parent, splits, cycles and deep chains."""

from pyspark.sql import functions as F

from shardline.operators.lineage import shard_closure, shard_lineage, with_bounds
from shardline.operators.reads import listed_shards, select_shards

LISTING_SCHEMA = ("stream_arn string, described_at timestamp, listing_pos bigint, shard_id string, "
                  "parent_shard_id string, starting_sequence_number string, ending_sequence_number string")

# A seven-shard chain whose first parent X is not listed; G is open.
CHAIN = [
    ("A", "X", "168986800000000010966096476", "168986800000000010966096477"),
    ("B", "A", "169713500000000013292899684", "169713500000000013292899685"),
    ("C", "B", "170481300000000008600933631", "170481300000000008600933632"),
    ("D", "C", "170481300000000008600993637", "170481300000000008600993638"),
    ("E", "D", "171997500000000008527703141", "171997500000000008527703142"),
    ("F", "E", "172875200000000012689616964", "172875200000000012689616965"),
    ("G", "F", "173750800000000011849530822", None),
]


def listing(spark, shards, stream="s1"):
    rows = [(stream, "2026-12-01 00:00:00", i, s, p, a, b) for i, (s, p, a, b) in enumerate(shards)]
    df = spark.createDataFrame(rows, "stream_arn string, at string, listing_pos bigint, shard_id string, "
                                     "parent_shard_id string, starting_sequence_number string, "
                                     "ending_sequence_number string")
    return df.withColumn("described_at", F.to_timestamp("at")).drop("at")


def depths(df):
    return {r["shard_id"]: (r["root_shard_id"], r["depth"]) for r in df.collect()}


def test_chain_depth_and_root(spark):
    lin = depths(shard_lineage(listing(spark, CHAIN)))
    assert lin["A"] == ("A", 0)
    assert lin["G"] == ("A", 6)
    assert lin["D"] == ("A", 3)


def test_ancestors_of_b_are_a(spark):
    shards = listed_shards(listing(spark, CHAIN))
    closure = shard_closure(shards).where(F.col("shard_id") == "B").collect()
    assert [(r["ancestor"], r["distance"]) for r in closure] == [("A", 1)]


def test_latest_selects_open_shard(spark):
    chosen = select_shards(listed_shards(listing(spark, CHAIN)), "LATEST").collect()
    assert [r["shard_id"] for r in chosen] == ["G"]


def test_at_end_of_c_selects_c_and_descendants(spark):
    chosen = select_shards(listed_shards(listing(spark, CHAIN)), "AT_SEQUENCE_NUMBER",
                           "170481300000000008600933632").collect()
    assert sorted(r["shard_id"] for r in chosen) == ["C", "D", "E", "F", "G"]
    assert {r["shard_id"]: r["rule"] for r in chosen}["C"] == "at"


def test_number_before_horizon_selects_nothing(spark):
    assert select_shards(listed_shards(listing(spark, CHAIN)), "AT_SEQUENCE_NUMBER", "0").count() == 0


def test_checkpoint_in_open_shard_matches_it(spark):
    chosen = select_shards(listed_shards(listing(spark, CHAIN)), "AFTER_SEQUENCE_NUMBER",
                           "173750800000000011849530823").collect()
    assert [r["shard_id"] for r in chosen] == ["G"]


def test_checkpoint_in_gap_matches_nothing(spark):
    gap = "169000000000000000000000000"
    assert select_shards(listed_shards(listing(spark, CHAIN)), "AT_SEQUENCE_NUMBER", gap).count() == 0


def test_horizon_selects_whole_chain_in_order(spark):
    from shardline.operators.lineage import rank_shards
    shards = listed_shards(listing(spark, CHAIN)).where(F.col("depth").isNotNull())
    ranked = sorted(rank_shards(shards).collect(), key=lambda r: r["shard_rank"])
    assert [r["shard_id"] for r in ranked] == list("ABCDEFG")


def test_cycle_is_reported_not_followed(spark):
    shards = [("P", "Q", "1", "2"), ("Q", "P", "3", "4"), ("R", "Q", "5", None), ("S", None, "6", None)]
    lin = {r["shard_id"]: r for r in shard_lineage(listing(spark, shards)).collect()}
    assert lin["P"]["depth"] is None and lin["Q"]["depth"] is None and lin["R"]["depth"] is None
    assert lin["P"]["on_cycle"] and lin["Q"]["on_cycle"] and not lin["R"]["on_cycle"]
    assert lin["S"]["depth"] == 0


def test_deep_chain_has_no_depth_limit(spark):
    n = 300
    shards = [(f"s{i:04d}", f"s{i - 1:04d}" if i else None, str(i * 10 + 1), str(i * 10 + 9)) for i in range(n)]
    lin = depths(shard_lineage(listing(spark, shards)))
    assert lin[f"s{n - 1:04d}"] == ("s0000", n - 1)


def test_split_children_share_parent(spark):
    shards = [("R", None, "1", "9"), ("L1", "R", "10", None), ("L2", "R", "10", None)]
    lin = depths(shard_lineage(listing(spark, shards)))
    assert lin["L1"] == ("R", 1) and lin["L2"] == ("R", 1)


def test_blank_end_is_open(spark):
    df = with_bounds(listing(spark, [("A", None, "1", "  ")])).collect()[0]
    assert df["is_open"] and df["ending_sequence_number"] is None and df["end_key"] is None
