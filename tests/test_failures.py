"""Reads past failed shards, on a made-up lineage: a splits into b and c, d follows b, and e stands alone."""

import json

import pytest

from shardline.plans.failures import read_past_failures

PARENTS = {"a": None, "b": "a", "c": "a", "d": "b", "e": "gone"}


def page(shard, token, following, numbers, at=1):
    body = numbers if isinstance(numbers, str) else json.dumps([{"dynamodb": {"SequenceNumber": n}} for n in numbers])
    return ("s", shard, token, following, at, body)


FIRST = [page("a", "a1", "a2", ["1", "2"]), page("a", "a2", None, [3, "x"]),
         page("b", "b1", "b2", ["10"]), page("b", "b2", "b3", '[{"dynamodb":'), page("b", "b3", None, ["12"]),
         page("c", "c1", "c2", ["9", "10"]), page("c", "c1", "c2", '[{"dyn', at=0),
         page("d", "d1", None, ["20"]), page("e", "e1", None, [])]
REFETCHED = page("b", "b2", "b3", ["11", "10"], at=5)


def write(spark, folder, pages):
    spark.createDataFrame(pages, "stream_arn string, shard_id string, page_token string, next_token string, at long, records_json string") \
        .selectExpr("*", "timestamp_seconds(at) AS fetched_at").drop("at").write.parquet(f"{folder}/record_pages.parquet")
    shards = [("s", k, name, parent, str(k), None) for k, (name, parent) in enumerate(PARENTS.items())]
    spark.createDataFrame(shards * 2 + [("unread", 0, "z", None, "0", None)], "stream_arn string, listing_pos long, shard_id string, "
                          "parent_shard_id string, starting_sequence_number string, ending_sequence_number string") \
        .selectExpr("*", "timestamp_seconds(0) AS described_at").write.parquet(f"{folder}/shard_listing.parquet")


def test_failed_shards_hold_their_descendants_until_a_good_refetch(spark, tmp_path):
    write(spark, tmp_path / "first", FIRST)
    write(spark, tmp_path / "second", [*FIRST, REFETCHED])
    root = str(tmp_path / "out")
    found = {row.shard_id: tuple(row)[2:] for row in read_past_failures(spark, str(tmp_path / "first"), root).collect()}
    assert found == {"a": ("processed", 3, "3", None), "b": ("failed", 1, "10", "b2"), "c": ("pending", 2, "10", None),
                     "d": ("held", 0, None, None), "e": ("processed", 0, None, None)}
    assert [tuple(row) for row in spark.read.parquet(f"{root}/failures/v=00000001").collect()] == [("s", "b", "b2")]

    found = {row.shard_id: tuple(row)[2:] for row in read_past_failures(spark, str(tmp_path / "second"), root).collect()}
    assert found["b"] == ("processed", 3, "12", None) and found["d"] == ("processed", 1, "20", None)
    deliveries = [[(row.shard_id, row.sequence_number) for row in spark.read.parquet(f"{root}/records/v=0000000{run}").orderBy("depth", "start_key", "seq_key").collect()]
                  for run in (1, 2)]
    assert deliveries == [[("a", "1"), ("a", "2"), ("a", "3"), ("b", "10"), ("c", "9"), ("c", "10")], [("b", "11"), ("b", "12"), ("d", "20")]]


def test_the_fail_policy_stops_before_anything_is_written(spark, tmp_path):
    write(spark, tmp_path / "in", FIRST)
    with pytest.raises(RuntimeError, match="s/b can't be read at page b2"):
        read_past_failures(spark, str(tmp_path / "in"), str(tmp_path / "out"), "fail")
    assert not (tmp_path / "out").exists()
