"""Continuous reads over small made-up logs, whose files arrive while the read goes on."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shardline.streaming.reader import (ContinuousReader, any_call_selection, latest_selection, run_continuous_read, save_tips, tail_selection,
                                        with_listings)

RECORDS = ("stream_arn string, shard_id string, sequence_number string, event_id string, event_name string, keys string, new_image string, "
           "old_image string, fetched_at timestamp")
LISTINGS = ("stream_arn string, described_at timestamp, listing_pos long, shard_id string, parent_shard_id string, starting_sequence_number string, "
            "ending_sequence_number string")
START = datetime(2026, 12, 1)
NOW = {"availableNow": True}


class Log:
    """Folders of records and listing calls, read by one query that can be stopped and started again."""

    def __init__(self, spark, root, selection=None, lateness=None):
        self.spark, self.root, self.selection, self.lateness = spark, root, selection, lateness

    def land(self, hour, records=(), shards=()):
        at = START + timedelta(hours=hour)
        rows = [("s", shard, number, f"e{number}", "INSERT", "{}", image, None, at) for shard, number, image in records]
        calls = [("s", at, k, *shard) for k, shard in enumerate(shards)]
        self.spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{self.root}/records")
        self.spark.createDataFrame(calls, LISTINGS).coalesce(1).write.mode("append").parquet(f"{self.root}/listings")

    def read(self, flush):
        """Go on from the checkpoint with a new reader, as after a restart."""
        streams = [self.spark.readStream.schema(schema).parquet(f"{self.root}/{name}") for name, schema in (("records", RECORDS), ("listings", LISTINGS))]
        reader = ContinuousReader(self.spark, f"{self.root}/work", self.selection or any_call_selection(), allowed_lateness_seconds=self.lateness)
        query = with_listings(*streams).writeStream.foreachBatch(reader).option("checkpointLocation", f"{self.root}/checkpoint").trigger(**NOW).start()
        query.awaitTermination()
        if flush:
            reader.flush()
        rows = reader.result().orderBy("turn", "batch_pos").collect()
        return [(row.shard_id, row.sequence_number, row.new_image) for row in rows]


PARENT, CHILD = ("a", None, "1", None), ("b", "a", "10", None)
CLOSED = ("a", None, "1", "9")


def test_flush_and_restart_neither_lose_nor_repeat(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.land(0, [("a", "2", "x"), ("b", "10", "y"), ("c", "20", "z"), ("a", "bad", "x")], [PARENT])
    assert log.read(flush=False) == [("a", "2", "x")]
    log.land(1, [("a", "1", "x"), ("a", "2", "again"), ("b", "11", "y")], [CLOSED, CHILD])
    first = [("a", "2", "x"), ("a", "1", "x")]
    assert log.read(flush=False) == first
    flushed = first + [("b", "10", "y"), ("b", "11", "y")]
    assert log.read(flush=True) == flushed
    assert log.read(flush=True) == flushed
    log.land(2, [("b", "10", "again"), ("b", "12", "y")], [("c", "b", "20", None)])
    assert log.read(flush=False) == flushed + [("b", "12", "y")]
    assert log.read(flush=True) == flushed + [("b", "12", "y"), ("c", "20", "z")]


def test_listing_calls_release_children_while_records_flow(spark, tmp_path):
    log = Log(spark, str(tmp_path), lateness=3600)
    log.land(0, [("a", "2", "x"), ("b", "10", "y")], [PARENT, CHILD])
    log.land(1, [("b", "11", "y")], [CLOSED, CHILD])
    assert log.read(flush=False) == [("a", "2", "x")]
    log.land(1.5, [("a", "3", "late")])
    assert log.read(flush=False) == [("a", "2", "x"), ("a", "3", "late")]
    log.land(2, [("b", "12", "y")])
    assert log.read(flush=False) == [("a", "2", "x"), ("a", "3", "late"), ("b", "10", "y"), ("b", "11", "y"), ("b", "12", "y")]


def test_read_from_latest_starts_after_the_saved_tips(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.land(0, [("a", "9", "old"), ("o", "1", "old")], [("a", None, "1", None), ("o", None, "1", "5"), ("e", None, "1", None)])
    log.land(2, [("a", "10", "new"), ("a", "8", "late"), ("o", "4", "late"), ("e", "3", "new"), ("n", "20", "new")], [("a", None, "1", "12"), ("n", "a", "20", None)])
    tables = [spark.read.parquet(f"{log.root}/{name}") for name in ("records", "listings")]
    for start in (START + timedelta(hours=1), START + timedelta(hours=9)):
        tips = save_tips(spark, *tables, f"{log.root}/tips", F.lit(start))
        assert {row.shard_id: row.tip and int(row.tip) for row in tips.where("is_start").collect()} == {"a": 9, "e": None}
    log.selection = tail_selection(tips)
    assert sorted(log.read(flush=False)) == [("a", "10", "new"), ("e", "3", "new")]
    assert log.read(flush=True)[-1] == ("n", "20", "new")


def test_bounded_run_delivers_from_a_sequence_number(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.land(0, [("a", str(n), "x") for n in range(1, 6)] + [("b", "10", "y"), ("o", "3", "z")], [CLOSED, CHILD, ("o", None, "1", "9")])
    reader = ContinuousReader(spark, f"{log.root}/work", latest_selection("AFTER_SEQUENCE_NUMBER", "3"),
                              listing_loader=lambda: spark.read.parquet(f"{log.root}/listings"))
    run_continuous_read(reader, spark.readStream.schema(RECORDS).parquet(f"{log.root}/records"), f"{log.root}/checkpoint", NOW)
    assert [row.sequence_number for row in reader.result().orderBy("turn", "batch_pos").collect()] == ["4", "5", "10"]
    assert {(row.shard_id, row.n_records, row.last_sequence_number) for row in reader.progress().collect()} == {("a", 2, "5"), ("b", 1, "10")}


def test_default_trigger_is_every_five_seconds(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.land(0, [("a", "2", "x")], [PARENT])
    reader = ContinuousReader(spark, f"{log.root}/work", listing_loader=lambda: spark.read.parquet(f"{log.root}/listings"))
    query = run_continuous_read(reader, spark.readStream.schema(RECORDS).parquet(f"{log.root}/records"), f"{log.root}/checkpoint")
    try:
        assert query.isActive
        query.processAllAvailable()
        assert reader.result().count() == 1
    finally:
        query.stop()
    with pytest.raises(ValueError):
        latest_selection("SOMEWHERE", None)(spark.read.parquet(f"{log.root}/listings"))
