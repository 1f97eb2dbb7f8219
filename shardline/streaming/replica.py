"""A replica of every store table kept up to date from the change log read as a stream.

The state holds each item's last change, REMOVE included as a tombstone, by
the order (stream creation time, sequence number).  A micro-batch reduces its
own changes per item with a max over that order (combined on the map side),
then merges with the previous state by the same max, so a record that lands
after a newer record of its item never overwrites it, and a late REMOVE never
deletes a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.plans.items import STATE_COLUMNS, item_changes, latest_state
from shardline.streaming.store import BatchStore

_STATE = ["table_name", "item_key", "order_key", "keys", "stream_arn", "sequence_number", "event_name", "item"]


class ReplicaWriter:
    """``foreachBatch`` step: merge a batch of change records into the replica state."""

    def __init__(self, spark: SparkSession, catalog_loader, work_root: str):
        self.spark = spark
        self.catalog_loader = catalog_loader
        self.state = BatchStore(spark, f"{work_root.rstrip('/')}/state")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = item_changes(batch, self.catalog_loader())
        last = changes.groupBy("table_name", "item_key").agg(F.max(F.struct(
            "order_key", "keys", "stream_arn", "sequence_number", "event_name",
            F.col("new_image").alias("item"))).alias("_l"))
        fresh = last.select("table_name", "item_key", *[F.col("_l." + c).alias(c) for c in _STATE[2:]])
        prev = self.state.latest(before=batch_id)
        merged = fresh if prev is None else prev.select(*_STATE).unionByName(fresh)
        state = merged.groupBy("table_name", "item_key").agg(
            F.max(F.struct(*_STATE[2:])).alias("_s")).select(
            "table_name", "item_key", *[F.col("_s." + c).alias(c) for c in _STATE[2:]])
        self.state.write(state.repartition("table_name", "item_key"), batch_id)

    def replica(self) -> DataFrame:
        """The current replica: live items of the latest state."""
        state = self.state.latest()
        if state is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in STATE_COLUMNS))
        return state.where(F.col("event_name") != "REMOVE").select(*STATE_COLUMNS)


def run_replica(spark: SparkSession, records: DataFrame, catalog_loader, work_root: str, checkpoint: str,
                trigger: dict | None = None) -> ReplicaWriter:
    """Keep the replica under ``work_root`` up to date from the streaming DataFrame ``records``."""
    writer = ReplicaWriter(spark, catalog_loader, work_root)
    trig = trigger or {"availableNow": True}
    query = (records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(**trig).start())
    writer.query = query
    if trig.get("availableNow"):
        query.awaitTermination()
    return writer


def batch_replica(changes: DataFrame) -> DataFrame:
    """The same replica computed in one batch, for comparison."""
    return latest_state(changes).select(*STATE_COLUMNS)
