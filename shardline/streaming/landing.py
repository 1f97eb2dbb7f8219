"""Landing raw fetched pages continuously, with the batch landing's parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardline.operators.records import keep_first
from shardline.plans.pages import LANDED_COLUMNS, landing_batch
from shardline.streaming.store import BatchStore

KEYS = ("stream_arn", "shard_id", "sequence_number")


class PageLander:
    """``foreachBatch`` step: parse a batch of page fetches and merge it into the landed log.

    The landed log keeps one row per stream, shard and sequence number, from
    the earliest fetch; a page fetched again later adds nothing.
    """

    def __init__(self, spark: SparkSession, work_root: str):
        root = work_root.rstrip("/")
        self.spark = spark
        self.landed = BatchStore(spark, f"{root}/landed")
        self.quarantine = {k: BatchStore(spark, f"{root}/{k}") for k in ("bad_pages", "bad_records", "drained")}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parts = landing_batch(batch)
        prev = self.landed.latest(before=batch_id)
        merged = parts["records"] if prev is None else prev.select(*LANDED_COLUMNS).unionByName(parts["records"])
        self.landed.write(keep_first(merged, KEYS, ("fetched_at",)), batch_id)
        for name, store in self.quarantine.items():
            store.write(parts[name], batch_id)

    def result(self) -> DataFrame:
        out = self.landed.latest()
        if out is None:
            raise RuntimeError("nothing has been landed yet")
        return out


def run_page_landing(spark: SparkSession, pages: DataFrame, work_root: str, checkpoint: str,
                     trigger: dict | None = None) -> PageLander:
    """Land the streaming DataFrame of page fetches ``pages`` under ``work_root``."""
    lander = PageLander(spark, work_root)
    trig = trigger or {"availableNow": True}
    query = pages.writeStream.foreachBatch(lander).option("checkpointLocation", checkpoint).trigger(**trig).start()
    lander.query = query
    if trig.get("availableNow"):
        query.awaitTermination()
    return lander
