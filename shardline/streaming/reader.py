"""Continuous reads of a landed log as a stream, parents before children.

Records and shard listings may both arrive as streams, read by one query: a listing call that comes between
two batches of records counts from then on. Every micro-batch keeps what arrived, works out which selected
shards may be read by now, and delivers their records: for a shard released before, those that are new; for
one released now, all that have waited. Waiting records are written once, when they arrive.

A shard may be read once all its selected ancestors are drained. How long a closed shard's records may still
land can't be seen in the log. So a shard's descendants wait for the flush that ends a bounded run, or, given
``allowed_lateness_seconds``, until the log's fetch clock has passed the first listing call that showed the
shard closed by that much. Records of shards not listed yet wait until a listing names them.

All state is written under the micro-batch's id, and a replayed batch overwrites what it wrote before. A flush
has an id of its own between that of the last batch and the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.sequence import seq_key
from shardline.operators.lineage import distinct_listing, shard_closure, shard_lineage, shards_over_all_calls, with_bounds
from shardline.operators.ordering import number_rows
from shardline.operators.reads import listed_shards, replay_order, select_shards
from shardline.operators.records import keep_first
from shardline.session import cut_lineage
from shardline.streaming.store import BatchStore

SHARD = ["stream_arn", "shard_id"]
POS = [*SHARD, "sequence_number"]
OUTPUT_COLUMNS = [*POS, "event_id", "event_name", "keys", "new_image", "old_image"]
ROW_COLUMNS = [*OUTPUT_COLUMNS, "seq_key", "fetched_at"]
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}

#: Given a listing: the selected shards with ``rule``, ``bound_key``, ``depth`` and ``start_key``, and the pairs
#: (shard_id, ancestor) of its lineage.
Selection = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def latest_selection(position: str, number: str | None) -> Selection:
    """Shards read from a checkpoint, by the newest listing call of each stream."""
    def select(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        shards = listed_shards(listing)
        return select_shards(shards, position, number), shard_closure(shards)
    return select


def _lineage_of_all_calls(listing: DataFrame) -> DataFrame:
    shards = with_bounds(shards_over_all_calls(listing))
    return shards.select(*SHARD, "start_key").join(shard_lineage(shards).select(*SHARD, "depth", "above"), SHARD)


def any_call_selection() -> Selection:
    """Every shard reachable from a root in some listing call, with ``first_listed_at``; each is read whole."""
    def select(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        per_call = shard_lineage(distinct_listing(listing), graph_cols=["stream_arn", "described_at"]).where(F.col("depth").isNotNull())
        first = per_call.groupBy(*SHARD).agg(F.min("described_at").alias("first_listed_at"))
        lineage = _lineage_of_all_calls(listing)
        chosen = lineage.join(first, SHARD).withColumns({"rule": F.lit("all"), "bound_key": F.lit(None).cast("string")})
        return chosen, shard_closure(lineage)
    return select


def save_tips(spark: SparkSession, log: DataFrame, listing: DataFrame, path: str, start: Column | None = None) -> DataFrame:
    """Where a read from LATEST starts: the open shards of each stream's last listing call, with their tips.

    ``log`` and ``listing`` are the tables as of now, or as of the timestamp ``start``. The tips are saved under
    ``path`` at the first start; a later start returns them unchanged. A shard without records has a null tip.
    """
    store = BatchStore(spark, path)
    if not store.batches():
        start = F.current_timestamp() if start is None else start
        known = listing.where(F.col("described_at") <= start)
        open_shards = known.join(known.groupBy("stream_arn").agg(F.max("described_at").alias("described_at")), ["stream_arn", "described_at"], "left_semi")
        open_shards = with_bounds(distinct_listing(open_shards)).where("is_open").select(*SHARD)
        tips = log.where(F.col("fetched_at") <= start).groupBy(*SHARD).agg(F.max(seq_key("sequence_number")).alias("tip"))
        started = open_shards.join(tips, SHARD, "left").withColumn("is_start", F.lit(True))
        skipped = known.select(*SHARD).distinct().join(open_shards, SHARD, "left_anti").withColumns({"tip": F.lit(None).cast("string"), "is_start": F.lit(False)})
        store.write(started.unionByName(skipped), 0)
    return store.latest()


def tail_selection(tips: DataFrame) -> Selection:
    """The starting shards after their tips, and all shards that no call had listed at the start, read whole."""
    def select(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        lineage = _lineage_of_all_calls(listing)
        chosen = lineage.join(tips, SHARD, "left").where(F.coalesce("is_start", F.lit(True))) \
            .withColumns({"rule": F.when(F.col("tip").isNull(), "all").otherwise("after"), "bound_key": F.col("tip")}).drop("tip", "is_start")
        return chosen, shard_closure(lineage)
    return select


class ContinuousReader:
    """The ``foreachBatch`` step of a continuous read. Its state lies in folders below ``work_root``."""

    def __init__(self, spark: SparkSession, work_root: str, selection: Selection | None = None,
                 listing_loader: Callable[[], DataFrame] | None = None, allowed_lateness_seconds: int | None = None):
        self.spark, self.lateness = spark, allowed_lateness_seconds
        self.selection = selection or latest_selection("TRIM_HORIZON", None)
        self.stores = {name: BatchStore(spark, f"{work_root.rstrip('/')}/{name}") for name in
                       ("listing", "arrived", "rejected", "released", "delivered", "progress")}
        self.listing_loader = listing_loader or self.stores["listing"].read_all
        self.selected: tuple | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of records or, if it has the column ``listing``, of records and listing rows."""
        turn = 2 * batch_id
        if "listing" in batch.columns:
            listed = batch.where(F.col("listing").isNotNull()).select("listing.*")
            if not listed.isEmpty():
                self.stores["listing"].write(listed, turn)
            batch = batch.where(F.col("record").isNotNull()).select("record.*")
        rows = batch.withColumn("seq_key", seq_key("sequence_number"))
        self.stores["rejected"].write(rows.where("seq_key is null").drop("seq_key"), turn)
        self.stores["arrived"].write(rows.where("seq_key is not null").select(*ROW_COLUMNS), turn)
        self.deliver(turn, at_end=False)

    def flush(self) -> None:
        """Count closed and open shards alike as drained, once a bounded run has consumed its source."""
        turns = self.stores["arrived"].batches()
        if turns:
            self.deliver(turns[-1] + 1, at_end=True)

    def deliver(self, turn: int, at_end: bool) -> None:
        stores = self.stores
        listing, arrived = self.listing_loader(), stores["arrived"].read_all(before=turn + 1)
        if listing is None:
            return
        chosen, ancestors = self._selected(listing)
        ready = chosen if at_end else chosen.join(self._waiting(chosen, ancestors, listing, arrived), SHARD, "left_anti")
        before = stores["released"].read_all(before=turn)
        fresh = ready if before is None else ready.join(before, SHARD, "left_anti")
        stores["released"].write(fresh.select(*SHARD), turn)

        pool = keep_first(arrived.join(stores["released"].only(turn), SHARD, "left_semi"), POS, ("fetched_at", "event_id"))
        now = stores["arrived"].only(turn)
        if before is not None and now is not None:
            late = keep_first(now.join(before, SHARD, "left_semi"), POS, ("fetched_at", "event_id"))
            done = stores["delivered"].read_all(before=turn)
            pool = pool.unionByName(late if done is None else late.join(done.select(*POS), POS, "left_anti"))
        k, bound = F.col("seq_key"), F.col("bound_key")
        rows = pool.join(chosen.select(*SHARD, "rule", "bound_key", "depth", "start_key"), SHARD) \
            .where((F.col("rule") == "all") | ((F.col("rule") == "at") & (k >= bound)) | ((F.col("rule") == "after") & (k > bound)))
        ordered = number_rows(rows, ["stream_arn"], replay_order(), out="batch_pos")
        stores["delivered"].write(ordered.select(*ROW_COLUMNS, "batch_pos", F.lit(turn).cast("long").alias("turn")), turn)
        stores["progress"].write(stores["delivered"].only(turn).groupBy(*SHARD).agg(
            F.count("*").alias("n_records"), F.max_by("sequence_number", "seq_key").alias("last_sequence_number")), turn)

    def _selected(self, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Selected shards and lineage, worked out again only when another listing call has arrived."""
        seen = tuple(listing.agg(F.count("*"), F.max("described_at"), F.sum(F.xxhash64("shard_id", "described_at") % 1_000_003)).first())
        if self.selected is None or self.selected[0] != seen:
            self.selected = (seen, *[cut_lineage(part) for part in self.selection(listing)])
        return self.selected[1:]

    def _waiting(self, chosen: DataFrame, ancestors: DataFrame, listing: DataFrame, arrived: DataFrame) -> DataFrame:
        """Selected shards with a selected ancestor that isn't drained."""
        undrained = chosen.select(*SHARD)
        if self.lateness is not None:
            closed = with_bounds(listing).where("not is_open").groupBy(*SHARD).agg(F.min("described_at").alias("closed_at"))
            clock = arrived.groupBy("stream_arn").agg(F.max("fetched_at").alias("clock"))
            wait = F.make_interval(secs=F.lit(self.lateness).cast("decimal(18,6)"))
            undrained = undrained.join(closed.join(clock, "stream_arn").where(F.col("closed_at") + wait <= F.col("clock")), SHARD, "left_anti")
        return ancestors.join(undrained.withColumnRenamed("shard_id", "ancestor"), ["stream_arn", "ancestor"], "left_semi").select(*SHARD).distinct()

    def result(self) -> DataFrame:
        """Every delivered record, with the turn that delivered it and its place in that turn."""
        out = self.stores["delivered"].read_all()
        if out is None:
            raise RuntimeError("nothing has been read yet")
        return out

    def progress(self) -> DataFrame:
        """How many records of each shard have been delivered, and the last position."""
        return self.stores["progress"].read_all().groupBy(*SHARD).agg(
            F.sum("n_records").alias("n_records"), F.max_by("last_sequence_number", seq_key("last_sequence_number")).alias("last_sequence_number"))


def with_listings(records: DataFrame, listings: DataFrame) -> DataFrame:
    """One stream of records and of the listing calls that name their shards."""
    record, listing = F.struct(*records.columns).alias("record"), F.struct(*listings.columns).alias("listing")
    return records.select(record).unionByName(listings.select(listing), allowMissingColumns=True)


def run_continuous_read(reader: ContinuousReader, records: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Start reading the stream ``records`` (see :func:`with_listings`); returns the running query.

    Without a trigger, the read goes on until it is stopped, every five seconds. ``{"availableNow": True}`` reads
    what there is, delivers all that still waits, and returns the ended query.
    """
    trigger = trigger or DEFAULT_TRIGGER
    query = records.writeStream.foreachBatch(reader).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow"):
        query.awaitTermination()
        reader.flush()
    return query
