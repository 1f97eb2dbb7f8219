"""Bounded reads checked against a brute-force Python reader, and the reader fixture with an inverted range."""

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shardline.operators.reads import listed_shards, select_shards, single_pass
from shardline.plans import reads
from shardline.sources.tables import Tables

SEQ = re.compile(r"\A[0-9]{1,40}\Z")


def _valid(s):
    return isinstance(s, str) and bool(SEQ.match(s))


def _blank(s):
    return s is None or s.strip(" \t\n\r\f\v") == ""


def brute_single_pass(listing: pd.DataFrame, records: pd.DataFrame, position: str, number: str | None,
                      shard_counts: dict | None = None):
    out = []
    key = number.rjust(40, "0") if number else None
    listing = listing.drop_duplicates(["stream_arn", "described_at", "shard_id"])
    for arn, rows in listing.groupby("stream_arn"):
        latest = rows[rows.described_at == rows.described_at.max()]
        shards = {r.shard_id: r for r in latest.itertuples()}
        depth = {}
        for sid in shards:
            seen, cur, d = set(), sid, 0
            while True:
                parent = shards[cur].parent_shard_id
                if parent is None or parent not in shards:
                    depth[sid] = d
                    break
                if cur in seen:
                    break
                seen.add(cur)
                cur, d = parent, d + 1
        start = lambda r: r.starting_sequence_number.rjust(40, "0") if _valid(r.starting_sequence_number) else None
        if position == "TRIM_HORIZON":
            chosen = {s: ("all", None) for s in depth}
        elif position == "LATEST":
            chosen = {}
        else:
            hits = []
            for r in latest.itertuples():
                s, e = start(r), r.ending_sequence_number
                is_open = _blank(e)
                ek = e.rjust(40, "0") if not is_open and _valid(e) else None
                if s is not None and s <= key and (is_open or (ek is not None and ek >= s and key <= ek)):
                    hits.append((r.listing_pos, r.shard_id))
            chosen = {}
            if hits:
                first = min(hits)[1]
                chosen[first] = ("at" if position.startswith("AT") else "after", key)
                changed = True
                while changed:
                    changed = False
                    for sid, r in shards.items():
                        if sid not in chosen and r.parent_shard_id in chosen:
                            chosen[sid] = ("all", None)
                            changed = True
        if shard_counts is not None:
            shard_counts[arn] = len(chosen)
        recs = records[(records.stream_arn == arn) & records.shard_id.isin(list(chosen))]
        recs = recs.loc[recs.sequence_number.map(_valid).astype(bool)]
        recs = recs.sort_values(["fetched_at", "event_id"]).drop_duplicates(
            ["stream_arn", "shard_id", "sequence_number"], keep="first")
        rows_out = []
        for r in recs.itertuples():
            rule, b = chosen[r.shard_id]
            k = r.sequence_number.rjust(40, "0")
            if rule == "at" and k < b or rule == "after" and k <= b:
                continue
            sh = shards[r.shard_id]
            rows_out.append(((depth.get(r.shard_id, 10 ** 9), start(sh) or "~", r.shard_id, k), r))
        rows_out.sort(key=lambda x: x[0])
        for pos, (_, r) in enumerate(rows_out, 1):
            out.append((arn, pos, r.shard_id, r.sequence_number, r.event_id))
    return sorted(out)


def _load(data_root, folder):
    base = os.path.join(data_root, folder)
    listing = pd.read_parquet(os.path.join(base, "shard_listing.parquet"))
    records = pd.read_parquet(os.path.join(base, "change_records.parquet"),
                              columns=["stream_arn", "shard_id", "event_id", "sequence_number", "fetched_at"])
    return base, listing.astype(object).where(listing.notna(), None), records


@pytest.mark.parametrize("position,number", [
    ("TRIM_HORIZON", None),
    ("LATEST", None),
    ("AFTER_SEQUENCE_NUMBER", "100000500000000000000000000"),
    ("AT_SEQUENCE_NUMBER", "100000700000000000000000000"),
])
def test_single_pass_matches_brute_force(spark, data_root, position, number):
    base, listing, records = _load(data_root, "odd")
    got = reads.single_pass_read(spark, base, position, number).select(
        "stream_arn", "replay_pos", "shard_id", "sequence_number", "event_id").collect()
    assert sorted(tuple(r) for r in got) == brute_single_pass(listing, records, position, number)


def _fixture(spark):
    # The reader fixture: a chain where D's end is below its start and E starts where D does;
    # each shard holds one record at its start number except D.
    chain = [
        ("A", "X", "168986800000000010966096476", "168986800000000010966096477"),
        ("B", "A", "169713500000000013292899684", "169713500000000013292899685"),
        ("C", "B", "170481300000000008600933631", "170481300000000008600933632"),
        ("D", "C", "170481300000000008600993637", "170481300000000008600933938"),
        ("E", "D", "170481300000000008600993637", "170481300000000008600993638"),
        ("F", "E", "172875200000000012689616964", "172875200000000012689616965"),
        ("G", "F", "173750800000000011849530822", None),
    ]
    listing = spark.createDataFrame(
        [("s", "2026-12-01 00:00:00", i, *row) for i, row in enumerate(chain)],
        "stream_arn string, at string, listing_pos bigint, shard_id string, parent_shard_id string, "
        "starting_sequence_number string, ending_sequence_number string").withColumn(
        "described_at", F.to_timestamp("at")).drop("at")
    recs = spark.createDataFrame(
        [("s", sid, f"e{sid}", "INSERT", start, "2026-12-01 00:00:00") for sid, _, start, _ in chain if sid != "D"],
        "stream_arn string, shard_id string, event_id string, event_name string, sequence_number string, at string"
    ).withColumn("fetched_at", F.to_timestamp("at")).drop("at").withColumns(
        {"keys": F.lit('{"id":{"N":"1"}}'), "new_image": F.lit(None).cast("string"),
         "old_image": F.lit(None).cast("string")})
    return listing, recs


def test_reader_fixture_single_pass_reads_six_records_in_lineage_order(spark):
    listing, recs = _fixture(spark)
    rows = sorted(single_pass(recs, listing, "TRIM_HORIZON").rows.collect(), key=lambda r: r["replay_pos"])
    assert [r["shard_id"] for r in rows] == ["A", "B", "C", "E", "F", "G"]


def test_reader_fixture_latest_reads_nothing(spark):
    listing, recs = _fixture(spark)
    assert single_pass(recs, listing, "LATEST").rows.count() == 0


def test_a_read_below_a_parent_cycle_follows_the_children(spark):
    """X and Y name each other as parent; R hangs below them, and U below R."""
    rows = [("X", "Y", "1", "4"), ("Y", "X", "5", "9"), ("R", "X", "10", "19"), ("U", "R", "20", None), ("A", None, "30", None)]
    listing = spark.createDataFrame([("s", i, *row) for i, row in enumerate(rows)],
                                    "stream_arn string, listing_pos bigint, shard_id string, parent_shard_id string, "
                                    "starting_sequence_number string, ending_sequence_number string").withColumn("described_at", F.lit("2026-12-01").cast("timestamp"))
    shards = listed_shards(listing)
    taken = lambda number: {r.shard_id: r.rule for r in select_shards(shards, "AT_SEQUENCE_NUMBER", number).collect()}
    assert taken("12") == {"R": "at", "U": "all"}
    assert taken("6") == {"Y": "at", "X": "all", "R": "all", "U": "all"}
    assert {r.shard_id for r in select_shards(shards, "TRIM_HORIZON").collect()} == {"A"}


def test_reports_built_on_reads_agree_with_the_numbered_read(spark, data_root, tmp_path):
    """First records, progress, summaries and batches skip the numbering; the numbered read says what they must give."""
    base = os.path.join(data_root, "sf0.001")
    log = reads.single_pass_read(spark, base, rejected_root=str(tmp_path / "rejected")).toPandas().sort_values(["stream_arn", "replay_pos"])
    first = reads.oldest_records(spark, base, 3).toPandas().sort_values(["stream_arn", "replay_pos"])
    pd.testing.assert_frame_equal(first.reset_index(drop=True), log[log.replay_pos <= 3].reset_index(drop=True), check_dtype=False)

    progress = {(r.stream_arn, r.shard_id): (r.n_records, r.last_sequence_number) for r in reads.read_progress(spark, base).collect() if r.n_records}
    assert progress == {key: (len(rows), max(rows.sequence_number, key=int)) for key, rows in log.groupby(["stream_arn", "shard_id"])}

    number = sorted(log.sequence_number, key=int)[len(log) // 2]
    after = reads.single_pass_read(spark, base, "AFTER_SEQUENCE_NUMBER", number).toPandas().sort_values(["stream_arn", "replay_pos"])
    images = after[after.new_image.notna()].groupby("stream_arn").new_image.apply(list).to_dict()
    found = {}
    for row in sorted(reads.new_image_batches_after_sequence(spark, base, number).collect()):
        assert len(row.images) == 10 or row.images == images[row.stream_arn][-len(row.images):]
        found.setdefault(row.stream_arn, []).extend(row.images)
    assert found == images

    ledger = {row.stream_arn for row in Tables(spark, base).stream_catalog.where("table_name = 'ledger'").collect()}
    counts = {row.event_name: row.n_changes for row in reads.change_summary_after_checkpoint(spark, base, number=number).collect()}
    assert counts == after[after.stream_arn.isin(ledger)].event_name.value_counts().to_dict()
    rejected = spark.read.parquet(str(tmp_path / "rejected" / "v=00000001"))
    assert all(not _valid(row.sequence_number) for row in rejected.collect())
