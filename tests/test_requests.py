"""Request jobs checked against a brute-force Python lookup."""

import os
import re

import pandas as pd
import pytest

from shardline.plans import requests

SEQ = re.compile(r"\A[0-9]{1,40}\Z")


def _norm_pos(p):
    if p is None:
        return None
    n = p.strip(" ").upper().replace("-", "_")
    return n if n in ("TRIM_HORIZON", "LATEST", "AT_SEQUENCE_NUMBER", "AFTER_SEQUENCE_NUMBER") else None


def brute_locate(base):
    req = pd.read_parquet(os.path.join(base, "read_requests.parquet"))
    lst = pd.read_parquet(os.path.join(base, "shard_listing.parquet"))
    req = req.astype(object).where(req.notna(), None)
    lst = lst.astype(object).where(lst.notna(), None)
    lst = lst.drop_duplicates(["stream_arn", "described_at", "shard_id"])
    latest = lst[lst.described_at == lst.groupby("stream_arn").described_at.transform("max")]
    out = []
    for r in req.itertuples():
        pos = _norm_pos(r.position)
        if pos not in ("AT_SEQUENCE_NUMBER", "AFTER_SEQUENCE_NUMBER"):
            continue
        if not (isinstance(r.sequence_number, str) and SEQ.match(r.sequence_number)):
            continue
        k = r.sequence_number.rjust(40, "0")
        best = None
        for s in latest[latest.stream_arn == r.stream_arn].itertuples():
            if not (isinstance(s.starting_sequence_number, str) and SEQ.match(s.starting_sequence_number)):
                continue
            start = s.starting_sequence_number.rjust(40, "0")
            e = s.ending_sequence_number
            is_open = e is None or e.strip(" \t\n\r\f\v") == ""
            if is_open:
                ok = start <= k
            else:
                ok = bool(SEQ.match(e)) and e.rjust(40, "0") >= start and start <= k <= e.rjust(40, "0")
            if ok and (best is None or s.listing_pos < best[0]):
                best = (s.listing_pos, s.shard_id)
        out.append((r.request_id, r.stream_arn, best[1] if best else None, best[0] if best else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_locate_sequence_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = sorted((tuple(r) for r in requests.locate_sequence(spark, base).collect()), key=repr)
    assert got == brute_locate(base)


def brute_late_records(base):
    cr = pd.read_parquet(os.path.join(base, "change_records.parquet"),
                         columns=["stream_arn", "shard_id", "sequence_number", "fetched_at"])
    pr = pd.read_parquet(os.path.join(base, "reader_progress.parquet"))
    cr = cr[cr.sequence_number.map(lambda s: isinstance(s, str) and bool(SEQ.match(s))).astype(bool)]
    landed = cr.groupby(["stream_arn", "shard_id", "sequence_number"]).fetched_at.min().reset_index()
    pr = pr.drop_duplicates(["consumer", "stream_arn", "shard_id", "commit_no"])
    pr = pr[pr.last_sequence_number.map(lambda s: isinstance(s, str) and bool(SEQ.match(s))).astype(bool)]
    out = []
    for (arn, shard), commits in pr.groupby(["stream_arn", "shard_id"]):
        recs = landed[(landed.stream_arn == arn) & (landed.shard_id == shard)]
        for consumer, cs in commits.groupby("consumer"):
            cs = cs.sort_values("commit_no")
            for r in recs.itertuples():
                k = r.sequence_number.rjust(40, "0")
                hit = next((c for c in cs.itertuples() if c.last_sequence_number.rjust(40, "0") >= k), None)
                if hit is not None and r.fetched_at > hit.committed_at:
                    out.append((consumer, arn, shard, r.sequence_number))
    return sorted(out)


def test_late_records_match_brute_force(spark, data_root):
    from shardline.plans import progress
    base = os.path.join(data_root, "odd")
    got = sorted((r["consumer"], r["stream_arn"], r["shard_id"], r["sequence_number"])
                 for r in progress.late_records_behind_progress(spark, base).collect())
    assert got == brute_late_records(base)


def test_request_read_sizes_match_brute_force(spark, data_root):
    from test_reads import brute_single_pass
    base = os.path.join(data_root, "odd")
    req = pd.read_parquet(os.path.join(base, "read_requests.parquet"))
    req = req.astype(object).where(req.notna(), None)
    listing = pd.read_parquet(os.path.join(base, "shard_listing.parquet"))
    listing = listing.astype(object).where(listing.notna(), None)
    records = pd.read_parquet(os.path.join(base, "change_records.parquet"),
                              columns=["stream_arn", "shard_id", "event_id", "sequence_number", "fetched_at"])
    want = []
    for r in req.itertuples():
        pos = _norm_pos(r.position)
        if pos is None:
            continue
        seq_ok = isinstance(r.sequence_number, str) and bool(SEQ.match(r.sequence_number))
        if pos in ("AT_SEQUENCE_NUMBER", "AFTER_SEQUENCE_NUMBER") and not seq_ok:
            continue
        if pos == "LATEST":
            want.append((r.request_id, 0, 0))
            continue
        sizes = {}
        rows = brute_single_pass(listing[listing.stream_arn == r.stream_arn], records, pos,
                                 r.sequence_number if pos != "TRIM_HORIZON" else None, sizes)
        want.append((r.request_id, sizes.get(r.stream_arn, 0), len(rows)))
    got = sorted(tuple(x) for x in requests.request_read_sizes(spark, base).collect())
    assert got == sorted(want)
