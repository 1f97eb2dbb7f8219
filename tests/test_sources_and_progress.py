"""Paged live source, error policies, resuming from progress and idempotent merges."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from shardline.plans import progress
from shardline.sources.tables import Tables

# A made-up paged source: three pages per shard, each with three records named 100-102.
PAGES = {}
for tok, nxt in (("1000", "2000"), ("2000", "3000"), ("3000", None)):
    PAGES[tok] = ([f'{{"dynamodb": {{"Keys": {{"id": {{"N": "{tok}{n}"}}}}, '
                   f'"NewImage": {{"id": {{"N": "{tok}{n}"}}, "name": {{"S": "{n}"}}}}, '
                   f'"SequenceNumber": "{i + int(tok) // 1000 * 3}"}}}}'
                   for i, n in enumerate((100, 101, 102))], nxt)


def page_functions():
    """Page functions built inside the test so that Spark ships them to its workers by value."""
    pages = dict(PAGES)

    def fetch_three_pages(stream_arn, shard_id, position, sequence_number, token, limit):
        return pages["1000" if token is None else token]

    def fetch_with_empty_page(stream_arn, shard_id, position, sequence_number, token, limit):
        # Pages of 10, 0, 9 and 1 records with empty bodies.
        sizes = [10, 0, 9, 1]
        i = 0 if token is None else int(token)
        nxt = str(i + 1) if i + 1 < len(sizes) else None
        return ["{}"] * sizes[i], nxt

    return fetch_three_pages, fetch_with_empty_page


def _shards(spark):
    return spark.createDataFrame([("s", "a"), ("s", "b")], "stream_arn string, shard_id string")


def test_second_resume_after_commit_is_empty(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = Tables(spark, base)
    who = progress.first_consumer(t.reader_progress)
    recs = progress._records(t)
    first = progress.resume(recs, t.shard_listing, t.reader_progress, who)
    assert first.count() > 0
    commits = progress.commit_resumed(spark, first, t.reader_progress, t.shard_listing)
    updated = t.reader_progress.unionByName(commits.select(*t.reader_progress.columns))
    again = progress.resume(recs, t.shard_listing, updated, who)
    assert again.count() == 0


def test_a_shard_listed_before_its_parent_loses_no_records(spark, tmp_path):
    """P hangs below B, which a later listing call adds; the read starts inside B."""
    from shardline.streaming.reader import ContinuousReader, latest_selection
    schema = ("stream_arn string, described_at timestamp, listing_pos bigint, shard_id string, parent_shard_id string, "
              "starting_sequence_number string, ending_sequence_number string")
    day = lambda n: datetime(2026, 12, n)
    calls = [("s", day(1), 1, "P", "B", "21", None)]
    reader = ContinuousReader(spark, str(tmp_path), latest_selection("AT_SEQUENCE_NUMBER", "15"), lambda: spark.createDataFrame(calls, schema))
    def batch(*rows):
        return spark.createDataFrame([("s", shard, f"e{number}", "INSERT", number, "{}", None, None, day(1)) for shard, number in rows],
                                     "stream_arn string, shard_id string, event_id string, event_name string, sequence_number string, "
                                     "keys string, new_image string, old_image string, fetched_at timestamp")
    reader(batch(("P", "21"), ("P", "22")), 0)
    calls += [("s", day(2), 1, "B", None, "10", "20"), ("s", day(2), 2, "P", "B", "21", None)]
    reader(batch(("B", "14"), ("B", "16"), ("P", "23")), 1)
    reader.flush()
    assert sorted(row.sequence_number for row in reader.result().collect()) == ["16", "21", "22", "23"]
