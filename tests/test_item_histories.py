"""Item histories, order and lost changes against plain Python over whole small tables."""

import json
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shardline.operators.ordering import with_previous


def read(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def as_value(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True) if text is not None else None
    except ValueError:
        return text


def histories(base):
    """Each item's records in order: by creation of their stream, then number, then event id."""
    created = {row["stream_arn"]: (row["table_name"], row["created_at"]) for row in read(base, "stream_catalog")}
    first = {}
    for name in ("change_records", "recreated_records"):
        for row in read(base, name):
            row["table_name"], row["created"] = (row["table_name"], row["stream_created_at"]) if "table_name" in row else created[row["stream_arn"]]
            row["recreated"] = name == "recreated_records"
            key = (row["stream_arn"], row["shard_id"], row["event_id"])
            order = (row["fetched_at"], row["sequence_number"])
            if key not in first or order < first[key][0]:
                first[key] = (order, row)
    out = defaultdict(list)
    for _, row in first.values():
        number = row["sequence_number"]
        if number.isascii() and number.isdigit() and len(number) <= 40:
            out[row["table_name"], as_value(row["keys"])].append(row)
    for rows in out.values():
        rows.sort(key=lambda row: (row["created"], int(row["sequence_number"]), row["event_id"]))
    return out


def test_previous_rows_cross_partitions(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "a", "a", "b", None]), k, str(k)) for k in range(400)]
    wanted, last = {}, {}
    for group, k, _ in rows:
        wanted[k] = last.get(group)
        last[group] = str(k)
    df = spark.createDataFrame(rows, "g string, k long, v string").repartition(5)
    got = with_previous(df, ["g"], ["k"], ["v"], num_partitions=13)
    assert {row.k: row.v0 for row in got.select("k", F.col("previous.v").alias("v0")).collect()} == wanted
