"""Distributed numbering, top-k and counting against plain Python on skewed groups."""

import random

from pyspark.sql import functions as F

from shardline.operators.ordering import count_before, number_rows, top_k


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    # One hot group holds a third of the rows.
    groups = ["hot"] * (n // 3) + [f"g{rnd.randrange(40)}" for _ in range(n - n // 3)]
    return [(g, rnd.randrange(10 ** 6), i) for i, g in enumerate(groups)]


def test_number_rows_is_dense_and_ordered(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k bigint, id bigint")
    got = {r["id"]: r["pos"] for r in number_rows(df, ["g"], ["k", "id"], num_partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i for i, r in enumerate(members, 1)})
    assert got == expected


def test_top_k_is_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k bigint, id bigint")
    got = {(r["g"], r["rank"]): r["id"] for r in top_k(df, ["g"], [F.col("k").desc(), F.col("id")], 3,
                                                        bucket_cols=["id"], buckets=5).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        expected.update({(g, i): r[2] for i, r in enumerate(members, 1)})
    assert got == expected


def test_count_before_matches_python(spark):
    rows = _rows(1200)
    items = spark.createDataFrame([(g, k) for g, k, _ in rows], "g string, key bigint")
    probes_rows = [("hot", 500000, 1), ("hot", rows[0][1], 2), ("g1", 0, 3), ("g2", 10 ** 7, 4)]
    probes = spark.createDataFrame(probes_rows, "g string, key bigint, pid bigint")
    for inclusive in (False, True):
        got = {r["pid"]: r["n_before"] for r in count_before(items, probes, ["g"], "key", ["pid"], inclusive).collect()}
        for g, k, pid in probes_rows:
            want = sum(1 for r in rows if r[0] == g and (r[1] <= k if inclusive else r[1] < k))
            assert got[pid] == want


def test_interval_join_matches_brute_force(spark):
    from shardline.operators.ranges import interval_join
    rnd = random.Random(3)
    ranges = []
    for i in range(60):
        s = rnd.randrange(1000)
        kind = rnd.random()
        if kind < 0.1:
            ranges.append(("a", f"r{i}", f"{s:05d}", None, True))
        elif kind < 0.15:
            ranges.append(("a", f"r{i}", f"{s:05d}", f"{max(0, s - 5):05d}", False))
        else:
            ranges.append(("a" if i % 3 else "b", f"r{i}", f"{s:05d}", f"{s + rnd.randrange(80):05d}", False))
    points = [("a" if i % 2 else "b", i, f"{rnd.randrange(1100):05d}") for i in range(200)]
    rdf = spark.createDataFrame(ranges, "g string, rid string, s string, e string, o boolean")
    pdf = spark.createDataFrame(points, "g string, pid bigint, k string")
    got = sorted((r["pid"], r["rid"]) for r in interval_join(pdf, rdf, ["g"], "k", ["pid"], "s", "e", "o", ["rid"]).collect())
    want = sorted((p[1], r[1]) for p in points for r in ranges
                  if p[0] == r[0] and r[2] <= p[2] and (r[4] or (r[3] is not None and r[3] >= r[2] and p[2] <= r[3])))
    assert got == want
