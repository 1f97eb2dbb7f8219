"""Vector codes against a plain computation over all parts and entries."""

import hashlib
import random

import numpy as np

from shardline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """(vec_id, code, error) of all rows, and the codebooks, without blocks or boxes."""
    kept = [(key, vector) for key, vector, *_ in rows if vector is not None and all(x is not None and np.isfinite(x) for x in vector)]
    kept.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    points = np.floor(np.array([vector for _, vector in kept], dtype=np.float32).astype(float) * 256).astype(int)
    parts = np.split(points, 16, axis=1)
    books = [part[:64].copy() for part in parts]

    def nearest(part, book):
        return ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(2):
        for part, book in zip(parts, books):
            taken = nearest(part, book).argmin(axis=1)
            for entry in set(taken):
                mine = part[taken == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
    found = [nearest(part, book) for part, book in zip(parts, books)]
    codes = np.stack([f.argmin(axis=1) for f in found], axis=1)
    errors = sum(f.min(axis=1) for f in found)
    return [(key, "".join(f"{c:02x}" for c in code), int(error)) for (key, _), code, error in zip(kept, codes, errors)], np.stack(books)


def check(spark, rows):
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected, expected_books = plain_codes(rows)
    assert sorted((tuple(row) for row in codes.select("vec_id", "code", "error").collect()), key=str) == sorted(expected, key=str)
    assert np.array_equal(books, expected_books)


def made_up_vectors(n, size, seed):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    return [(k, [x + draw.gauss(0, 0.05) for x in draw.choice(centres)], k % 3 or None, "x") for k in range(n)]


def test_codes_equal_a_plain_computation(spark):
    rows = made_up_vectors(1500, 64, 1)
    odd = [(2000, None, 1, None), (2001, [None] + [0.5] * 63, 1, None), (2002, [float("nan")] * 64, 2, None), (2003, [float("inf")] * 64, 2, None),
           (None, [0.25] * 64, None, None), rows[7], rows[7]]
    check(spark, rows + odd)


def test_equal_vectors_and_ties_take_the_first_entry(spark):
    check(spark, [(k, [float(k % 2)] * 32, 1, None) for k in range(300)])


def test_few_or_no_vectors(spark):
    check(spark, made_up_vectors(3, 16, 2))
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert codes.collect() == [] and books.size == 0


def test_short_vectors_count_as_filled_with_zeros(spark):
    rows = [(1, [1.0] * 20, 1, None), (2, [1.0] * 5, 1, None), (3, [], 1, None)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (16, 3, 2) and sorted(row.vec_id for row in codes.collect()) == [1, 2, 3]


def test_curve_order_keeps_neighbours_together():
    grid = np.array([(a, b) for a in range(16) for b in range(16)])
    walk = grid[vector_codes.curve_order(grid)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_query_adds_errors_by_label(spark, tmp_path):
    rows = made_up_vectors(200, 64, 3)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    expected, books = plain_codes(rows)
    label = {row[0]: row[2] for row in rows}
    totals = {}
    for key, _, error in expected:
        totals[label[key]] = totals.get(label[key], 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert sorted(tuple(row) for row in got) == sorted((key, code, error, totals[label[key]], digest) for key, code, error in expected)
