"""Runs against a search that tries every period."""

import hashlib
import random

from shardline.llm import periodic_runs


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            length = end - start
            if length >= max(6, 4 * q) and not any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, q)):
                found.append((start, length, q))
            start = end - q + 1
    return sorted(found)


def made_up_texts():
    """Words drawn from few letters, with phrases said over and over and single words changed."""
    draw = random.Random(12)
    for _ in range(300):
        words = []
        while len(words) < draw.choice((0, 5, 40, 150)):
            phrase = draw.choices("abcAB"[: draw.randrange(1, 6)], k=draw.randrange(1, 9))
            words += phrase * draw.choice((1, 2, 4, 5, 9)) + phrase[: draw.randrange(len(phrase))]
            if draw.random() < 0.3:
                words[draw.randrange(len(words))] = draw.choice("xyz")
        yield " ".join(words)


ODD_TEXTS = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "\ta  a\na a a\x0ba ", "é é é é é é ß", "a A a A a A a A", "a\x1fb " * 6, "a b " * 30_000 + "c"]


def test_runs_equal_those_of_a_plain_search(spark):
    texts = [*made_up_texts(), *ODD_TEXTS]
    docs = spark.createDataFrame([*[(k, text, 1) for k, text in enumerate(texts)], (None, "b b b b b b", 1)], "doc_id long, text string, runs int")
    rows = periodic_runs.periodic_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = ("b b b b b b" if row.doc_id is None else texts[row.doc_id] or "").encode().split()
        wanted = plain_runs(words) if len(words) < 1000 else [(0, 60_000, 2)]
        assert [tuple(run) for run in row.runs] == wanted
        dropped = {k for start, length, q in wanted for k in range(start + q, start + length)}
        assert row.collapsed == b" ".join(word for k, word in enumerate(words) if k not in dropped).decode()


def test_report_names_the_longest_run(spark):
    text = "x " + "a b " * 4 + "y " + "c " * 8 + "z"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"1,8,2\n10,8,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b y c z").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(second)[1:] == (0, None, None, None, nothing, nothing, None)


def test_long_runs_recolour_few_segments():
    words = [k % 3 for k in range(100_000)]
    assert periodic_runs.find_runs(words) == [(0, 100_000, 3)]
