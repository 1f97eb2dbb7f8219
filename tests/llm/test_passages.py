"""The full-text index and benchmark passages, against brute force."""

import random
import re

import numpy as np
import pytest

from shardline.llm import decontamination
from shardline.llm.fm_index import FmIndex

DOCS = "doc_id long, text string, items string"


def test_index_finds_every_occurrence():
    random_numbers = np.random.default_rng(3)
    text = random_numbers.integers(0, 5, 3000)
    text[-1] = 0
    patterns = np.array([[0, 0, 1], [0, 2, 2], [1, 2, 3], [4, 4, 4], [0, 0, 4]])
    which, position = FmIndex(text, 4).search(patterns)
    expected = set()
    for k, row in enumerate(patterns):
        pattern = row[row > 0]
        expected |= {(k, at) for at in range(len(text) - len(pattern) + 1) if (text[at:at + len(pattern)] == pattern).all()}
    assert set(zip(which.tolist(), position.tolist(), strict=True)) == expected


def overlap(rows, benchmark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    phrases = {}
    for item, text in benchmark:
        own = words(text)
        width = min(13, len(own))
        for k in range(len(own) - width + 1 if own else 0):
            phrases.setdefault(tuple(own[k:k + width]), set()).add(str(item))
    out = {}
    for key, text, _ in rows:
        own, hit, items = words(text), set(), set()
        for phrase, names in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k:k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    items |= names
        out[key] = (len(own), len(hit), sorted(items))
    return out


@pytest.fixture(scope="module")
def benchmark():
    draw = random.Random(2)
    items = [" ".join(draw.choices("alpha beta gamma delta été 9 ten".split(), k=n)) for n in (5, 13, 20, 40, 40)]
    return [*enumerate(items), (5, None), (6, "..."), (7, items[1])]


def test_overlap_equals_brute_force(spark, benchmark):
    draw = random.Random(4)
    rows = []
    for k in range(60):
        passage = (draw.choice(benchmark)[1] or "").upper().split()
        cut = draw.randrange(0, 10)
        rows.append((k, " ".join([*draw.choices(["alpha", "other", "beta"], k=draw.randrange(0, 40)), *passage[cut:], "end."]), "x"))
    rows += [(60, None, "x"), (61, "", "x"), (None, benchmark[1][1], "x")]
    phrases = decontamination.benchmark_phrases(spark.createDataFrame(benchmark, "item_id long, text string"))
    found = decontamination.find_passages(spark.createDataFrame(rows, DOCS), phrases).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found} == overlap(rows, benchmark)
    texts = {key: (text or "").encode() for key, text, _ in rows}
    cut = {r.doc_id: sum(len(re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", texts[r.doc_id][s.start:s.end])) for s in r.spans) for r in found}
    assert cut == {r.doc_id: r.n_hit for r in found}


def test_an_empty_benchmark_hits_nothing(spark):
    phrases = decontamination.benchmark_phrases(spark.createDataFrame([], "item_id long, text string"))
    found = decontamination.find_passages(spark.createDataFrame([(1, "some words", "x")], DOCS), phrases).first()
    assert (found.n_words, found.n_hit, found.spans) == (2, 0, [])


def test_a_large_benchmark_is_refused(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_BENCHMARK_BYTES", 3)
    with pytest.raises(ValueError, match="in parts"):
        decontamination.benchmark_phrases(spark.createDataFrame([(1, "four")], "item_id long, text string"))
