"""Near-duplicate groups and repeated passages, against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from shardline.llm import ngram_join, repeats
from shardline.llm.components import connected_components

DOCS = "doc_id long, text string, n long"


def groups_by_brute_force(rows):
    sets = []
    for key, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append((key, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = {key: key for key, _ in sets}
    for a, mine in sets:
        for b, other in sets:
            both = len(mine & other)
            if a < b and both and 100 * both >= 80 * len(mine | other):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if root == old else root for key, root in group.items()}
    return {(key, len(mine), group[key]) for key, mine in sets}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    rows = []
    for _ in range(4):
        base = draw.choices(vocabulary, k=draw.randrange(30, 200))
        rows += [edited(draw, base, draw.randrange(0, 6)) for _ in range(25)]
    rows += [" ".join(draw.choices(vocabulary, k=12)) + " " + passage for _ in range(10)]
    rows += ["", None, " \n", "one two", "ONE  two", "one two three", "É a b c d", "é a b c d", rows[0], rows[0].upper()]
    return [(k, text, 1) for k, text in enumerate(rows)]


def as_set(frame):
    return {tuple(row) for row in frame.collect()}


def test_groups_equal_brute_force(spark, texts):
    assert as_set(ngram_join.similar_documents(spark.createDataFrame(texts, DOCS))) == groups_by_brute_force(texts)


def test_groups_larger_than_a_block_are_compared_whole(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 7)
    assert as_set(ngram_join.similar_documents(spark.createDataFrame(texts, DOCS))) == groups_by_brute_force(texts)


def test_repeated_rows_and_differing_rows_of_one_id(spark, texts):
    words = [f"v{k}" for k in range(90)]
    halves = [(300, " ".join(words[:60]), 1), (301, " ".join(words[30:]), 1)]
    # One id with texts of three groups, one with two unlike texts and none, and the least possible id.
    differing = [(200, texts[30][1], 1), (200, texts[55][1], 1), (200, texts[80][1], 1), (0, " ".join(words[::-1]), 1), (302, " ".join(words[::-1]), 1),
                 (303, " ".join(words[::2]), 1), (303, " ".join(words[1::2]), 1), (303, None, 1), (-2**63, " ".join(words[::3]), 1), (304, " ".join(words[::3]), 1)]
    rows = [*texts, *halves, *differing]
    docs = spark.createDataFrame(rows, DOCS)
    found = ngram_join.similar_documents(docs.union(docs))
    expected = groups_by_brute_force(rows)
    assert {(300, 56, 300), (301, 56, 301)} < expected
    assert as_set(found) == expected
    assert found.count() == 2 * len(rows)


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([*texts, (None, "no key", 1)], DOCS)
    kept = [row.doc_id for row in ngram_join.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([*{root for _, _, root in groups_by_brute_force(texts)}, None], key=str)


def test_no_documents_no_groups(spark):
    empty = spark.createDataFrame([], DOCS)
    assert ngram_join.similar_documents(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(300)] + [(500, 501), (501, 501), (None, 3)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 301)} | {501: 500}


def cut_by_brute_force(rows, length, keep_first):
    data = {key: (text or "").encode() for key, text, *_ in rows}
    count = Counter(text[k:k + length] for text in data.values() for k in range(len(text) - length + 1))
    seen, out = set(), set()
    for key, text in sorted(data.items()):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            string = text[k:k + length]
            if string in seen if keep_first else count[string] > 1:
                gone[k:k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(byte for byte, cut in zip(text, gone, strict=True) if not cut)
        out.add((key, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_kinds", [16_384, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, keep_first, most_kinds):
    monkeypatch.setattr(repeats, "MOST_KINDS", most_kinds)
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    passages = [letters(n) for n in (150, 199, 230, 900)]
    rows = [(k, letters(draw.randrange(0, 300)) + draw.choice(passages) + letters(draw.randrange(0, 90)), 1) for k in range(60)]
    rows += [(60, "ab" * 400, 1), (61, None, 1), (62, "", 1), (63, "x" * 199, 1), (64, "x" * 199, 1), (65, letters(70_000) + passages[3], 1), (66, rows[0][1], 1)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), keep_first=keep_first)
    assert as_set(found.drop("kept")) == cut_by_brute_force(rows, 200, keep_first)
