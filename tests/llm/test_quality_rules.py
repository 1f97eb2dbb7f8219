"""Plain rules against a plain count, and the trusted ratio on made-up documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shardline.llm import quality_rules


def plain_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {at + k for at, window in enumerate(windows) if count[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


ODD_TEXTS = [
    None, "", " \n\t", "one", "a b", "a b c", "a a a a", "a b c a b c a", "x y z x y z q x y", "\n\n a \n a \n\n", "a\x0bb\x0cc\rd\te", " a", "ß é # 𝒳 | <b>",
    "l1 l1\nl1 l1\n \n \nl1 l1", "w " * 300]


def test_counts_equal_a_plain_count(spark):
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choices(["a", "b", "c", " ", " ", "\n", "#", "é"], k=draw.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, n_words int")
    got = quality_rules.judge_documents(docs, [0.0] * quality_rules.BUCKETS).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_signals(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words) and row.kept == (not row.base_failed)


def made_up_documents():
    """Invented words; every fourth document is junk with signs behind them."""
    draw, words = random.Random(3), [a + b for a in "bdfgklm" for b in ("an", "el", "ir", "os", "ut")]
    for key in range(240):
        text = draw.choices(words, k=draw.randrange(60, 300))
        yield key, " ".join(w + draw.choice(["$$$", "***"]) for w in text) if key % 4 == 0 else " ".join(text)


def test_documents_unlike_trusted_ones_go(spark):
    rows = [*made_up_documents(), (None, "null id", ), (3, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(120) if k % 4] + [(None,), (1,)], "doc_id long")
    got = quality_rules.judge_documents(docs, quality_rules.bucket_weights(docs, trusted))
    assert {row.doc_id for row in got.where(~F.col("base_failed") & ~F.col("kept")).collect()} == set(range(0, 240, 4))


def test_without_trusted_documents_only_the_plain_rules_count(spark):
    docs = spark.createDataFrame(list(made_up_documents()), "doc_id long, text string")
    weights = quality_rules.bucket_weights(docs, docs.limit(0))
    assert quality_rules.judge_documents(docs, weights).where("kept = base_failed").count() == 0
    assert set(quality_rules.bucket_weights(docs.limit(0), docs)) == {0.0}
