r"""Rules that keep documents which read like trusted ones, in DataFrame functions only.

Two multinomials over hashed words and word pairs are counted: one over all documents, one over those that
reviewers trust. A document's score is the logarithm of the ratio of its likelihoods under the two, divided
by its number of words and pairs, so that long and short documents compare. Documents that score below a
fixed threshold go, without drawing lots: the same corpus always keeps the same documents.

Before that come plain rules: a document with few words, or one that mostly repeats itself, goes in any case.

Words are runs of characters other than the space and \t \n \v \f \r.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.session import cut_lineage
from shardline.sources.tables import read_table

BUCKETS = 1 << 16
TRUSTED_SAMPLE = 100_000
PRIOR = 4.0  # occurrences that pull a bucket's ratio towards 1
THRESHOLD = -0.1
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
_GAPS = "\t\n\x0b\x0c\r"


def _without(text: Column, characters: str, instead: str = "") -> Column:
    return reduce(lambda rest, character: F.replace(rest, F.lit(character), F.lit(instead)), characters, text)


def _let(value: Column, use) -> Column:
    """Work `value` out once for all its uses in one expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _after(values: Column, n: int) -> Column:
    """The values from the n-th on (counted from 0), none if there are fewer."""
    return F.slice(values, F.lit(n + 1), F.greatest(F.size(values) - n, F.lit(0)))


def words_of(text: Column) -> Column:
    """The words of a text, in order; none of a null text."""
    return F.array_remove(F.split(_without(F.coalesce(text, F.lit("")), _GAPS, " "), " ", -1), "")


def _bucket(*hashes: Column) -> Column:
    """The bucket of a word given by its hash, or of a pair of words."""
    return F.pmod(hashes[0] if len(hashes) == 1 else F.xxhash64(*hashes), F.lit(BUCKETS)).cast("int")


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, how much likelier a trusted document holds it than any document, as a logarithm.

    All documents count. `trusted` names the trusted ones by doc_id; null ids name none. Of more than
    TRUSTED_SAMPLE, those with the lowest hashes speak for all, so that their ids fit into every task and no text is
    shuffled. Without trusted documents, all weights are 0.
    """
    known = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE).withColumn("trusted", F.lit(1))
    grams = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left") \
        .select("trusted", words_of(F.col("text")).alias("words")) \
        .select("trusted", F.explode(F.arrays_zip("words", _after(F.col("words"), 1).alias("following"))).alias("at")) \
        .select("trusted", F.xxhash64("at.words").alias("word"), F.when(F.col("at.following").isNotNull(), F.xxhash64("at.following")).alias("following")) \
        .select("trusted", F.explode(F.array(_bucket(F.col("word")), F.when(F.col("following").isNotNull(), _bucket(F.col("word"), F.col("following"))))).alias("bucket")) \
        .where("bucket is not null")
    counts = cut_lineage(grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")))
    total, total_trusted = counts.agg(F.sum("n"), F.sum("n_trusted")).first()
    prior = PRIOR * BUCKETS
    ratio = (F.col("n_trusted") * total / F.col("n") + prior) / ((total_trusted or 0) + prior)
    weights = [0.0] * BUCKETS
    for bucket, weight in counts.select("bucket", F.log(ratio)).collect():
        weights[bucket] = weight
    return weights


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more, the first time included."""
    def windows(known: Column, window) -> Column:
        return F.transform(_after(known, 2), lambda word, at: window(F.get(known, at), F.get(known, at + 1), word, at))

    def differ(known: Column) -> Column:
        return _let(windows(known, lambda a, b, c, at: F.xxhash64(a, b, c)), lambda found: F.size(found) == F.size(F.array_distinct(found)))

    def places(ordered: Column) -> Column:
        same = F.transform(ordered, lambda window, k: F.when(
            (window["text"] == F.get(ordered, k - 1)["text"]) | (window["text"] == F.get(ordered, k + 1)["text"]), window["at"]))
        return F.sort_array(F.array_compact(same))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda place, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - place, F.lit(3)))),
                           F.lit(0).cast("long"), lambda total, n: total + n)
    ordered = F.sort_array(windows(words, lambda a, b, c, at: F.struct(F.concat_ws(" ", a, b, c).alias("text"), at.alias("at"))))
    # Most texts repeat no window, which their hashes tell without sorting.
    return F.when(differ(words), F.lit(0).cast("long")).otherwise(_let(_let(ordered, places), covered))


def text_signals(text: Column, words: Column) -> dict[str, Column]:
    """The counts that the plain rules and their reports need."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^ {_GAPS}]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long")),
        "n_repeat_words": repeated_words(words)}


def judge_documents(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """For every row of `docs` (doc_id, text): its counts, score, base_failed and kept.

    A null or empty text has no words, the score 0, and fails. Equal texts get equal results.
    """
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")

    def sum_of(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda total, word: total + F.get(table, _bucket(word))) + F.aggregate(
            F.zip_with(hashes, _after(hashes, 1), lambda word, following: F.when(following.isNotNull(), _bucket(word, following))),
            F.lit(0.0), lambda total, bucket: total + F.coalesce(F.get(table, bucket), F.lit(0.0)))
    score = _let(F.transform("words", lambda word: F.xxhash64(word)), sum_of) / F.greatest(2 * F.size("words") - 1, F.lit(1))
    judged = docs.select("doc_id", "text", words_of(F.col("text")).alias("words")) \
        .select("doc_id", *[value.alias(name) for name, value in text_signals(F.col("text"), F.col("words")).items()], score.alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def kept_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document, trusting those that reviewers labelled as good."""
    docs = read_table(spark, base_dir, "documents")
    trusted = read_table(spark, base_dir, "labels").where("quality = 1")
    return judge_documents(docs, bucket_weights(docs, trusted))
