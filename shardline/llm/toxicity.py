"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Texts are folded first: look-alike letters of other scripts and digits standing for letters become plain
Latin letters. An Aho-Corasick automaton then finds every lexicon stem that begins a word. Matches inside
an exception phrase don't count. The summed weights, as such and per word of text, give a probability.

Null and empty texts are scored as texts without matches. Documents without a label, or labelled null,
are scored but never learned from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.words import byte_class, key_column, shingles_of, slices, words_of
from shardline.session import cut_lineage
from shardline.sources.tables import read_table

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = str.maketrans(
    "аеорсухкмтвніїјѕԁɡαεοριυνκτ" "013457@$",
    "aeopcyxkmtbhiijsdgaeopiuvkt" "oieastas",
)
#: Phrases in which a word of abuse means something harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "pond scum", "idiot proof")

STEM_LENGTHS = range(4, 9)
SAMPLE_ROWS = 20_000  # labelled documents to learn from, at most
LEAST_SHARE = 0.01  # of toxic documents that hold a stem; which bounds the number of stems looked up
LEAST_DOCUMENTS = 4
LEAST_Z = 3.0

_NOT_WORD = byte_class((0, 47), (58, 96), (123, 127))
_WORD = re.compile(r"[^\W_]+")
_FEATURES = "f0 double, f1 double, f2 double"


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


def stems_of(text: str) -> set[str]:
    """The words of a text and their first letters, from which a lexicon is chosen."""
    found = set(_WORD.findall(fold(text)))
    return found | {word[:k] for word in found for k in STEM_LENGTHS if k < len(word)}


@dataclass(frozen=True)
class Lexicon:
    """Weighted stems, phrases that excuse them, and the fitted logistic curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = (-2.0, 1.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float, float]:
    """Total weight of the matched words, that weight per word of text, and how many words matched."""
    if not len(automaton) or not text:
        return 0.0, 0.0, 0.0
    folded = fold(text)
    excused_to, best = -1, {}
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalnum():
            continue
        if weight == 0.0:
            excused_to = max(excused_to, end)
            best = {at: w for at, w in best.items() if at < start}
        elif start > excused_to:
            best[start] = max(weight, best.get(start, 0.0))
    total = sum(best.values())
    n_words = 1 + folded.count(" ") + folded.count("\n")
    return math.log1p(total), math.log1p(100 * total / n_words), math.log1p(len(best))


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    """One text at a time, so that a batch of long ones isn't copied whole; a null one is empty."""
    return (text.as_py() or "" for text in batch.column("text"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of five words: mostly the same for near copies of one text."""
    for part in slices(batches, "doc_id", "text"):
        doc, value = shingles_of(words_of(part, ~_NOT_WORD), len(part.keys), 5)
        least = np.full(len(part.keys), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, doc, value)
        yield pa.record_batch({"doc_id": key_column(part.keys), "signature": pa.array(least.view(np.int64))})


def _counts(docs: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many documents each stem occurs, added up within a task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.record_batch({"stem": pa.array(list(seen), pa.string()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return rows

        for text in (text for batch in batches for text in _texts(batch)):
            seen.update(stems_of(text) if wanted is None else stems_of(text) & wanted)
            if len(seen) > 200_000:
                yield flush()
        yield flush()

    return docs.select("doc_id", "text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def choose_stems(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Stems much likelier in toxic documents, weighted by log odds.

    Of a stem and a longer one found nearly as often, the longer one is taken, as it hits fewer other words.
    A longer stem found less often is left out, unless it says much more than the shorter one.
    """
    widened = {stem[:k] for stem, n in toxic.items() for k in range(1, len(stem)) if n >= 0.9 * toxic.get(stem[:k], math.inf)}
    chosen: dict[str, float] = {}
    for stem in sorted(toxic.keys() - widened, key=lambda s: (len(s), s)):
        a, b = toxic[stem] + 0.5, clean.get(stem, 0) + 0.5
        odds = math.log(a / max(n_toxic - a + 1, 0.5)) - math.log(b / max(n_clean - b + 1, 0.5))
        covered = max((chosen.get(stem[:k], 0.0) for k in range(1, len(stem))), default=0.0)
        if odds / math.sqrt(1 / a + 1 / b) >= LEAST_Z and odds > 1 and odds > covered + 1:
            chosen[stem] = odds
    return chosen


def fit_curve(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge; weights below zero are set to zero."""
    x = np.column_stack([np.ones(len(rows)), rows])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w)


def learn_lexicon(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from up to `sample_rows` labelled documents for which `learn_from`, a condition on doc_id, holds.

    The bound keeps the sample small enough to find its texts without moving any other. Near copies of a
    toxic text count once, so that the words of one much-copied text don't enter the lexicon. Only stems
    frequent among toxic documents are looked up in clean ones.
    """
    marked = labels.where("toxic is not null and doc_id is not null").where(F.lit(True) if learn_from is None else learn_from)
    sample = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    train = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    toxic, clean = train.where("toxic = 1"), train.where("toxic = 0")
    firsts = toxic.select("doc_id", "text").mapInArrow(_signatures, "doc_id long, signature long").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    n_toxic, n_clean = firsts.count(), clean.count()
    if not n_toxic or not n_clean:
        return Lexicon({})
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic)
    among_toxic = {r.stem: r.n for r in _counts(toxic.join(firsts, "doc_id", "left_semi"), None).where(F.col("n") >= least).collect()}
    among_clean = {r.stem: r.n for r in _counts(clean, frozenset(among_toxic)).collect()}
    lexicon = Lexicon(choose_stems(among_toxic, among_clean, n_toxic, n_clean))
    seen = np.array([tuple(r) for r in train.mapInArrow(_measure(lexicon, "toxic"), f"toxic long, {_FEATURES}").collect()], dtype=float)
    return Lexicon(lexicon.weights, lexicon.exceptions, fit_curve(seen[:, 1:], seen[:, 0]))


def _measure(lexicon: Lexicon, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([features(automaton, text) for text in _texts(batch)], dtype=float).reshape(-1, 3)
            yield pa.record_batch({key: batch.column(key).cast(pa.int64())} | {f"f{k}": pa.array(found[:, k]) for k in range(3)})

    return run


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and the probability, 0 to 1, that the text is toxic: one row per row of `docs`."""
    found = docs.select("doc_id", "text").mapInArrow(_measure(lexicon, "doc_id"), f"doc_id long, {_FEATURES}")
    bias, *slopes = (float(w) for w in lexicon.curve)
    logit = sum((F.lit(w) * F.col(f"f{k}") for k, w in enumerate(slopes)), F.lit(bias))
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def held_out() -> Column:
    """A fifth of the documents, by the checksum of their id; nothing is learned from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from the labels that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, base_dir, "labels"), ~held_out())
    scores = score_documents(docs, lexicon)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_harmless(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text is more likely toxic than not; rows with a null doc_id are judged by their text too."""
    lexicon = learn_lexicon(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    bias, *slopes = lexicon.curve

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            seen = [features(automaton, text) for text in _texts(batch)]
            yield batch.filter(pa.array([bias + sum(w * f for w, f in zip(slopes, row, strict=True)) < 0 for row in seen], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
