"""Passages of benchmark items inside training documents.

Each shard of documents gets an FM-index over its words. Phrases of benchmark items are searched backwards in
it, all at once, and their positions merge into spans to remove. A shard leaves out words that no benchmark
item has, and runs too short for any phrase; no phrase could cover them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.fm_index import FmIndex
from shardline.llm.words import byte_class, key_column, slices, words_of
from shardline.sources.tables import read_table

PHRASE_WORDS = 13
SHARD_WORDS = 1 << 18
SHARD_DOCUMENTS = 20_000
MOST_BENCHMARK_BYTES = 64 << 20

IN_WORD = byte_class((48, 57), (65, 90), (97, 122), (128, 255))

_SCHEMA = "doc_id long, n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of word numbers from 1, zeros in front; and which items have them."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    phrase: np.ndarray
    item: np.ndarray
    names: tuple[str, ...]
    shortest: int


def benchmark_phrases(benchmark: DataFrame, size: int = PHRASE_WORDS) -> Phrases:
    """All runs of `size` words of each item (item_id, text); a shorter item is one phrase.

    The phrases go to every task, so a benchmark of over MOST_BENCHMARK_BYTES of text is refused; search
    for such a one in parts. Items with a null id or without words have no phrases.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if held > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {held} bytes of text; search for it in parts of up to {MOST_BENCHMARK_BYTES}")
    rows = [(r.item_id, r.text) for r in items.collect()]
    names = sorted({name for name, _ in rows})
    number = {name: k for k, name in enumerate(names)}
    texts = pa.record_batch({"item": pa.array([number[name] for name, _ in rows], pa.int64()), "text": pa.array([text for _, text in rows], pa.string())})
    found, owners = [], []
    for part in slices([texts], "item", "text"):
        words = words_of(part, IN_WORD)
        for k, key in enumerate(part.keys):
            own = words.hash[words.doc == k]
            if len(own):
                width = min(size, len(own))
                rows_here = np.zeros((len(own) - width + 1, size), dtype=np.uint64)
                rows_here[:, size - width:] = np.lib.stride_tricks.sliding_window_view(own, width)
                found.append(rows_here)
                owners.append(np.full(len(rows_here), key))
    if not found:
        return Phrases(np.zeros(0, np.uint64), np.zeros((0, size), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), (), size)
    hashes = np.concatenate(found)
    vocabulary = np.unique(hashes[hashes > 0])
    numbered = np.where(hashes > 0, np.searchsorted(vocabulary, hashes) + 1, 0)
    patterns, phrase = np.unique(numbered, axis=0, return_inverse=True)
    order = np.argsort(phrase.ravel(), kind="stable")
    return Phrases(vocabulary, patterns, phrase.ravel()[order], np.concatenate(owners)[order], tuple(names), int((patterns > 0).sum(axis=1).min()))


class _Shard:
    """Documents gathered for one index."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.keys: list[np.ndarray] = []
        self.n_words: list[np.ndarray] = []
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.documents = self.words = 0

    def add(self, part) -> None:
        words = words_of(part, IN_WORD)
        vocabulary = self.phrases.vocabulary
        near = np.minimum(np.searchsorted(vocabulary, words.hash), max(len(vocabulary) - 1, 0))
        known = vocabulary[near] == words.hash if len(vocabulary) else np.zeros(len(words.hash), dtype=bool)
        at = np.flatnonzero(known)
        if len(at):
            breaks = np.ones(len(at) + 1, dtype=bool)
            breaks[1:-1] = (np.diff(at) > 1) | (np.diff(words.doc[at]) > 0)
            edges = np.flatnonzero(breaks)
            length = np.diff(edges)
            long_enough = np.repeat(length >= self.phrases.shortest, length)
            last = breaks[1:][long_enough]
            at = at[long_enough]
            ends = np.flatnonzero(last) + 1
            symbols = np.insert(near[at] + 1, ends, 0)
            doc, start, end = (np.insert(column, ends, 0) for column in (
                words.doc[at] + self.documents, words.start[at] - part.starts[words.doc[at]], words.end[at] - part.starts[words.doc[at]]))
            self.parts.append((symbols, doc, start, end))
            self.words += len(symbols)
        self.keys.append(part.keys)
        self.n_words.append(np.bincount(words.doc, minlength=len(part.keys)))
        self.documents += len(part.keys)

    def search(self) -> pa.RecordBatch:
        n_hit = np.zeros(self.documents, dtype=np.int64)
        spans: list[list] = [[] for _ in range(self.documents)]
        items: list[list[str]] = [[] for _ in range(self.documents)]
        if self.words:
            symbols, doc, start, end = (np.concatenate(column) for column in zip(*self.parts, strict=True))
            phrases = self.phrases
            which, position = FmIndex(symbols, len(phrases.vocabulary)).search(phrases.patterns)
            width = (phrases.patterns > 0).sum(axis=1)[which]
            change = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.add.at(change, position, 1)
            np.add.at(change, position + width, -1)
            hit = np.cumsum(change[:-1]) > 0
            n_hit = np.bincount(doc[hit], minlength=self.documents)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
            for first, last in zip(edges[::2], edges[1::2], strict=True):
                spans[doc[first]].append({"start": int(start[first]), "end": int(end[last - 1])})
            low, high = np.searchsorted(phrases.phrase, which), np.searchsorted(phrases.phrase, which, side="right")
            count = high - low
            owner = phrases.item[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
            pairs = np.unique(np.repeat(doc[position], count) * len(phrases.names) + owner)
            for k in pairs:
                items[k // len(phrases.names)].append(phrases.names[k % len(phrases.names)])
        batch = pa.record_batch({
            "doc_id": key_column(np.concatenate(self.keys)), "n_words": pa.array(np.concatenate(self.n_words), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), "items": pa.array(items, pa.list_(pa.string()))})
        self.__init__(self.phrases)
        return batch


def find_passages(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """For every row of `docs`: its words, those inside a phrase, the spans they form and the items they are from.

    Spans are UTF-8 byte offsets from the start of a phrase's first word to the end of its last; those that
    touch or overlap are merged. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(phrases)
        for part in slices(batches, "doc_id", "text"):
            shard.add(part)
            if shard.words > SHARD_WORDS or shard.documents > SHARD_DOCUMENTS:
                yield shard.search()
        if shard.documents:
            yield shard.search()

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def contaminated() -> Column:
    """At least a twentieth of the document's words come from benchmark phrases."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_passages(read_table(spark, base_dir, "documents"), benchmark_phrases(read_table(spark, base_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; the others stay as they are."""
    phrases = benchmark_phrases(read_table(spark, base_dir, "benchmark"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _Shard(phrases)
            for part in slices([batch], "doc_id", "text"):
                shard.add(part)
            if shard.documents:
                found = shard.search()
                n_hit, n_words = (found.column(name).to_numpy() for name in ("n_hit", "n_words"))
                yield batch.filter(pa.array((n_hit == 0) | (20 * n_hit < n_words)))

    return docs.mapInArrow(keep, docs.schema)
