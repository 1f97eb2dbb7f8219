r"""Stretches of text that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which words one period apart are equal, at least four periods and six words
long, that no word next to it prolongs. Runs are found with a suffix automaton of the words. Its suffix links
form a tree in which each prefix of the text is a path from a node to the root: its suffixes. Word by word,
that path is recoloured with the word's position, as a link-cut tree accesses it: the colours met on the way
say where each suffix occurred last. If a suffix occurred last at a distance that fits into it, the text is
periodic there. The longest such suffix gives the run's beginning, and the next word tells whether it ends.
Colours are kept as segments of heavy paths, so a word recolours few of them, however long the run.

Words of a run lie in windows of three words that the text holds three times or more. Only stretches of such
windows get an automaton.

Words are runs of characters other than the space and \t \n \v \f \r.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.words import Slice, byte_class, key_column, mix, slices, words_of

LEAST_PERIODS, LEAST_WORDS = 4, 6
WINDOW, LEAST_WINDOWS = 3, 3  # what every run of that size has
_IS_WORD = byte_class((0, 8), (14, 31), (33, 255))

Run = tuple[int, int, int]  # first word, number of words, period


def suffix_links(words: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest lengths by state, and the state of each prefix."""
    follow, link, length, last, prefixes = [{}], [-1], [0], 0, []
    for word in words:
        new, at = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            found = follow[at][word]
            if length[found] > length[at] + 1:
                copy = len(follow)
                follow.append(follow[found].copy())
                length.append(length[at] + 1)
                link.append(link[found])
                link[found] = copy
                while at >= 0 and follow[at].get(word) == found:
                    follow[at][word] = copy
                    at = link[at]
                found = copy
            link[new] = found
        prefixes.append(new)
        last = new
    return link, length, prefixes


def path_heads(link: list[int], length: list[int]) -> list[int]:
    """For each state, the top of its heavy path in the tree of suffix links."""
    by_length = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy, head = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(by_length[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] == 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in by_length[1:]:
        if heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def find_runs(words: Sequence[Hashable]) -> list[Run]:
    """All runs of some words, by first word and period."""
    link, length, prefixes = suffix_links(words)
    head = path_heads(link, length)
    coloured: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by path: (longest suffix, its last end), the shortest at the end
    longest: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        while state >= 0:
            path, reach = coloured[head[state]], length[state]
            while path:
                suffix, before = path[-1]
                shared, period = min(suffix, reach), end - before
                if shared >= (LEAST_PERIODS - 1) * period and shared + period >= LEAST_WORDS and (
                        end + 1 == len(words) or words[end + 1] != words[end + 1 - period]):
                    longest[end, period] = max(shared, longest.get((end, period), 0))
                if suffix > reach:
                    break
                path.pop()
            path.append((reach, end))
            state = link[head[state]]
    return sorted((end + 1 - shared - period, shared + period, period) for (end, period), shared in longest.items())


def stretches(part: Slice) -> Iterator[tuple[int, int, int]]:
    """(document, first word, word after the last) of all stretches that may hold runs."""
    words = words_of(part, _IS_WORD)
    n = len(words.hash) - WINDOW + 1
    if n < LEAST_WORDS - WINDOW + 1:
        return
    key = words.doc[:n].astype(np.uint64)
    for k in range(WINDOW):
        key = mix(key + words.hash[k : k + n])
    _, kind, count = np.unique(key, return_inverse=True, return_counts=True)
    frequent = np.zeros(n + 2, dtype=bool)
    frequent[1:-1] = (count[kind] >= LEAST_WINDOWS) & (words.doc[:n] == words.doc[WINDOW - 1 :])
    first, after = np.flatnonzero(frequent[1:] & ~frequent[:-1]), np.flatnonzero(frequent[:-1] & ~frequent[1:])
    long = after - first + WINDOW - 1 >= LEAST_WORDS
    begins = np.searchsorted(words.doc, np.arange(len(part.keys)))
    for a, b in zip(first[long].tolist(), after[long].tolist()):
        doc = int(words.doc[a])
        yield doc, a - int(begins[doc]), b + WINDOW - 1 - int(begins[doc])


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run contains after its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): its runs by start and period, and `collapsed`, the text with each run
    cut to its first period and one space between words.

    Starts count words from 0. A null or empty text has no runs and collapses to an empty one. Rows with equal
    ids are judged each on its own.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "doc_id", "text"):
            texts = [part.data[a:b].tobytes().split() for a, b in zip(part.starts[:-1], part.starts[1:])]
            runs: list[list[Run]] = [[] for _ in texts]
            for doc, first, after in stretches(part):
                runs[doc] += [(first + start, length, period) for start, length, period in find_runs(texts[doc][first:after])]
            flat = np.array([run for found in runs for run in found], dtype=np.int64).reshape(-1, 3)
            each = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            collapsed = [b" ".join(without_repeats(words, found) if found else words) for words, found in zip(texts, runs)]
            yield pa.record_batch({"doc_id": key_column(part.keys), "runs": pa.ListArray.from_arrays(pa.array(ends), each),
                                   "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})
    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    def joined(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    found = periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"), F.sha2(F.array_join(F.transform("runs", joined), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.withColumn("exponent_milli", F.expr("(1000 * length) div period"))
