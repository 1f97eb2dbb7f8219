"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Tasks that look at every word of every document are bound by per-word work. These helpers find the
words of a whole slice of documents with a few array passes over its UTF-8 bytes: no Python object is
made per word, and memory follows `max_bytes`, not the batch (one longer text makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 16
NULL_KEY = -(1 << 63)  # stands for a null key inside a slice

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table saying for each byte whether it lies in one of the ranges, ends included."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def key_column(keys: np.ndarray) -> pa.Array:
    """Keys of a slice as they came, nulls included."""
    return pa.array(keys, pa.int64(), mask=keys == NULL_KEY)


class Slice(NamedTuple):
    """Some documents of a batch: their keys, all their bytes, and where each begins (one more than keys)."""

    keys: np.ndarray
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Per word: the document's position in the slice, its first byte, the byte after it, its 64-bit hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], key: str, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut batches into runs of documents of about `max_bytes`. A null text is an empty one."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        keys = pc.fill_null(batch.column(key).cast(pa.int64()), NULL_KEY).to_numpy()
        _, offsets, values = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(keys):
            last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
            yield Slice(keys[first:last], data[at[first] : at[last]], at[first : last + 1] - at[first])
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers_to(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for the next slice."""
    return _powers_to(base, 1 << max(count - 1, 1).bit_length())[:count]


def words_of(part: Slice, is_word: np.ndarray) -> Words:
    """The words of each document, in order, with A-Z taken as a-z. Words never cross documents."""
    data, starts = part.data, part.starts
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = starts[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    touching = joints[inside[joints] & inside[joints + 1]]
    begins[touching] = True
    ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    doc = np.searchsorted(starts, start, side="right") - 1
    up = powers(_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((ASCII_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    down = powers(_INVERSE, len(data) + 1)
    return Words(doc, start, end, mix((sums[end] - sums[start]) * down[start]))


def shingles_of(words: Words, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of `size` words; all words of a shorter document make one shingle."""
    count = np.bincount(words.doc, minlength=n_docs)
    first = np.cumsum(count) - count
    total = len(words.hash)
    padded = np.concatenate([words.hash, np.zeros(size, dtype=np.uint64)])
    left = (first + count)[words.doc] - np.arange(total)
    out = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        out = mix(out + np.where(left > k, padded[k : k + total], np.uint64(0)) + np.uint64(k + 1))
    whole = (left >= size) | ((count[words.doc] < size) & (left == count[words.doc]))
    return words.doc[whole], out[whole]
