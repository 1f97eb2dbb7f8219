"""Segmentation of text into the pieces of a SentencePiece vocabulary by their scores.

The text's pieces are the path with the largest sum of scores. An Aho-Corasick automaton lists all pieces
that end at each character, longest first, and a piece replaces an earlier one only if the sum grows; that is
the tokenizer's own rule for ties. A character in no piece becomes its UTF-8 bytes.

No piece goes on from one word into the next, so words are segmented on their own and remembered. The best
segmentations of new words are searched for all of them together (see `word_paths`), very long words one by one.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from shardline.llm.word_paths import NEVER, Paths, PathSearch, WordTable, runs

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 150_000  # in each of two generations
LONGEST_REMEMBERED = 64


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores and ids; `raw` gives each id's bytes. Small enough to send with a task."""

    scores: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_score: float
    raw: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores, raw, byte_ids = {}, [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids.append(i)
                raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                raw.append(b"")
            else:
                scores[piece] = (i, model.get_score(i))
                raw.append(piece.replace(SPACE, " ").encode())
        return cls(scores, tuple(byte_ids), model.unk_id(), min(s for _, s in scores.values()) - UNKNOWN_PENALTY, tuple(raw))


def word_pattern(pieces: Iterable[str]) -> str:
    """A pattern that cuts text only where no piece of the vocabulary goes across."""
    if not all(re.fullmatch(f"{SPACE}*[^{SPACE}]*", piece) for piece in pieces):
        return "(?s).+"
    alone = "" if any("\n" in piece for piece in pieces) else "\n"
    rest = f"[^{SPACE}{alone}]+"
    if not any(re.search(rf"[{LATIN}][\W_]", piece) for piece in pieces):
        rest = rf"(?:[^{LATIN}{SPACE}{alone}]*[{LATIN}]++(?![^\W_])|{rest})"
    return f"{SPACE}*{rest}|{SPACE}+" + "|\n" * bool(alone)


class Memory:
    """Results by word. When full, only words asked for since the last time are sure to stay."""

    def __init__(self) -> None:
        self.young: dict = {}
        self.old: dict = {}

    def get(self, word: str):
        found = self.young.get(word)
        if found is None:
            found = self.old.get(word)
            if found is not None:
                self.keep(word, found)
        return found

    def keep(self, word: str, result) -> None:
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.young) >= REMEMBERED_WORDS:
                self.young, self.old = {}, self.young
            self.young[word] = result


@dataclass
class Segmenter:
    """Segments texts with one vocabulary, and remembers the words it met lately."""

    vocabulary: Vocabulary
    best: int = 1
    counted: Memory = field(default_factory=Memory)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.pieces = [(0, 0.0)] * len(self.vocabulary.raw)
        for piece, (i, score) in self.vocabulary.scores.items():
            self.automaton.add_word(piece, i)
            self.pieces[i] = len(piece), score
        self.automaton.make_automaton()
        self.words = re.compile(word_pattern(self.vocabulary.scores)).findall
        self.raw = pa.array(self.vocabulary.raw, pa.binary())
        used = set(chain.from_iterable(self.vocabulary.scores))
        gap = next(char for char in map(chr, range(len(used) + 1)) if char not in used)
        self.together = PathSearch(self.automaton, *zip(*self.pieces), self.vocabulary.unknown_score, self.spell, gap)
        self.table = WordTable(self.search, self.best)

    def split(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it; one space is added in front of the text."""
        return self.words(SPACE + text.replace(" ", SPACE)) if text else []

    def count_word(self, word: str) -> int:
        """How many pieces the best path has, without keeping the path."""
        size, unknown = len(word), self.vocabulary.unknown_score
        score, count, single, done = [float("-inf")] * (size + 1), [0] * (size + 1), [False] * (size + 1), 0
        score[0] = 0.0

        def finish(upto: int) -> None:
            for at in range(done + 1, upto + 1):
                if not single[at] and score[at - 1] + unknown > score[at]:
                    score[at], count[at] = score[at - 1] + unknown, count[at - 1] + self.width(word[at - 1])

        for end, i in self.automaton.iter(word):
            length, weight = self.pieces[i]
            if done < end:
                finish(end)
                done = end
            start, end = end + 1 - length, end + 1
            if score[start] + weight > score[end]:
                score[end], count[end] = score[start] + weight, count[start] + 1
            if length == 1:
                single[end] = True
        finish(size)
        return count[size]

    def width(self, char: str) -> int:
        return len(char.encode("utf-8", "surrogatepass")) if self.vocabulary.byte_ids else 1

    def count(self, text: str) -> int:
        total, counted = 0, self.counted
        for word in self.split(text):
            n = counted.young.get(word) or counted.get(word)
            if n is None:
                n = self.count_word(word)
                counted.keep(word, n)
            total += n
        return total

    def lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, float, int]]]]:
        """For each end, the best score up to it and all pieces that end there as (start, score, id)."""
        size, unknown = len(word), self.vocabulary.unknown_score
        ends: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]
        for end, i in self.automaton.iter(word):
            length, weight = self.pieces[i]
            ends[end + 1].append((end + 1 - length, weight, i))
        score = [0.0] * (size + 1)
        for at in range(1, size + 1):
            here = ends[at]
            if not here or here[-1][0] != at - 1:
                here.append((at - 1, unknown, -1))
            score[at] = max([score[start] + weight for start, weight, _ in here])
        return score, ends

    def paths(self, word: str) -> list[tuple[float, list[int]]]:
        """The `best` highest-scoring segmentations of a word, as (score, ids).

        A-star runs backwards from the word's end. The forward scores say exactly how good the rest of a
        partial path can be, so it only follows paths that are returned. Of equal paths, the one whose last
        pieces start earlier comes first.
        """
        score, ends = self.lattice(word)
        agenda: list[tuple] = [(-score[-1], 0, len(word), 0.0, None)]
        found, turn = [], 0
        while agenda and len(found) < self.best:
            estimate, _, at, after, path = heapq.heappop(agenda)
            if at == 0:
                found.append((-estimate, self.ids(word, path)))
                continue
            for start, weight, i in reversed(ends[at]):
                turn -= 1  # of equal estimates, the one pushed last comes first
                heapq.heappush(agenda, (-(score[start] + weight + after), turn, start, weight + after, (start, i, path)))
        return found

    def ids(self, word: str, path: tuple | None) -> list[int]:
        out = []
        while path is not None:
            start, i, path = path
            out += [i] if i >= 0 else self.spell(word[start])
        return out

    def spell(self, char: str) -> list[int]:
        """The ids of a character that is in no piece."""
        if self.vocabulary.byte_ids:
            return [self.vocabulary.byte_ids[b] for b in char.encode("utf-8", "surrogatepass")]
        return [self.vocabulary.unknown_id]

    def search(self, words: list[str]) -> Paths:
        """The best segmentations of each word: very long ones by themselves, all others together."""
        long = np.array([len(word) > LONGEST_REMEMBERED for word in words])
        order = np.argsort(long, kind="stable")
        found = self.together.search([words[i] for i in order[:len(words) - long.sum()]], self.best)
        for i in np.flatnonzero(long):
            paths = self.paths(words[i])
            missing = self.best - len(paths)
            size = np.array([[len(ids) for _, ids in paths] + [0] * missing])
            found = found.extend(Paths(np.array([[score for score, _ in paths] + [NEVER] * missing]), np.cumsum(size)[None, :] - size, size,
                                       np.array(list(chain.from_iterable(ids for _, ids in paths)), np.int32)))
        back = np.argsort(order)
        return Paths(found.score[back], found.start[back], found.size[back], found.ids)

    def swaps(self, losses: np.ndarray) -> list[tuple[float, tuple[tuple[int, int], ...]]]:
        """A text's best segmentations as (loss, ((word, rank), ...)): which words take which other path.

        `losses` has a row per word and a column per path. Words are independent, so with n segmentations wanted,
        no more than n - 1 words can take part: those whose first alternatives lose least.
        """
        out: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        open_words: list[int] = []
        if self.best > 1 and len(losses):
            least = losses[:, 1].copy()
            while len(open_words) < self.best - 1 and least[at := int(least.argmin())] < float("inf"):
                open_words.append(at)
                least[at] = float("inf")
        for at in sorted(open_words):
            out = heapq.nsmallest(self.best, [(loss + more, (*made, (at, rank)) if rank else made)
                                              for loss, made in out for rank, more in enumerate(losses[at].tolist()) if more < float("inf")])
        return out

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The `best` segmentations of each text, best first: text number, score and end in the ids of each; and the ids."""
        split = list(map(self.split, texts))
        sizes = np.array(list(map(len, split)), np.int64)
        rows, begin = self.table.look_up(list(chain.from_iterable(split))), np.cumsum(sizes) - sizes
        known = self.table.paths
        scores = known.score[rows]
        total = np.bincount(np.repeat(np.arange(len(texts)), sizes), scores[:, 0], len(texts))
        losses = scores[:, :1] - scores
        owner, lost, swapped = [], [], []
        for text, (first, size) in enumerate(zip(begin.tolist(), sizes.tolist())):
            for loss, made in self.swaps(losses[first:first + size]):
                swapped += [(len(owner), at, rank) for at, rank in made]
                owner.append(text)
                lost.append(loss)
        words = sizes[owner]
        ends = np.cumsum(words)
        rank = np.zeros(words.sum(), np.int64)
        if swapped:
            path, at, other = np.array(swapped).T
            rank[(ends - words)[path] + at] = other
        row = rows[runs(begin[owner], words)]
        size = known.size[row, rank]
        return np.array(owner), total[owner] - lost, np.cumsum([0, *size])[ends], known.ids[runs(known.start[row, rank], size)]

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The `best` segmentations of a text, best first, as (score, 32-bit ids)."""
        _, scores, ends, ids = self.encode_all([text])
        return [(score, part.tobytes()) for score, part in zip(scores.tolist(), np.split(ids, ends[:-1]))]

    def decode_all(self, ids: pa.ListArray) -> list[str | None]:
        """The text of each list of ids, without the space that encoding adds in front."""
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.raw.take(ids.values)), b"").to_pylist()
        return [raw.removeprefix(b" ").decode("utf-8", "surrogatepass") if known else None for raw, known in zip(joined, ids.is_valid().to_pylist())]


_SHARED: dict[tuple[int, int], Segmenter] = {}


def shared_segmenter(vocabulary: Vocabulary, best: int) -> Segmenter:
    """One segmenter per Python worker, so that later tasks find the words of earlier ones."""
    key = (hash((vocabulary.raw, vocabulary.unknown_score, tuple(vocabulary.scores.values()))), best)
    if key not in _SHARED:
        _SHARED[key] = Segmenter(vocabulary, best)
    return _SHARED[key]
