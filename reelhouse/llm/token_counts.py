"""Count the tokens of every text without building them.

An Aho-Corasick automaton over the vocabulary lists all pieces that end at each
character of a word. A search from left to right carries, for every prefix, only
its best score, its last piece and its number of pieces. Ties are settled as the
tokenizer does: of equal scores the longest last piece stays. Counts equal those
of the SentencePiece library for the same model file.

Defined results: a null or empty text has 0 tokens; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices
from reelhouse.llm.vocabulary import Vocabulary, vocabulary

KEPT_WORDS = 300_000


class Counter:
    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        vocabulary.derive()
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.normal.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        v = self.v
        if not v.plain(word):
            return len(v.ids(v.merged(word)))
        if v.merges and v.characters.issuperset(word):
            return self._count_stable(word)
        n = len(word)
        ending: list[list[tuple[int, int]]] = [[] for _ in range(n + 1)]
        for at, piece in self.automaton.iter(word):
            ending[at + 1].append(piece)
        score, count, last = [np.float32(-np.inf)] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        score[0] = np.float32(0)
        for end in range(1, n + 1):
            pieces = sorted(ending[end], reverse=True)  # the longest first: only a better score replaces it
            if not pieces or pieces[-1][0] > 1:
                pieces.append((1, v.size))
            for size, i in pieces:
                start = end - size
                if v.merges:
                    if start and last[start] < 0 or not v.stable(last[start], i):
                        continue
                    total = np.float32(0)
                else:
                    total = score[start] + (v.scores[i] if i < v.size else v.unknown_score)
                if total > score[end]:
                    more = 1
                    if i == v.size:  # bytes, or one token for a run of unknown characters
                        more = len(word[start:end].encode()) if v.bytes else int(last[start] != v.size)
                    score[end], count[end], last[end] = total, count[start] + more, i
                    if v.merges:
                        break  # no other piece is stable here
        return count[n]

    def _count_stable(self, word: str) -> int:
        """A BPE word of known characters: at each end one piece is stable after the prefix before it."""
        v, known, size_of_v = self.v, self.v.known, self.v.size
        last, count = [None] * (len(word) + 1), [0] * (len(word) + 1)
        last[0] = -1
        for at, (size, i) in self.automaton.iter(word):
            before = last[at + 1 - size]
            if before is None or last[at + 1] is not None:
                continue
            if known.get(before * size_of_v + i) or v.stable(before, i):
                last[at + 1], count[at + 1] = i, count[at + 1 - size] + 1
        return count[-1]

    def count(self, text: str | None) -> int:
        known, total = self.words, 0
        for word in self.v.words(text):
            if (n := known.get(word)) is None:
                n = self.count_word(word)
                if len(known) < KEPT_WORDS:  # the frequent words come early
                    known[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens) of every row."""
    words = vocabulary(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_of = counter(words)
        for b in slices(batches, "text"):
            counts = pa.array([counts_of.count(t) for t in b.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, n_tokens long")
