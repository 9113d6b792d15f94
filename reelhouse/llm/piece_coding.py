"""SentencePiece encoding and decoding of whole texts.

The distinct words of a batch are segmented by a batched Viterbi search: all
words of one length advance together, one character a step. Rolling hashes of
every substring that ends there probe the sorted keys of the pieces, and the best
arc is kept as a back pointer for all words at once. Ids equal those of the
SentencePiece library for the same model file.

Defined results: a null or empty text has no ids and decodes to an empty text;
characters without a piece become byte pieces; a null list of ids decodes to
null; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from reelhouse.llm.batches import slices
from reelhouse.llm.vocabulary import Vocabulary, vocabulary

BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS, PAIR_BITS = 22, 21
KEPT_WORDS = 200_000


class Encoder:
    """Batched search over one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        vocabulary.derive()
        self.powers = np.array([pow(int(BASE), k, 1 << 64) for k in range(vocabulary.longest + 1)], np.uint64)
        hashes = np.array([self._hash(p) for p in vocabulary.normal], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(list(vocabulary.normal.values()), np.int64)[order]
        assert (np.diff(self.keys) > 0).all(), "two pieces share a hash"
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.pair_keys, self.pair_stable = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)
        self.words: dict[str, int] = {}
        self.word_ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    @staticmethod
    def _hash(text: str) -> int:
        h = 0
        for c in text:
            h = (h * int(BASE) + ord(c) + 1) & ((1 << 64) - 1)
        return h

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 for none."""
        out = np.full(hashes.shape, -1, np.int64)
        some = np.nonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        out[some] = np.where(self.keys[at] == hashes[some], self.ids[at], -1)
        return out

    def _stable(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """``Vocabulary.stable`` for arrays; a table keeps the last answer for each hash of a pair."""
        keys = (first + 1) * (self.v.size + 1) + second
        slots = (keys.astype(np.uint64) * BASE >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        out = self.pair_stable[slots]
        missing = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(missing):
            new, at = np.unique(keys[missing], return_inverse=True)
            pairs = zip((new // (self.v.size + 1) - 1).tolist(), (new % (self.v.size + 1)).tolist())
            out[missing] = np.array([self.v.whole[b] if a < 0 and b < self.v.size else self.v.size in (a, b) or self.v.stays(a, b) for a, b in pairs])[at]
            self.pair_keys[slots[missing]], self.pair_stable[slots[missing]] = keys[missing], out[missing]
        return out

    def _search(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The characters, and the last piece and its length for every prefix, of words of one length; characters without a piece have id size."""
        v, n = self.v, len(words)
        chars = np.array(words, f"<U{length}").view(np.uint32).reshape(n, length)
        prefix = np.zeros((n, length + 1), np.uint64)
        for j in range(length):
            prefix[:, j + 1] = prefix[:, j] * BASE + (chars[:, j] + np.uint64(1))
        score = np.full((n, length + 1), -np.inf, np.float32)
        score[:, 0] = 0
        last, back = np.full((n, length + 1), -1, np.int64), np.zeros((n, length + 1), np.int64)
        every, scores = np.arange(n), np.append(v.scores, v.unknown_score)
        for end in range(1, length + 1):
            k = min(end, v.longest)
            found = self._look_up(prefix[:, end : end + 1] - prefix[:, end - k : end] * self.powers[k:0:-1])
            found[:, -1] = np.where(found[:, -1] < 0, v.size, found[:, -1])
            rows, starts = np.nonzero(found >= 0)
            pieces, starts = found[rows, starts], starts + end - k
            total = np.full((n, k), -np.inf, np.float32)
            if v.merges:  # one piece is stable after the prefix before it
                arcs = np.where(self._stable(last[rows, starts], pieces), np.float32(0), np.float32(-np.inf))
            else:
                arcs = scores[pieces]
            total[rows, starts - end + k] = score[rows, starts] + arcs
            best = total.argmax(axis=1)  # the longest piece among equals
            score[:, end], last[:, end], back[:, end] = total[every, best], found[every, best], k - best
        return chars.astype(np.int64), last, back

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        v = self.v
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        plain = np.fromiter(map(v.plain, words), bool, len(words))
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # word, place in the word, id
        odd = np.flatnonzero(~plain).tolist()
        for length in np.unique(lengths[plain]).tolist():
            at = np.flatnonzero(plain & (lengths == length))
            chars, last, back = self._search([words[i] for i in at], length)
            rows, where = np.arange(len(at)), np.full(len(at), length)
            if not v.bytes:  # runs of unknown characters make one piece
                rare = (last == v.size).any(axis=1)
                odd += at[rare].tolist()
                rows, where = rows[~rare], where[~rare]
            while len(rows):
                ids = last[rows, where]
                ids = np.where(ids == v.size, v.size + chars[rows, where - 1], ids)
                parts.append((at[rows], 4 * where, ids))
                where = where - back[rows, where]
                rows, where = rows[where > 0], where[where > 0]
        for i in odd:
            ids = v.ids(v.merged(words[i]) if v.merges else self._pieces(words[i]))
            parts.append((np.full(len(ids), i), np.arange(len(ids)), np.array(ids, np.int64)))
        if not parts:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        word, place, ids = (np.concatenate(x) for x in zip(*parts))
        rare = ids >= v.size
        spelt = [(w, p + k, v.bytes[b]) for w, p, i in zip(word[rare], place[rare], ids[rare]) for k, b in enumerate(chr(i - v.size).encode())]
        if spelt:
            word, place, ids = (np.concatenate([x[~rare], y]) for x, y in zip((word, place, ids), zip(*spelt)))
        return ids[np.lexsort((place, word))].astype(np.int32), np.bincount(word, minlength=len(words))

    def _pieces(self, word: str) -> list[str]:
        _, last, back = self._search([word], len(word))
        out, end = [], len(word)
        while end:
            out.append(word[end - back[0, end] : end])
            end -= back[0, end]
        return out[::-1]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of whole texts. The first KEPT_WORDS words met are kept and not searched again."""
        split, kept, kept_ids = [self.v.words(t) for t in texts], len(self.words), len(self.word_ids)
        if new := [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.words]:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            ids, counts = self.encode_words(new)
            self.word_ids, self.counts = np.concatenate([self.word_ids, ids]), np.concatenate([self.counts, counts])
        codes = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        first, sizes = np.cumsum(self.counts) - self.counts, self.counts[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], sizes)
        offsets = ends[np.concatenate([[0], np.cumsum(list(map(len, split)))]).astype(np.int64)]
        found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self.word_ids[at]))
        if new and len(self.words) > KEPT_WORDS:
            for word in new:
                del self.words[word]
            self.word_ids, self.counts = self.word_ids[:kept_ids], self.counts[:kept]
        return found


@lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


def _replaced(df: DataFrame, name: str, kind) -> StructType:
    return StructType([f for f in df.schema.fields if f.name != name] + [StructField(name, kind)])


def encode(documents: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of every text as the last column ``ids`` (an input column of that name is replaced)."""
    words = vocabulary(model)
    schema = _replaced(documents, ids, ArrayType(IntegerType()))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(words)
        for b in slices(batches, text, 4_000_000):
            columns = [b.column(n) for n in schema.names[:-1]] + [codes.encode(b.column(text).to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.mapInArrow(each, schema)


def encode_checked(documents: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids", restored: str = "restored") -> DataFrame:
    """``encode``, and decode the ids again in the same pass: ``restored`` tells whether that gives the text back."""
    words = vocabulary(model)
    schema = StructType([f for f in _replaced(documents, ids, ArrayType(IntegerType())).fields if f.name != restored] + [StructField(restored, BooleanType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(words)
        for b in slices(batches, text, 4_000_000):
            texts = b.column(text).to_pylist()
            found = codes.encode(texts)
            flat, ends = found.values.to_numpy(), found.offsets.to_numpy().tolist()
            same = [words.decode(flat[i:j].tolist()) == (t or "") for t, i, j in zip(texts, ends, ends[1:])]
            columns = [b.column(n) for n in schema.names[:-2]] + [found, pa.array(same, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.mapInArrow(each, schema)


def decode(encoded: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for as the last column ``text`` (an input column of that name is replaced)."""
    words = vocabulary(model)
    schema = _replaced(encoded, text, StringType())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                b = batch.slice(at, 500)
                texts = [None if x is None else words.decode(x.values.to_numpy(zero_copy_only=False).tolist()) for x in b.column(ids)]
                columns = [b.column(n) for n in schema.names[:-1]] + [pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return encoded.mapInArrow(each, schema)
