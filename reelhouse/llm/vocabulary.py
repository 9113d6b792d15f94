"""The vocabulary of a SentencePiece model file, and the rules that decide between its pieces.

Both kinds of model are read. A unigram model takes the segmentation with the
largest sum of scores. A BPE model merges neighbours, best pair first; its result
is the one segmentation in which every two neighbouring pieces are stable, that
is, merging their joined text from scratch gives these two pieces again. So both
can be found left to right, with one best last piece for each prefix.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
LONG = 32  # words above this length are cut where no piece can lie across


class Vocabulary:
    def __init__(self, model: bytes):
        self.model = model
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pieces = [p.piece for p in proto.pieces]
        self.size = len(self.pieces)
        self.scores = np.array([p.score for p in proto.pieces], np.float32)
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if not self.merges and proto.trainer_spec.model_type != proto.trainer_spec.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces) or any(SPACE in p.lstrip(SPACE) for p in self.normal):
            raise ValueError("user-defined pieces and pieces across words are not supported")
        self.unknown_score = np.float32(self.scores[list(self.normal.values())].min() - np.float32(10))
        breaks = re.escape("".join(c for c in "\n\r\t" if c not in self.normal)) or SPACE
        self.split = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks}]")
        self.characters = {p for p in self.normal if len(p) == 1}
        self.longest = max(map(len, self.normal))
        self.pairs = {p[i : i + 2] for p in self.normal for i in range(len(p) - 1)}
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        hidden = {i for i, p in enumerate(proto.pieces) if p.type == kinds.CONTROL}
        self.texts = [b"" if i in hidden else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.texts[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.known: dict[int, bool] = {}
        self.rank: list[int] = []

    def __reduce__(self):
        return vocabulary, (self.model,)  # a Python worker builds it once

    def derive(self) -> None:
        """Prepare ``stable``: for every piece the pair it is merged from last (-1: a character), and the rank of each pair that can merge."""
        if self.rank or not self.merges:
            return
        self.rank = np.argsort(np.argsort(-self.scores, kind="stable"), kind="stable").tolist()
        self.left, self.right, self.whole = [-1] * self.size, [-1] * self.size, [False] * self.size
        self.joins: dict[int, int] = {}
        for piece, i in self.normal.items():
            self.whole[i] = self.merged(piece) == [piece]
            for cut in range(1, len(piece)):
                a, b = self.normal.get(piece[:cut]), self.normal.get(piece[cut:])
                if a is not None and b is not None:
                    self.joins[a * self.size + b] = self.rank[i]
            if len(piece) > 1 and self.whole[i]:
                a, b = self.merged(piece, whole=False)
                self.left[i], self.right[i] = self.normal[a], self.normal[b]

    def words(self, text: str | None) -> list[str]:
        """The normalised text in parts that are segmented independently; joined they give it back."""
        found = self.split.findall(self.processor.normalize(text)) if text else []
        if found and max(map(len, found)) > LONG:
            found = [part for word in found for part in (self._cut(word) if len(word) > LONG else [word])]
        return found

    def _cut(self, word: str) -> list[str]:
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.pairs), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def merged(self, word: str, whole: bool = True) -> list[str]:
        """BPE by its definition: merge the best pair until none is left, the leftmost first among equals.

        With ``whole`` false the merge that would give the word itself is left out.
        """
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (i_both := self.normal.get(both := parts[i] + parts[after[i]])) is not None and (whole or both != word):
                heapq.heappush(queue, (-float(self.scores[i_both]), i, both))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def stable(self, first: int, second: int) -> bool:
        """Whether BPE leaves ``second`` next to ``first`` (-1: at the start). Ids past the vocabulary are unknown characters."""
        if first >= self.size or second >= self.size:
            return True
        if first < 0:
            return self.whole[second]
        key = first * self.size + second
        if (known := self.known.get(key)) is None:
            known = self.known[key] = self.stays(first, second)
        return known

    def stays(self, a: int, b: int) -> bool:
        """Undo the merges at the border, the latest first: a pair across it must never have been the better one."""
        limit = self.size
        while True:
            if self.joins.get(a * self.size + b, self.size) < limit:
                return False
            undo_a, undo_b = self.right[a] >= 0, self.left[b] >= 0
            if undo_a and (not undo_b or self.rank[a] > self.rank[b]):
                limit, a = self.rank[a], self.right[a]
            elif undo_b:  # among equals the left one merges first, so it must be worse than the merge in b
                limit, b = self.rank[b] + 1, self.left[b]
            else:
                return True

    def plain(self, word: str) -> bool:
        """Whether the left-to-right search gives this word's pieces; runs of spaces tie in BPE models and are merged."""
        return not (self.merges and word.startswith(SPACE * 2))

    def ids(self, parts: list[str]) -> list[int]:
        """Ids of pieces given as text; characters without a piece become bytes, or one unknown piece."""
        out = []
        for part in parts:
            if (i := self.normal.get(part)) is not None:
                out.append(i)
            elif self.bytes:
                out += [self.bytes[b] for b in part.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)
