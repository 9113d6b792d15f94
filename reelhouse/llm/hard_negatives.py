"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Similarity is the inner product of vectors in whole steps of 1/``scale``, so scores are exact and
ties are decided by id. The search uses an inverted multi-index: each half of the space has
its own codebook, and a row's cell is the pair of its nearest codes. By the triangle
inequality no row of a cell can score higher than the sum of two half scores, each from the
code and the radius of the rows around it. A heap walks the pairs of codes in descending
order of that sum. The walk ends when the score windows of the anchor are certain: they
are full, and no cell that is left could hold a row that belongs in them.

Anchors meet all rows in blocks: a task holds one block of rows with its own index and one
block of anchors, and the best of each block are merged. A first search finds the positives
of each anchor, a second one the negatives in the windows that these span.

The codebooks are fitted on ``SAMPLE`` rows; they only decide in which order rows are visited.

Defined results: rows with a null id, label or vector, or with a null, infinite or undefined
component, take no part, nor do those with a component of 2**24 steps or more, whose scores
no integer type holds; shorter vectors count as ending in zeros; rows that repeat the
anchor's own id are not among its partners; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices, stored

SAMPLE = 4096
CODES = 16
#: Components from here on are too large for exact scores.
LARGEST = 1 << 24
FOUND = "anchor_id long, window int, other_id long, score long"

Span = tuple[int, int] | None  # lowest and highest score; None: any


def _vectors(embeddings: DataFrame, scale: int, size: int) -> DataFrame:
    """(vec_id, label, vector): vectors as packed whole numbers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "label"):
            lists = batch.column("embedding")
            ends = lists.offsets.to_numpy().astype(np.int64)
            lengths = np.diff(ends)
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype("<i4")
            packed = np.zeros((len(lengths), size), "<i4")
            row = np.repeat(np.arange(len(lengths)), lengths)
            packed[row, np.arange(len(row)) - np.repeat(ends[:-1] - ends[0], lengths)] = values
            vectors = pa.array([v.tobytes() for v in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), vectors], ["vec_id", "label", "vector"])

    return embeddings.mapInArrow(each, "vec_id long, label string, vector binary")


def _unpacked(vectors: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    vectors = vectors if isinstance(vectors, list) else vectors.to_pylist()
    return np.frombuffer(b"".join(vectors), "<i4").reshape(len(vectors), -1).astype(np.float64)


def _nearest(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(1) - 2 * (rows @ codes.T)).argmin(1)


def fit_codes(rows: np.ndarray, codes: int = CODES, turns: int = 10) -> np.ndarray:
    """A codebook by k-means, from rows in a fixed order."""
    found = rows[:codes].copy()
    for _ in range(turns):
        near = _nearest(rows, found)
        for i in np.unique(near):
            found[i] = rows[near == i].mean(0)
    return found


class MultiIndex:
    """A block of rows in the cells that two codebooks form."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books = books
        halves = np.split(vectors, [books[0].shape[1]], axis=1)
        near = [_nearest(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, code in zip(halves, books, near):
            radius = np.full(len(book), -np.inf)  # no row has this code
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = near[0] * len(books[1]) + near[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.longest = float(np.sqrt((vectors**2).sum(1).max(initial=0)))

    def exact_type(self, anchors: np.ndarray) -> type:
        """A number type in which inner products with these anchors are exact."""
        most = self.longest * float(np.sqrt((anchors**2).sum(1).max(initial=0)))
        return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each anchor and code, the most that a row's half can add to the score."""
        out = []
        for half, book, radius in zip(np.split(anchors, [self.books[0].shape[1]], axis=1), self.books, self.radii):
            length = np.sqrt((half**2).sum(1))[:, None]
            slack = 1 + 1e-9 * length * (self.longest + 1)  # for rounding
            with np.errstate(invalid="ignore"):
                out.append(np.where(np.isfinite(radius), half @ book.T + length * np.where(np.isfinite(radius), radius, 0) + slack, -np.inf))
        return out

    def walk(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The cells that hold rows, as (bound, start, end), in descending order of their bound."""
        a, b = np.argsort(-first), np.argsort(-second)
        x, y = first[a].tolist(), second[b].tolist()
        a, b, width = a.tolist(), b.tolist(), len(b)
        heap = [(-x[0] - y[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            if j + 1 < width:
                heapq.heappush(heap, (-x[i] - y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-x[i + 1] - y[0], i + 1, 0))
            cell = a[i] * width + b[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]

    def search(self, anchor: int, vector: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], partner: Callable[[np.ndarray], np.ndarray],
               spans: list[Span], want: int, rows: np.ndarray, at_once: int = 2048) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each span of scores, the best ``want`` partners in it as (scores, ids); ``rows`` are the vectors in an exact type."""
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in spans]
        low = min((s[0] for s in spans if s), default=None) if None not in spans else None
        high = max((s[1] for s in spans if s), default=None) if None not in spans else None
        waiting: list[np.ndarray] = []
        n = 0
        cells = self.walk(*bounds)
        cell = next(cells, None)
        while cell:
            bound, start, end = cell
            waiting.append(np.arange(start, end))
            n += end - start
            cell = next(cells, None)
            if cell and n < at_once:
                continue
            at = np.concatenate(waiting)
            waiting, n, at_once = [], 0, 2 * at_once
            score = (rows[at] @ vector).astype(np.int64)
            fits = partner(self.labels[at]) & (self.ids[at] != anchor)
            if low is not None:
                fits &= (score >= low) & (score <= high)
            score, ids = score[fits], self.ids[at][fits]
            for i, span in enumerate(spans):
                inside = slice(None) if span is None else (score >= span[0]) & (score <= span[1])
                held[i] = _best(np.append(held[i][0], score[inside]), np.append(held[i][1], ids[inside]), want)
            if cell and all(len(s) == want and s[-1] > cell[0] or span is not None and cell[0] < span[0] for (s, _), span in zip(held, spans)):
                break
        return held


def _best(score: np.ndarray, ids: np.ndarray, want: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``want`` highest scores and their ids; of equal scores the smaller ids."""
    if len(score) > want:
        near = score >= np.partition(score, len(score) - want)[len(score) - want]
        score, ids = score[near], ids[near]
    order = np.lexsort((ids, -score))[:want]
    return score[order], ids[order]


def _search(rows: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], same: bool, want: int, window: tuple[int, int],
            blocks: tuple[int, int]) -> DataFrame:
    """For each anchor, and each of its ``scores`` if it has any, the best ``want`` rows of the same label or of others.

    With scores, only rows whose own score is within ``window`` percent of it count.
    """
    by_rows, by_anchors = blocks
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = rows.select("*", mine(by_rows).alias("i"), each(by_anchors).alias("j"))
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], each(by_rows).alias("i"), mine(by_anchors).alias("j"))

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], [], []]
        if left.num_rows and right.num_rows:
            names = {x: n for n, x in enumerate(dict.fromkeys(left.column("label").to_pylist()))}
            labels = np.fromiter(map(names.__getitem__, left.column("label").to_pylist()), np.int64, left.num_rows)
            index = MultiIndex(left.column("vec_id").to_numpy(), labels, _unpacked(left.column("vector")), books)
            vectors = _unpacked(right.column("vector"))
            exact = index.exact_type(vectors)
            inner = index.vectors.astype(exact)
            bounds = index.bounds(vectors)
            scores = right.column("scores").to_pylist()
            for n, (anchor, label) in enumerate(zip(right.column("vec_id").to_pylist(), right.column("label").to_pylist())):
                spans = [None] if scores[n] is None else [(-(-window[0] * s // 100), window[1] * s // 100) for s in scores[n]]
                own = names.get(label, -1)
                partner = (lambda x: x == own) if same else (lambda x: x != own)
                best = index.search(anchor, vectors[n].astype(exact), (bounds[0][n], bounds[1][n]), partner, spans, want, inner)
                for i, (score, ids) in enumerate(best):
                    for column, values in zip(found, (np.full(len(ids), anchor), np.full(len(ids), i), ids, score)):
                        column.append(values)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(found, kinds)]
        return pa.Table.from_arrays(columns, ["anchor_id", "window", "other_id", "score"])

    found = rows.groupBy("i", "j").cogroup(anchors.groupBy("i", "j")).applyInArrow(match, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= want)


def mine_hard_negatives(embeddings: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        scale: int = 256, rows_per_block: int = 100_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for anchors whose id ``every`` divides.

    For each of an anchor's best ``positives`` rows of its own label, the best ``negatives`` rows of
    other labels whose score is between the two percentages ``window`` of the positive's.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x * F.lit(float(scale))) >= LARGEST))
    known = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    known = known.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~odd)
    size = max(2, known.agg(F.max(F.size("embedding"))).first()[0] or 0)
    rows = stored(_vectors(known, scale, size), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    total, asked = rows.count(), anchors.count()
    sample = _unpacked([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()] or [bytes(4 * size)])
    books = (fit_codes(sample[:, : size // 2]), fit_codes(sample[:, size // 2 :]))
    # a small table is still shared by all cores
    few = min(embeddings.sparkSession.sparkContext.defaultParallelism, -(-total // 2000))
    blocks = (max(-(-total // rows_per_block), few, 1), max(-(-asked // rows_per_block), 1))
    near = _search(rows, anchors.withColumn("scores", F.lit(None).cast("array<long>")), books, True, positives, window, blocks)
    near = stored(near.select(F.col("anchor_id").alias("vec_id"), "rank", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("vec_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    far = _search(rows, anchors.join(scores, "vec_id").select("vec_id", "label", "vector", "scores"), books, False, negatives, window, blocks)
    far = far.select(F.col("anchor_id").alias("vec_id"), (F.col("window") + 1).alias("at"), F.col("rank").cast("int"), F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.withColumnRenamed("rank", "at")
    return far.join(near, ["vec_id", "at"]).select(F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
