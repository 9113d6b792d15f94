"""Removal of long word sequences that occur more than once in a corpus.

A window is a run of ``window`` words of one document. Every word is removed that
lies in a window whose words also start anywhere else. The windows are found with
suffix trees over groups of suffixes that share a prefix:

1. Each window is filed under its sampled prefix: of all sequences of PREFIX words
   in it, the one with the smallest hash. Equal windows have the same one.
   Neighbouring windows mostly share it too, so they travel as one stretch of text.
2. Equal stretches are counted. All windows of a repeated stretch are repeated, and
   one copy of it stands for all others from here on: thousands of copies of a text
   are as cheap as two. A stretch whose prefix occurs nowhere else is done.
3. What is left is dealt by prefix into groups that fit in memory, and a suffix tree
   is built for each. Its nodes at the depth of a window that have two suffixes or
   more are the repeats. A prefix with too many suffixes for one group is
   lengthened by PREFIX words at a time until its groups fit. Windows that are still
   too many then are nearly all equal and are counted.
4. The repeats of a document are joined into maximal ones and taken out.

Words are compared by 64-bit hashes.

Defined results: a null text has no words and nothing is removed; texts shorter than
a window stay whole; copies of one row count as separate documents; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import ROW_NAME, hashed_words, row_name, slices, split_words, stored, whole_groups

PREFIX = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
STRETCHES = f"row {ROW_NAME}, start int, windows int, prefix long, body long, again boolean"
TEXTS = f"row {ROW_NAME}, start int, windows int, prefix long, alone boolean, words binary"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = out * BASE + words[i : i + len(out)]
    return _mix(out)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def stretches(words: np.ndarray, counts: np.ndarray, window: int, prefix_words: int = PREFIX) -> dict[str, np.ndarray]:
    """All windows of some texts (word hashes in a row, words per text) as runs with one sampled prefix.

    text: its number; start: of the first window; windows; prefix; body: hash of all
    words; again: whether the prefix stands in the stretch more than once.
    """
    n = len(words) - window + 1
    text = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    whole = np.flatnonzero(offset[: max(n, 0)] + window <= counts[text[: max(n, 0)]]) if n > 0 else np.empty(0, np.int64)
    if not len(whole):
        return {k: np.empty(0, np.int64) for k in ("text", "start", "windows", "prefix", "body", "again")}
    size = min(prefix_words, window)
    grams = _rolling(words, size)
    prefix = _least(grams, window - size + 1)[whole]
    new = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (np.diff(whole) > 1) | (np.diff(text[whole]) > 0)]))
    windows = np.diff(np.append(new, len(whole)))
    at = np.arange(len(whole)) - np.repeat(new, windows)
    body = np.add.reduceat(_mix(_rolling(words, window)[whole] + at.astype(np.uint64) * BASE), new)
    # where sampled prefixes stand: two places of one within a stretch can hide a repeat inside it
    first, value = whole[new], prefix[new]
    places = np.flatnonzero(np.isin(grams, value))
    names, codes = np.unique(grams[places], return_inverse=True)
    order = np.lexsort((places, codes))
    keys = codes[order] * len(words) + places[order]
    code = np.searchsorted(names, value) * len(words)
    inside = np.searchsorted(keys, code + first + windows + window - size) - np.searchsorted(keys, code + first)
    return {"text": text[first], "start": offset[first], "windows": windows, "prefix": value, "body": body, "again": inside > 1}


def repeated_windows(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``window`` words with another of them.

    The suffix tree is built level by level, to depths 1, 2, 4 and so on: a node is
    the number that its suffixes have in common, and suffixes alone in their node
    are leaves and leave the tree.
    """
    nodes = np.unique(words, return_inverse=True)[1]  # depth 1
    depth = 1

    def deeper(nodes: np.ndarray, step: int) -> np.ndarray:
        after = np.concatenate([nodes[step:], np.full(min(step, len(nodes)), -1)])
        shared = np.bincount(nodes[nodes >= 0], minlength=1) > 1
        inner = np.flatnonzero((nodes >= 0) & (after >= 0) & shared[nodes] & shared[after])
        out = np.full(len(nodes), -1)  # -1: a leaf
        if len(inner):
            out[inner] = np.unique(nodes[inner] * (nodes.max() + 1) + after[inner], return_inverse=True)[1]
        return out

    while 2 * depth <= window:
        nodes, depth = deeper(nodes, depth), 2 * depth
    if depth < window:
        nodes = deeper(nodes, window - depth)
    found = nodes[starts]
    counts = np.bincount(found[found >= 0], minlength=1)
    return (found >= 0) & (counts[found] > 1)


def _runs(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of every run of consecutive numbers."""
    cuts = np.flatnonzero(np.diff(at) > 1) + 1
    for run in np.split(at, cuts) if len(at) else []:
        yield int(run[0]), int(run[-1])


def lengthened(texts: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """The windows of ``texts`` (see TEXTS) filed anew, under sampled prefixes of ``prefix_words`` words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "words"):
            words = np.frombuffer(b"".join(b.column("words").to_pylist()), np.uint64)
            counts = b.column("windows").to_numpy().astype(np.int64) + window - 1
            found = stretches(words, counts, window, prefix_words)
            text, start, windows = found["text"], found["start"], found["windows"]
            begin = (np.cumsum(counts) - counts)[text] + start
            parts = [words[a:z].tobytes() for a, z in zip(begin, begin + windows + window - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("row").take(pa.array(text)),
                    pa.array(b.column("start").to_numpy()[text] + start, pa.int32()),
                    pa.array(windows, pa.int32()),
                    pa.array(found["prefix"].view(np.int64)),
                    b.column("alone").take(pa.array(text)),
                    pa.array(parts, pa.binary()),
                ],
                ["row", "start", "windows", "prefix", "alone", "words"],
            )

    return texts.select("row", "start", "windows", "prefix", "alone", "words").mapInArrow(each, TEXTS)


def repeats(documents: DataFrame, window: int = 35, group_words: int = 4_000_000) -> DataFrame:
    """Repeated stretches as (row, start, stop) in words; ``row`` is ``row_name(doc_id, text)``. They may overlap."""
    docs = documents.select(row_name("doc_id", "text").alias("row"), "text")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 4_000_000):
            found = stretches(*hashed_words(b.column("text")), window)
            columns = [b.column("row").take(pa.array(found["text"])), pa.array(found["start"], pa.int32()), pa.array(found["windows"], pa.int32())]
            columns += [pa.array(found[k].view(np.int64)) for k in ("prefix", "body")] + [pa.array(found["again"].astype(bool))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "windows", "prefix", "body", "again"])

    filed = stored(docs.mapInArrow(file, STRETCHES), "stretches")
    bodies = filed.groupBy("prefix", "body").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("first"), F.max("again").alias("again")
    )
    bodies = stored(bodies, "bodies")
    copied = filed.join(bodies.where("copies > 1").select("prefix", "body"), ["prefix", "body"])
    copied = copied.select("row", "start", (F.col("start") + F.col("windows") + window - 1).alias("stop"))

    size = F.sum(F.col("first.windows") + window - 1).alias("size")
    prefixes = bodies.groupBy("prefix").agg(F.count("*").alias("bodies"), size, F.min("copies").alias("least"), F.max("again").alias("inside"))
    open_ = prefixes.where("least = 1 AND (bodies > 1 OR inside)").select("prefix", (F.col("size") > group_words).alias("large"))
    wanted = bodies.join(open_, "prefix").groupBy(F.col("first.row").alias("row")).agg(
        F.collect_list(F.struct("first.start", "first.windows", "prefix", (F.col("copies") == 1).alias("alone"), "large")).alias("parts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 4_000_000):
            words, counts = hashed_words(b.column("text"))
            begins = np.cumsum(counts) - counts
            parts = [
                (i, p["start"], p["windows"], p["prefix"], p["alone"], p["large"], words[begin + p["start"] : begin + p["start"] + p["windows"] + window - 1].tobytes())
                for i, (begin, wanted) in enumerate(zip(begins.tolist(), b.column("parts").to_pylist()))
                for p in wanted
            ]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()]
            names = ["row", "start", "windows", "prefix", "alone", "large", "words"]
            columns = [pa.array([r[k] for r in parts], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([b.column("row").take(columns[0]), *columns[1:]], names)

    # copies of one row have one name; the text of any of them will do
    once = docs.join(wanted, "row").mapInArrow(cut, TEXTS.replace("words", "large boolean, words")).dropDuplicates(["row", "start"])
    once = stored(once, "suffixes")
    trees, large = once.where("NOT large").drop("large"), once.where("large").drop("large")
    for prefix_words in range(2 * PREFIX, window - PREFIX + 1, PREFIX):
        if large.isEmpty():
            break
        longer = stored(lengthened(large, window, prefix_words), "longer-prefixes")
        crowded = longer.groupBy("prefix").agg(F.sum(F.col("windows") + window - 1).alias("size")).where(F.col("size") > group_words).select("prefix")
        trees, large = trees.unionByName(longer.join(crowded, "prefix", "left_anti")), longer.join(crowded, "prefix", "left_semi")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "prefix"):
            words = np.frombuffer(b"".join(t["words"].to_pylist()), np.uint64)
            windows, alone = t["windows"].to_numpy().astype(np.int64), t["alone"].to_numpy()
            begins = np.cumsum(windows + window - 1) - (windows + window - 1)
            owner = np.repeat(np.arange(t.num_rows), windows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            hit = repeated_windows(words, begins[owner] + place, window) & alone[owner]
            owner, place = owner[hit], place[hit]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) > 0) | (np.diff(place) > 1)])) if len(owner) else np.empty(0, np.int64)
            last = np.append(new[1:], len(owner)) - 1 if len(new) else new
            start = t["start"].to_numpy().astype(np.int64)[owner[new]]
            ends = [pa.array(x, pa.int32()) for x in (start + place[new], start + place[last] + window)]
            yield pa.RecordBatch.from_arrays([t["row"].combine_chunks().take(pa.array(owner[new])), *ends], ["row", "start", "stop"])

    small = trees.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(grow, f"row {ROW_NAME}, start int, stop int")
    at = large.select("row", "start", "alone", "words", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("i"))
    at = at.select("row", (F.col("start") + F.col("i")).alias("start"), "alone", F.md5(F.substring("words", F.col("i") * 8 + 1, F.lit(8 * window))).alias("key"))
    same = at.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    counted = at.where("alone").join(same, "key").select("row", "start", (F.col("start") + window).alias("stop"))
    return copied.union(small).union(counted)


def drop_repeats(documents: DataFrame, window: int = 35, group_words: int = 4_000_000) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept_text (its other words, joined by spaces)."""
    spans = repeats(documents, window, group_words).groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    docs = documents.select(row_name("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text").join(spans, "row", "left")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            out = []
            for doc_id, words, spans in zip(b.column("doc_id").to_pylist(), split_words(b.column("text")), b.column("spans").to_pylist()):
                kept, done = [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    kept += words[done : max(done, span["start"])]
                    done = max(done, span["stop"])
                kept += words[done:]
                n, kept = len(kept), b" ".join(kept)
                out.append((doc_id, len(words), len(words) - n, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names)

    return docs.mapInArrow(take, schema)
