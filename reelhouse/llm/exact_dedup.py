"""Exact de-duplication against a history of digests held in minimal perfect hash tables.

The digests of earlier documents are dealt into buckets of bounded size. Each
bucket stores a minimal perfect hash over its distinct digests; a slot holds the
full digest and the id of the row that won. A later digest is looked up in its
bucket and counts as a repeat only if the bytes in its slot are equal. Digests
that no slot holds are grouped among themselves.

Defined results: a null text counts as empty; of equal texts the row with the
largest id stays (null ids lose to any other, and copies of one row all stay);
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import ascii_lower, stored

GROUP_SCHEMA = "digest binary, keep_id long, group_size long"
INDEX_SCHEMA = "bucket int, levels array<binary>, digests binary, winners array<long>, sizes array<long>"
LOAD = 1.6  # bits per key on each level; more makes fewer levels


def _positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Positions of (n, 4) uint64 digests on one level: another mix of the digest for each level."""
    h = keys[:, level % 4] + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((h ^ (h >> np.uint64(29))) % np.uint64(bits)).astype(np.int64)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash: keys alone at their position settle there, the rest go one level down."""
    levels = []
    while len(keys):
        bits = max(8, int(len(keys) * LOAD))
        at = _positions(keys, len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key, 0 to n-1 for the n keys the levels were built from; others get any slot or -1."""
    slots = np.full(len(keys), -1, np.int64)
    left, base = np.arange(len(keys)), 0
    for i, alone in enumerate(levels):
        at = _positions(keys[left], i, len(alone))
        hit = alone[at]
        slots[left[hit]] = base + (np.cumsum(alone) - 1)[at[hit]]
        left, base = left[~hit], base + int(alone.sum())
    return slots


def _keys(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _build_bucket(table: pa.Table) -> pa.Table:
    keys = _keys(table["digest"])
    levels = build_levels(keys)
    order = np.argsort(find_slots(levels, keys))
    return pa.table(
        {
            "bucket": pa.array([table["bucket"][0].as_py()], pa.int32()),
            "levels": pa.array([[np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in levels]], pa.list_(pa.binary())),
            "digests": pa.array([keys[order].tobytes()], pa.binary()),
            "winners": pa.array([table["keep_id"].take(order).to_pylist()], pa.list_(pa.int64())),
            "sizes": pa.array([table["group_size"].take(order).to_pylist()], pa.list_(pa.int64())),
        }
    )


def _look_up(index: pa.Table, later: pa.Table) -> pa.Table:
    """Groups of one bucket: those of the index, grown by the later rows their slots caught, and the nonmembers."""
    if not index.num_rows:
        return later.select(["digest", "keep_id", "group_size"])
    row = index.to_pylist()[0]
    levels = [np.unpackbits(np.frombuffer(x[:-8], np.uint8))[: int.from_bytes(x[-8:], "little")].astype(bool) for x in row["levels"]]
    held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    sizes, winners = np.array(row["sizes"], np.int64), row["winners"]
    keys = _keys(later["digest"]) if later.num_rows else np.empty((0, 4), np.uint64)
    slots = find_slots(levels, keys)
    member = (slots >= 0) & (held[slots] == keys).all(axis=1)
    sizes[slots[member]] += later["group_size"].to_numpy()[member]
    for i in np.flatnonzero(member):  # a later row wins only with a larger id
        new, old = later["keep_id"][int(i)].as_py(), winners[slots[i]]
        winners[slots[i]] = old if new is None or (old is not None and old >= new) else new
    found = pa.table({"digest": pa.array([x.tobytes() for x in held], pa.binary()), "keep_id": pa.array(winners, pa.int64()), "group_size": sizes})
    return pa.concat_tables([found, later.select(found.column_names).filter(pa.array(~member)).cast(found.schema)])


def _grouped(digests: DataFrame, buckets: int) -> DataFrame:
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """Minimal perfect hash tables over the distinct digests of (doc_id, digest), one row per bucket."""
    return _grouped(digests, buckets).groupBy("bucket").applyInArrow(_build_bucket, INDEX_SCHEMA)


def match_index(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest of the index and of the later (doc_id, digest) rows: digest, keep_id, group_size."""
    later = _grouped(digests, buckets)
    return index.groupBy("bucket").cogroup(later.groupBy("bucket")).applyInArrow(_look_up, GROUP_SCHEMA)


def exact_dedup(documents: DataFrame, history: DataFrame | None = None, keys_per_bucket: int = 50_000) -> DataFrame:
    """Group equal texts (A-Z lower-cased) of ``documents`` and ``history`` and name the row that stays.

    Without a ``history``, the documents with the larger half of the ids are
    the history: the largest id wins, so their winners hold for all repeats
    among the rest. Returns a row per document of both tables: doc_id, keep_id,
    group_size, kept, text_sha256.
    """

    def digested(df: DataFrame, old: bool) -> DataFrame:
        text = ascii_lower(F.coalesce("text", F.lit("")))
        return df.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"), F.lit(old).alias("old"))

    rows = digested(documents, False)
    if history is not None:
        rows = rows.unionByName(digested(history, True))
    rows = stored(rows, "digests")
    if history is None:
        middle, n = rows.agg(F.percentile_approx("doc_id", 0.5), F.count("*")).first()
        rows = rows.withColumn("old", F.coalesce(F.col("doc_id") > F.lit(middle).cast("long"), F.lit(False)))
    else:
        n = rows.count()
    buckets = 1 + n // keys_per_bucket
    index = build_index(rows.where("old"), buckets)
    groups = match_index(index, rows.where("NOT old"), buckets)
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
