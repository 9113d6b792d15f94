"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of
its word shingles. For a radius r there are 2^(r+1)-1 bit masks, built so that
any r bits are left out of at least one mask: fingerprints at most r bits apart
agree under that mask and meet in its table. A fingerprint that meets no other
is done. The rest are linked through the fingerprints half-way between them,
each of which has few neighbours, so that no bucket is compared pair by pair.

Defined results: a null or empty text has fingerprint 0, linked like any other;
rows with a null id are linked but name no component (null if all are null); an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import WORD, row_key, slices, stored
from reelhouse.llm.components import components

BITS = 64


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """Masks such that for any ``radius`` bits one mask holds none of them.

    Each bit has a label of radius+1 binary digits; the mask of a vector v holds
    the bits whose label has an odd product with v. Any ``radius`` labels have a
    common v other than zero with even products.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(BITS) if ((1 + bit % n) & v).bit_count() % 2) for v in range(1, n + 1)]


def fingerprint(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """Unsigned 64-bit fingerprints."""
    hashes, counts = [], []
    for text in texts:
        words = WORD.findall(text.encode().lower().decode()) if text else []  # bytes: A-Z only
        grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words] if words else []
        before = len(hashes)
        hashes += [xxhash.xxh64_intdigest(" ".join(g), 42) for g in grams]
        counts.append(len(hashes) - before)
    counts = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        h, n = np.array(hashes, np.uint64), counts[some]
        starts = np.cumsum(n) - n
        for bit in range(BITS):
            ones = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(1), starts)
            out[some] |= (2 * ones > n.astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 2_000_000):
            prints = fingerprint(b.column("text").to_pylist(), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all ``prints`` (node, fingerprint; distinct fingerprints) within ``radius`` bits of each other."""
    if radius % 2:
        raise ValueError("the radius must be even: links run through the fingerprints half-way")
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("under")) for i, m in enumerate(covering_masks(radius))])
    buckets = prints.select("node", "fingerprint", F.explode(tables).alias("at"))
    # a bucket is only counted here; its first and last member tell whether it has two
    met = buckets.groupBy("at").agg(F.count("*").alias("n")).where("n > 1")
    met = buckets.join(met, "at").select("node", "fingerprint").distinct()
    flips = [sum(1 << b for b in bits) for n in range(radius // 2 + 1) for bits in combinations(range(BITS), n)]
    ways = F.transform(F.array(*[F.lit(_signed(x)) for x in flips]), lambda x: x.bitwiseXOR(F.col("fingerprint")))
    # one fingerprint has few others within half the radius, so these lists are short
    hubs = met.select("node", F.explode(ways).alias("hub")).groupBy("hub").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return hubs.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id, the smallest doc_id it is linked to, itself included."""
    rows = stored(with_fingerprints(documents, shingle), "fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    linked = components(near_links(classes, radius))
    classes = classes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``documents`` less all but the smallest doc_id of each group; rows without an id stay.

    Where several rows share that doc_id, one of those with similar texts stays.
    """
    groups = near_duplicates(documents, shingle, radius)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__doc_id")).distinct()
    left = documents.join(gone, F.col("doc_id") == F.col("__doc_id"), "left_anti")
    ids = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("__doc_id"))
    shared = stored(ids.count().where("count > 1").select("__doc_id"), "shared-ids")
    if shared.isEmpty():
        return left
    same = F.col("doc_id") == F.col("__doc_id")
    rows = left.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"])
    # for these few rows, an id of its own for each text
    rows = rows.withColumn("__id", F.col("doc_id")).withColumn("doc_id", row_key("doc_id", "text"))
    rows = drop_near_duplicates(rows, shingle, radius).withColumn("doc_id", F.col("__id"))
    return left.join(shared, same, "left_anti").unionByName(rows.select(*documents.columns))
