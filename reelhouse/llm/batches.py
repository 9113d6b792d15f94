"""Helpers for operators that run Python inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def row_key(*columns: str) -> Column:
    """Names a row by its content, so null and repeated ids are safe: equal rows get equal results."""
    return F.xxhash64(*columns)


#: Type of ``row_name``.
ROW_NAME = "struct<id: bigint, text: int>"


def row_name(doc_id: str, text: str) -> Column:
    """Names a row by its id and a hash of its text: rows with different ids never share a name.

    The hash tells rows with a repeated id apart; rows without an id are named by 96 bits of their text.
    """
    return F.struct(F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text)).alias("id"), F.hash(text).alias("text"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of ``column`` or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, size: int = 32 << 20) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``column`` into tables of about ``size`` bytes that never split a value of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.nbytes for b in held) >= size:
            last = held[-1].column(column)[-1]
            same = pc.equal(batch.column(column), last).to_numpy(zero_copy_only=False)
            cut = batch.num_rows if same.all() else int(np.argmin(same))
            held.append(batch.slice(0, cut))
            if cut == batch.num_rows:
                continue
            yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """The words of every text as UTF-8: bytes are split at the white space that parts a ``WORD``. A null text has none."""
    return [t.split() if t else [] for t in texts.cast(pa.binary()).to_pylist()]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text."""
    split = split_words(texts)
    counts = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, int(counts.sum())), counts
