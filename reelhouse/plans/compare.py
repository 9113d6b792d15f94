"""Comparing a copy of the warehouse with its source, row by row, without moving all rows.

Each side is summed up as a table of key ranges with the number of their rows and two sums
of row hashes, which do not depend on the order of rows or files. Only ranges whose sums
differ are read again and joined. The sums can be kept with a copy, so that it is enough
to read one side when nothing has changed.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import TABLE_NAMES, TABLES, Tables

#: Key values per range.
RANGE_WIDTH = 10_000
#: Up to this many differing ranges become a filter on the key, which lets clustered files be skipped.
FILTERED_RANGES = 200

DIFFERENCES = "table_name string, row_key string, difference string, changed_columns array<string>"


def _range(key: str, width: int) -> Column:
    return F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(0)).cast("long").alias("range")


def range_sums(df: DataFrame, key: str, width: int = RANGE_WIDTH) -> DataFrame:
    """(range, rows, sum1, sum2): what the rows of each key range add up to."""
    # hashes pass over NULLs, so where they stand is hashed as well
    parts = [*df.columns, *[F.isnull(c) for c in df.columns]]
    hashes = [F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)") for seed in (1, 2)]
    return df.groupBy(_range(key, width)).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"sum{i}") for i, h in enumerate(hashes, 1)])


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ranges in which two tables of :func:`range_sums` differ."""
    differ = [F.min(c) != F.max(c) for c in ("rows", "sum1", "sum2")]  # a side has one row per range
    found = left.unionByName(right).groupBy("range").agg(reduce(lambda a, b: a | b, differ, F.count(F.lit(1)) == 1).alias("differs"))
    return found.filter("differs").select("range")


def _runs(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """First and last of every run of consecutive numbers."""
    runs: list[tuple[int, int]] = []
    for n in sorted(numbers):
        if runs and runs[-1][1] == n - 1:
            runs[-1] = (runs[-1][0], n)
        else:
            runs.append((n, n))
    return runs


def compare_rows(source: DataFrame, copy: DataFrame, key: tuple[str, ...], name: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Every row that is missing, added or changed in ``copy``, with the columns that differ.

    Values compare exactly, and NULL equals only NULL. ``key`` names a row; its first column must be a number.
    """
    first = key[0]
    checkpoint_root(source.sparkSession)
    sums = [range_sums(df, first, width).checkpoint() for df in (source, copy)]  # each side is summed up once
    ranges = differing_ranges(*sums)
    some = [r[0] for r in ranges.limit(FILTERED_RANGES + 1).collect()]
    if len(some) <= FILTERED_RANGES:
        spans = reduce(lambda a, b: a | b, [(F.col(first) >= i * width) & (F.col(first) < (j + 1) * width) for i, j in _runs(some)], F.lit(False))
        if 0 in some:
            spans = spans | F.col(first).isNull()
        within = lambda df: df.filter(spans)
    else:
        within = lambda df: df.join(ranges.select(F.col("range").alias("_range")), _range(first, width) == F.col("_range"), "left_semi")
    a, b = (within(df).select(F.struct(*df.columns).alias(side), *[F.col(k).alias(f"{side}_{k}") for k in key]) for df, side in ((source, "a"), (copy, "b")))
    same_key = reduce(lambda x, y: x & y, [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in key])
    changed = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in source.columns]
    missing, added = F.col("b").isNull(), F.col("a").isNull()
    columns = F.when(missing | added, F.array().cast("array<string>")).otherwise(F.filter(F.array(*changed), lambda c: c.isNotNull()))
    rows = a.join(b, same_key, "full").select(
        F.lit(name).alias("table_name"),
        F.concat_ws(",", *[F.coalesce(f"a_{k}", f"b_{k}").cast("string") for k in key]).alias("row_key"),
        F.when(missing, "missing").when(added, "added").otherwise("changed").alias("difference"),
        columns.alias("changed_columns"),
    )
    return rows.filter((F.col("difference") != "changed") | (F.size("changed_columns") > 0))


def compare_warehouses(source: Tables, copy: Tables, names: Iterable[str] = TABLE_NAMES, width: int = RANGE_WIDTH) -> DataFrame:
    """The differences of all tables between a warehouse and its copy."""
    found = [compare_rows(source[n], copy[n], TABLES[n].key, n, width) for n in names]
    return reduce(DataFrame.unionByName, found)
