"""Relational building blocks the reports are written with: projections,
lookup joins, sums, grouped lists and sorts.

Each is a thin, declarative DataFrame expression so Catalyst still sees the
whole plan: filters and column pruning pass through them into the scans.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import full_name


def project_alias(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{output name: input column or expression}``, in order.

    Output names may hold spaces or upper case (``zip code``, ``ID``).
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join keeping only matched rows; the strategy (broadcast or shuffle) is left to Catalyst and AQE."""
    return left.join(right, on, "inner")


def with_geography(df: DataFrame, address: DataFrame, key: str = "address_id",
                   cols: Sequence[str] = ("address", "postal_code", "phone", "city", "country")) -> DataFrame:
    """Attach address, city and country to rows carrying an address id (inner join).

    Addresses arrive with city and country already on the row, so the
    lookup chain is one join; a row whose address is missing drops out.
    """
    return df.join(address.select(key, *cols), key)


def with_manager(stores: DataFrame, staff: DataFrame) -> DataFrame:
    """Stores with their manager's full name as ``manager`` (inner join on manager_staff_id)."""
    mgr = staff.select(F.col("staff_id").alias("manager_staff_id"), full_name().alias("manager"))
    return stores.join(mgr, "manager_staff_id")


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], fill_defaults: bool = False) -> DataFrame:
    """Left outer join; with ``fill_defaults`` rows without a match get type defaults (0, '') in the right columns.

    NULLs that a matched row holds stay NULL.
    """
    if not fill_defaults:
        return left.join(right, on, "left")
    keys = {on} if isinstance(on, str) else set(on)
    out = left.join(right.withColumn("_matched", F.lit(True)), on, "left")
    fills = {}
    for f in right.schema.fields:
        default = "" if isinstance(f.dataType, T.StringType) else 0 if isinstance(f.dataType, T.NumericType) else None
        if f.name not in keys and default is not None:
            fills[f.name] = F.when(F.col("_matched").isNull(), F.lit(default).cast(f.dataType)).otherwise(F.col(f.name))
    return out.withColumns(fills).drop("_matched")


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    """Global row count as one row."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def sum_by(df: DataFrame, key: str | Sequence[str], amount: str, alias: str = "total",
           dtype: str = "decimal(15,2)") -> DataFrame:
    """Exact decimal sum per group (partial sums before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(amount).cast(dtype).alias(alias))


def group_array(expr: Column) -> Column:
    """All values of an expression per group, repeats kept, in ascending order."""
    return F.sort_array(F.collect_list(expr))


def join_array(arr: Column, sep: str = ", ") -> Column:
    """Array items joined by ``sep``."""
    return F.array_join(arr, sep)


def group_concat(expr: Column, sep: str = ", ") -> Column:
    """One delimited string per group (sorted values); '' never NULL for a non-empty group."""
    return join_array(group_array(expr), sep)


def sort_by_keys(df: DataFrame, keys: Sequence[str | Column], shown: Sequence[str]) -> DataFrame:
    """Ascending sort on keys that need not be in the output."""
    return df.orderBy(*keys).select(*shown)


def sort_by_measure(df: DataFrame, measure: str, tie: Sequence[str] = ()) -> DataFrame:
    """Descending sort on a measure, ties broken by ``tie`` ascending."""
    return df.orderBy(F.desc(measure), *tie)


def preview(df: DataFrame, key: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (planned as a top-k, not a full sort)."""
    return df.orderBy(*key).limit(n)
