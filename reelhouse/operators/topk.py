"""Top-k selection, globally and per group, without gathering whole groups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` is planned as a take-ordered (per-task top-k,
    then a merge of k rows per task), never a full sort; numbering the k
    survivors is then trivial.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    split_col: str | None = None,
    splits: int = 16,
) -> DataFrame:
    """The first ``k`` rows per group by ``order`` (a total order), ranked 1..k.

    Two phases keep a hot group from landing in one task: rows are first
    ranked within (group, sub-bucket) where the sub-bucket is a hash of
    ``split_col`` (a row identifier), keeping k per bucket; the survivors,
    at most ``k * splits`` per group, are ranked again per group.
    """
    group = list(group)
    if split_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(split_col)), F.lit(splits))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
