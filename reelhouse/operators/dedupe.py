"""Removing repeated deliveries and keeping the newest version of a row."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str], cluster_on: str | None = None, partitions: int | None = None) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are exact copies.

    Planned as a hash aggregate with a map-side partial step, so a hot key
    is collapsed before the shuffle. ``cluster_on`` (one of the key columns
    or a column functionally tied to it) hash-partitions on that column
    first: the de-duplication is then satisfied by that partitioning and a
    later join on the same column needs no second exchange. Its tasks hold all
    their rows in memory; ``partitions`` says how many tasks share them.
    """
    key = list(key)
    if cluster_on is not None:
        cols = key if cluster_on in key else [cluster_on, *key]
        return df.repartition(*([partitions] if partitions else []), cluster_on).dropDuplicates(cols)
    return df.dropDuplicates(key)


def latest_per_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` value.

    Uses ``max_by`` over a struct of the row: a partial aggregate, so each
    task reduces its rows before the shuffle and no key's versions are ever
    gathered in one place. Rows tied on key and version must be identical.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*key)
        .agg(F.max_by(row, F.col(version)).alias("_row"))
        .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )
