"""Merging changed rows into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.operators.dedupe import latest_per_key
from reelhouse.sources import store


def merge_latest(changes: DataFrame, path: str, key: str, version_col: str) -> DataFrame:
    """Keep the latest version of each key among the rows stored at ``path`` and the changes; creates the table if missing.

    Applying the same changes again gives the same table.
    """
    spark = changes.sparkSession
    if store.current(spark, path):
        old = store.read_table(spark, path)
        changes = old.unionByName(changes.select(*old.columns))
    store.write_table(latest_per_key(changes, [key], version_col), path)
    return store.read_table(spark, path)
