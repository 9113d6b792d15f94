"""The warehouse view of a raw export: the load conversions applied lazily.

Reports read these instead of the raw tables. Only ``rental`` and ``payment``
may deliver a row more than once, and for them rows equal in the key are
copies, so one row per key is kept; the other tables are read as they are.
Binary columns (staff photos, address points) are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.cleaning import clean_film_rows
from reelhouse.operators.dedupe import drop_copies
from reelhouse.sources import store
from reelhouse.sources.tables import TABLES, Tables


#: Parquet bytes of rentals or payments whose rows one task holds in memory: some 350,000 rows.
BYTES_PER_TASK = 8 << 20


class LoadedTables(Tables):
    """Tables as loaded: copies dropped, blobs left out, film defaults filled."""

    def __init__(self, spark: SparkSession, root: str, raw: Tables | None = None):
        super().__init__(spark, root)
        self.raw = raw if raw is not None else Tables(spark, root)
        self._partitions: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = TABLES[name]
            df = self.raw[name].select(*spec.loaded_columns)
            if name == "film":
                df = clean_film_rows(df)
            if spec.repeats:
                df = drop_copies(df, spec.key)
            self._cache[name] = df
        return self._cache[name]

    def payments_by_rental(self) -> DataFrame:
        """Payments linked to a rental, one per payment_id, clustered on rental_id.

        The de-duplication and the join to rentals share one exchange.
        """
        p = self.raw["payment"].filter("rental_id IS NOT NULL")
        return drop_copies(p, ["payment_id"], cluster_on="rental_id", partitions=self._rental_partitions())

    def rentals_by_id(self) -> DataFrame:
        """Rentals, one per rental_id, clustered on rental_id."""
        return drop_copies(self.raw["rental"], ["rental_id"], cluster_on="rental_id", partitions=self._rental_partitions())

    def _rental_partitions(self) -> int | None:
        """How many tasks share the rentals and their payments; both tables are dealt alike, so that they join where they are."""
        if self._partitions is None:
            self._partitions = max(-(-store.file_bytes(self.raw[n]) // BYTES_PER_TASK) for n in ("rental", "payment"))
        return self._partitions or None
