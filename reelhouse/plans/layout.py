"""Stored layouts that save work for the queries that come often.

Payments and rentals in the same buckets join without moving a row. Tables with a pair of keys
are sorted along a curve through both, so that a filter on either skips files. Bloom
filters let a lookup of another column skip the parts of a sorted table that cannot hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.warehouse import LoadedTables

#: Bits of each key that the curve follows; files are far fewer than the cells this makes.
CURVE_BITS = 16


def colocate_facts(t: LoadedTables, db: str, location: str, buckets: int = 200) -> None:
    """Store rentals, and payments for a rental, as catalog tables in equal buckets of rental_id.

    Each rental and payment stands once. Choose ``buckets`` so that one of them fits a task. Fees without a
    rental join nothing and would all share a bucket, so they have a table of their own.
    """
    t.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    payment = t["payment"]
    for name, df in (("rental", t["rental"]), ("payment", payment.filter("rental_id IS NOT NULL"))):
        rows = df.repartition(buckets, "rental_id").write.bucketBy(buckets, "rental_id").sortBy("rental_id")
        rows.option("path", f"{location.rstrip('/')}/{name}").saveAsTable(f"{db}.{name}")
    payment.filter("rental_id IS NULL").write.option("path", f"{location.rstrip('/')}/fee").saveAsTable(f"{db}.fee")


def colocated_payments(spark: SparkSession, db: str) -> DataFrame:
    """Payments with the copy that they were for; both tables are read bucket by bucket."""
    return spark.table(f"{db}.payment").select("rental_id", "amount").join(spark.table(f"{db}.rental").select("rental_id", "inventory_id"), "rental_id")


def colocated_store_revenue(t: LoadedTables, db: str, location: str, buckets: int = 200) -> DataFrame:
    """Revenue and payments per store of the copy, from facts stored in equal buckets."""
    colocate_facts(t, db, location, buckets)
    paid = colocated_payments(t.spark, db).groupBy("inventory_id").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    by_store = paid.join(t["inventory"].select("inventory_id", "store_id"), "inventory_id").groupBy("store_id")
    return by_store.agg(F.sum("revenue").cast("decimal(15,2)").alias("revenue"), F.sum("payments").alias("payments"))


def along_curve(a: Column, b: Column) -> Column:
    """The place of a point on a curve that visits near points one after the other: the bits of both numbers in turn."""
    bit = lambda c, i, to: F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1).cast("bigint")), to)
    return reduce(Column.bitwiseOR, [x for i in range(CURVE_BITS) for x in (bit(a, i, 2 * i), bit(b, i, 2 * i + 1))])


def write_crosswise(df: DataFrame, keys: tuple[str, str], path: str, files: int | None = None) -> DataFrame:
    """Store a table with two whole-number keys so that a filter on either of them skips most files."""
    ends = df.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    cells = []
    for k in keys:
        low, high = ends[f"min_{k}"] or 0, ends[f"max_{k}"] or 0
        cells.append(F.floor((F.coalesce(k, F.lit(low)) - low) / F.lit(float(high - low + 1)) * (1 << CURVE_BITS)).cast("bigint"))
    rows = df.withColumn("_place", along_curve(*cells))
    rows = rows.repartitionByRange(*([files] if files else []), "_place").sortWithinPartitions("_place")
    rows.drop("_place").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_lookup(df: DataFrame, key: str, lookups: dict[str, int], path: str, group_bytes: int | None = None) -> DataFrame:
    """Store a table sorted by ``key`` with Bloom filters on other columns, given with the values to expect in a file.

    A search for one value of such a column then reads only the row groups that may hold it.
    """
    rows = df.repartitionByRange(key).sortWithinPartitions(key).write
    for column, values in lookups.items():
        rows = rows.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", str(values))
    if group_bytes:
        rows = rows.option("parquet.block.size", str(group_bytes))
    rows.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
