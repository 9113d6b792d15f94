"""Handing the warehouse over: short ids for databases with narrow types, and one database per store."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import work_dir
from reelhouse.sources.tables import RELATIONSHIPS, TABLE_NAMES, TABLES, Tables
from reelhouse.sources.warehouse import LoadedTables

#: The largest id that the declared type of each kind holds.
LARGEST_ID = {
    "actor": 65535, "address": 65535, "category": 255, "city": 65535, "country": 65535, "film": 65535, "inventory": 4294967295,
    "language": 255, "payment": 65535, "rental": 2147483647, "renter": 65535, "staff": 255, "store": 255,
}
#: Ids that one task numbers.
IDS_PER_RANGE = 500_000


def id_kind(column: str) -> str | None:
    """What a column's ids name: ``original_language_id`` holds languages."""
    return next((k for k in LARGEST_ID if column == f"{k}_id" or column.endswith(f"_{k}_id")), None)


def number_ids(t: Tables, out: str) -> DataFrame:
    """Write and return (kind, old_id, new_id, fits): every id found anywhere, numbered from 1 in its kind without gaps.

    Ids are numbered within ranges of values and moved up by the ids in the ranges before, so no task sorts a whole kind.
    Each column is read by tasks of its own, which hold the different ids of that column only.
    """
    rows = t.raw if isinstance(t, LoadedTables) else t  # repeated rows bring no other ids
    columns = [(name, c) for name in TABLE_NAMES for c in rows[name].columns if id_kind(c)]
    found = [rows[name].select(F.lit(id_kind(c)).alias("kind"), F.col(c).cast("bigint").alias("old_id")) for name, c in columns]
    ids = reduce(DataFrame.unionByName, found).filter("old_id IS NOT NULL").distinct()
    path = work_dir(t.spark, "ids")
    ids.write.parquet(path)
    ids = t.spark.read.schema(ids.schema).parquet(path)
    ranges = ids.count() // IDS_PER_RANGE + len(LARGEST_ID)  # at most; a task gets about one
    spread = ids.groupBy("kind").agg(F.min("old_id").alias("low"), (F.max("old_id") - F.min("old_id") + 1).alias("span"), F.count(F.lit(1)).alias("n"))
    width = F.ceil(F.col("span") / F.ceil(F.col("n") / F.lit(IDS_PER_RANGE)))
    spread = spread.select("kind", "low", width.alias("width"))  # a row per kind
    ids = ids.join(F.broadcast(spread), "kind").select("kind", "old_id", F.floor((F.col("old_id") - F.col("low")) / F.col("width")).alias("range"))
    sizes = ids.groupBy("kind", "range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("kind").orderBy("range")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy("kind", "range").orderBy("old_id"))
    before = sizes.select("kind", "range", before.alias("before"))  # a row per range
    numbered = ids.repartition(ranges, "kind", "range").withColumn("at", inside).join(F.broadcast(before), ["kind", "range"])
    new = (F.col("at") + F.col("before")).cast("bigint")
    largest = F.element_at(F.create_map(*[F.lit(x) for pair in LARGEST_ID.items() for x in pair]), F.col("kind"))
    numbered.select("kind", "old_id", new.alias("new_id"), (new <= largest).alias("fits")).write.parquet(out)
    return t.spark.read.parquet(out)


def renumber_ids(t: Tables, out: str) -> DataFrame:
    """Write all tables with short ids, and which new id each old one became, below ``out``; returns the latter."""
    ids = number_ids(t, f"{out.rstrip('/')}/ids")
    for name in TABLE_NAMES:
        df = t[name]
        for c in [c for c in df.columns if id_kind(c)]:
            new = ids.filter(F.col("kind") == id_kind(c)).select(F.col("old_id").alias(c), F.col("new_id").alias("_new"))
            df = df.join(new, c, "left").withColumn(c, F.col("_new")).drop("_new")
        df.select(*t[name].columns).write.parquet(f"{out.rstrip('/')}/{name}")
    return ids


RENUMBERED_IDS_SQL = (
    "WITH ids AS ("
    + " UNION ".join(f"SELECT '{id_kind(c)}' AS kind, {c} AS old_id FROM {n} WHERE {c} IS NOT NULL" for n in TABLE_NAMES for c in TABLES[n].loaded_columns if id_kind(c))
    + "), n AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY old_id) AS new_id FROM ids) SELECT kind, old_id, new_id, new_id <= CASE kind "
    + " ".join(f"WHEN '{k}' THEN {most}" for k, most in LARGEST_ID.items())
    + " END AS fits FROM n"
)


def split_by_store(t: Tables, out: str) -> DataFrame:
    """Write one self-contained database per store; returns (store_id, table_name, rows), zeros included.

    A store's own rows are its staff, renters and copies, the rentals of these copies and their
    payments, and fees taken by its staff. Whatever these refer to comes along, directly or
    through other rows: another store's manager may, its copies never do. Each table is
    written once, in a folder per store.
    """
    spark, base = t.spark, out.rstrip("/")
    tables = {n: t[n].distinct() for n in TABLE_NAMES}
    parts: dict[str, DataFrame] = {}
    own = lambda df, key, by: df.join(by.select(F.col("database"), F.col(key)), key).select("database", *df.columns)
    mine = lambda n: tables[n].withColumn("database", F.col("store_id")).join(tables["store"].select(F.col("store_id").alias("database")), "database", "left_semi")

    def keep(name: str, rows: DataFrame) -> None:
        rows = rows.select("database", *tables[name].columns)
        rows.write.partitionBy("database").parquet(f"{base}/{name}")
        parts[name] = spark.read.schema(rows.schema).parquet(f"{base}/{name}")

    def referred(parent: str, sources: dict[str, DataFrame]) -> DataFrame:
        """(database, key) of the rows of ``parent`` that the rows so far refer to."""
        key = TABLES[parent].key[0]
        refs = [sources[r.child_table].select("database", F.col(r.child_column).alias(key)) for r in RELATIONSHIPS if r.parent_table == parent and r.child_table in sources]
        return reduce(DataFrame.union, refs).distinct()

    keep("inventory", mine("inventory"))
    keep("rental", own(tables["rental"], "inventory_id", parts["inventory"]))
    fees = own(tables["payment"].filter("rental_id IS NULL"), "staff_id", mine("staff"))
    keep("payment", own(tables["payment"], "rental_id", parts["rental"]).unionByName(fees))
    ids = mine("renter").select("database", "renter_id").union(referred("renter", parts)).distinct()
    keep("renter", own(tables["renter"], "renter_id", ids))
    # stores and staff refer to each other: follow both until nothing is new
    staff = mine("staff").select("database", "staff_id").union(referred("staff", parts)).distinct()
    stores = mine("store").select("database", "store_id").union(referred("store", parts)).distinct()
    n, path = -1, work_dir(spark, "store-links")
    for turn in count():
        found = own(tables["staff"], "staff_id", staff), own(tables["store"], "store_id", stores)
        links = {"staff": found[0], "store": found[1]}
        staff, stores = staff.union(referred("staff", links)).distinct(), stores.union(referred("store", links)).distinct()
        staff.write.parquet(f"{path}/staff-{turn}")
        stores.write.parquet(f"{path}/store-{turn}")
        staff, stores = spark.read.parquet(f"{path}/staff-{turn}"), spark.read.parquet(f"{path}/store-{turn}")
        last, n = n, staff.count() + stores.count()
        if n == last:
            break
    keep("staff", own(tables["staff"], "staff_id", staff))
    keep("store", own(tables["store"], "store_id", stores))
    keep("address", own(tables["address"], "address_id", referred("address", parts)))
    keep("film", own(tables["film"], "film_id", referred("film", parts)))
    for bridge, other in (("film_actor", "actor"), ("film_category", "category")):
        keep(bridge, own(tables[bridge], "film_id", parts["film"]))
        keep(other, own(tables[other], TABLES[other].key[0], referred(other, parts)))
    counts = reduce(DataFrame.unionByName, [parts[n].groupBy("database").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(n)) for n in TABLE_NAMES])
    every = tables["store"].select("store_id", F.explode(F.lit(list(TABLE_NAMES))).alias("table_name"))
    counts = counts.withColumnRenamed("database", "store_id")
    return every.join(counts, ["store_id", "table_name"], "left").select("store_id", "table_name", F.coalesce("rows", F.lit(0)).alias("rows"))
