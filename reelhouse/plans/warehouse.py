"""Building and maintaining the warehouse: DDL, typed load, clustered writes,
snapshots, view registration and export, appends, refreshes and merges.

Every table write goes through the versioned store, so a table is replaced
as one unit and a stopped job can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.time import month_start, ntz_literal, now_seconds
from reelhouse.operators.cleaning import FILM_DEFAULTS, apply_defaults, clean_film_rows
from reelhouse.operators.merge import merge_latest
from reelhouse.plans import views
from reelhouse.plans.audit import table_row_counts
from reelhouse.session import checkpoint_root
from reelhouse.sources import store
from reelhouse.sources.tables import COLUMN_DEFAULTS, TABLE_NAMES, TABLES, FrameTables, Tables, table_path
from reelhouse.sources.warehouse import LoadedTables

# ---------------------------------------------------------------------------
# Schema


def export_schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The warehouse schema of an exported table: its own columns and types, less binary ones, with films' features as an array."""
    declared = TABLES[name].loaded_schema
    found = spark.read.parquet(table_path(root, name)).schema
    return T.StructType([declared[f.name] if name == "film" and f.name == "special_features" else f
                         for f in found.fields if f.name in declared.names])


# The time of an insert, in whole seconds like every other time in the warehouse.
NOW = "CAST(date_trunc('SECOND', current_timestamp()) AS TIMESTAMP_NTZ)"


def create_tables(spark: SparkSession, db: str, location: str, names: Iterable[str] = TABLE_NAMES,
                  root: str | None = None) -> DataFrame:
    """Create the database and its typed tables if missing; list every column.

    Columns and types are those of the exports below ``root``, or the declared
    ones without it. Tables are Parquet data-source tables below ``location``;
    defaulted film and staff/renter columns carry their DEFAULT clauses, and a
    ``last_update`` that an insert leaves out is the time of the insert.
    Existing tables (and their rows) are left untouched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    rows = []
    for name in names:
        cols = []
        for f in (export_schema(spark, root, name) if root else TABLES[name].loaded_schema).fields:
            d = NOW if f.name == "last_update" else COLUMN_DEFAULTS.get((name, f.name))
            cols.append(f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {d}" if d else ""))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{name} ({', '.join(cols)}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
        for i, f in enumerate(spark.table(f"{db}.{name}").schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def scan_table(spark: SparkSession, db: str | None, name: str) -> DataFrame:
    """``SELECT *`` from a catalog table, qualified by ``db`` or in the current database."""
    return spark.table(f"{db}.{name}" if db else name)


def insert_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, like a multi-row ``INSERT INTO``.

    A DataFrame holding every column is inserted by position; one holding a
    subset names its columns, and the table's DEFAULT values fill the rest.
    """
    spark = df.sparkSession
    target = spark.table(table).columns
    if list(df.columns) == target:
        df.write.insertInto(table)
        return
    view = f"_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


# ---------------------------------------------------------------------------
# Load


def load_table(raw: DataFrame, name: str, distinct: bool = True) -> DataFrame:
    """One raw table in loaded form: blobs dropped, film converted, exact repeats removed.

    With ``distinct=False`` the repeats stay, for callers that remove them
    while clustering (``clustered_distinct``).
    """
    spec = TABLES[name]
    df = raw.select(*spec.loaded_columns)
    if name == "film":
        df = clean_film_rows(df)
    return df.distinct() if distinct else df


# Rows per output file when a table is written clustered on its key.
ROWS_PER_FILE = 2_000_000


ROW_HASH = "_row_hash"


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_HASH, F.xxhash64(*df.columns))


def _file_count(rows: int | None) -> tuple[int, ...]:
    return () if rows is None else (max(1, -(-rows // ROWS_PER_FILE)),)


def clustered(df: DataFrame, key: Sequence[str], rows: int | None = None) -> DataFrame:
    """Range-partition on the key and sort each partition, so files cover ordered key ranges.

    The range bounds are drawn on the key and then a hash of the whole row,
    so a key value held by many rows spans neighbouring files instead of
    filling one task; only such a repeated value can straddle two files.
    With a known row count the file count is
    sized from it; a table that fits one file is then sorted in one
    partition without a sampling pass.
    """
    cols = df.columns
    return (
        _with_row_hash(df)
        .repartitionByRange(*_file_count(rows), *key, ROW_HASH)
        .sortWithinPartitions(*key)
        .select(*cols)
    )


def clustered_distinct(df: DataFrame, key: Sequence[str], rows: int | None = None) -> DataFrame:
    """``clustered(df.distinct(), key)`` in one shuffle, with hot key values split.

    Rows are range-partitioned on the key and then a hash of the whole row.
    Exact repeats share that hash, so they meet in one partition and the
    de-duplication needs no exchange of its own. A key value held by many
    rows spans several partitions instead of filling one task.
    """
    cols = df.columns
    return (
        _with_row_hash(df)
        .repartitionByRange(*_file_count(rows), *key, ROW_HASH)
        .dropDuplicates([*cols, ROW_HASH])
        .sortWithinPartitions(*key)
        .select(*cols)
    )


def run_concurrently(fn, items, workers: int):
    """Run independent Spark jobs from a few driver threads (small tables overlap)."""
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def load_warehouse(spark: SparkSession, root: str, warehouse: str,
                   names: Iterable[str] = TABLE_NAMES, resume: bool = True,
                   workers: int = 4) -> DataFrame:
    """Load raw exports into the warehouse, one atomically replaced table at a time.

    With ``resume``, a table whose current version was already loaded from
    the same files (path, names, sizes and times) is kept; everything else is (re)written. Returns, per
    table, the rows read and the rows loaded. Input counts come from one
    job over all tables; tables are written concurrently by ``workers``
    driver threads.
    """
    raw = Tables(spark, root)
    names = list(names)
    read = {r["table_name"]: r["rows"] for r in table_row_counts(raw, names).collect()}

    def one(name: str) -> tuple[str, int, int]:
        source = table_path(root, name)
        target = f"{warehouse.rstrip('/')}/{name}"
        done, note = store.current(spark, target), store.source_note(spark, source)
        if resume and done and done.note == note:
            return name, read[name], store.read_table(spark, target).count()
        df = clustered_distinct(load_table(raw[name], name, distinct=False), TABLES[name].key, read[name])
        return name, read[name], store.write_table(df, target, note)

    report = run_concurrently(one, names, workers)
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_loaded bigint")


class WarehouseTables(LoadedTables):
    """Reports over a loaded warehouse folder instead of raw exports."""

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse, raw=StoredTables(spark, warehouse))

    def __getitem__(self, name: str) -> DataFrame:
        return self.raw[name]


class StoredTables(Tables):
    """The tables of a loaded warehouse folder, as stored."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = store.read_table(self.spark, f"{self.root.rstrip('/')}/{name}")
        return self._cache[name]


def warehouse_row_counts(spark: SparkSession, warehouse: str,
                         names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Rows per table as read back from the warehouse."""
    rows = [(n, store.read_table(spark, f"{warehouse.rstrip('/')}/{n}").count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ---------------------------------------------------------------------------
# Sorted payments, monthly rentals


def write_sorted(df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Store ``df`` clustered on ``key`` (disjoint key ranges per file, sorted within)."""
    store.write_table(clustered(df, key), path)
    return store.read_table(df.sparkSession, path)


# Rentals of a month that one task writes.
MONTH_ROWS = 2_000_000


def newest_months(written: DataFrame) -> DataFrame:
    """Of each month's rows, those of the newest load."""
    newest = written.groupBy("month").agg(F.max("load").alias("load"))
    return written.join(newest, ["month", "load"]).drop("load")


def publish_months(spark: SparkSession, view: str, path: str) -> None:
    """Let readers find the valid rentals of every month below ``path`` under one name, whatever is loaded later."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT r.* EXCEPT (load) FROM parquet.`{path}` r "
        f"JOIN (SELECT month, max(load) AS load FROM parquet.`{path}` GROUP BY month) n ON r.month = n.month AND r.load = n.load"
    )


def write_rentals_by_month(rentals: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write rentals into one folder per rental month; a rerun replaces only the months it writes.

    Each month is written by several tasks. A run adds its own ``load`` folder to every
    month it writes, and the newest one is valid. Nothing is removed, so readers of the
    earlier load are not disturbed; they read the catalog view that ``view`` names, or
    ``newest_months`` of the folder. Returns rows read back per month.
    """
    spark = rentals.sparkSession
    out = rentals.withColumns({"month": month_start("rental_date"), "load": F.lit(time.time_ns())})
    largest = out.groupBy("month").count().agg(F.max("count")).first()[0] or 0
    (
        out.repartition("month", F.pmod(F.xxhash64("rental_id"), F.lit(-(-largest // MONTH_ROWS) or 1)))
        .write.mode("append")
        .partitionBy("month", "load")
        .parquet(path)
    )
    if view:
        publish_months(spark, view, path)
    back = newest_months(spark.read.parquet(path))
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rentals"))


# ---------------------------------------------------------------------------
# Snapshot and reopen

MANIFEST = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def snapshot_database(t: Tables, snapshot: str, names: Iterable[str] = TABLE_NAMES,
                      workers: int = 4) -> DataFrame:
    """Write every loaded table plus a manifest to a new folder, then reopen from the manifest alone."""
    spark = t.spark

    def one(name: str) -> tuple[str, str, str, int]:
        path = f"tables/{name}"  # relative, so that the snapshot can be moved
        df = clustered_distinct(load_table(t[name], name, distinct=False), TABLES[name].key)
        obs = Observation(f"snapshot-{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{snapshot.rstrip('/')}/{path}")
        return name, path, df.schema.json(), int(obs.get["rows"])

    entries = run_concurrently(one, names, workers)
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.json(
        f"{snapshot.rstrip('/')}/manifest"
    )
    reopened = reopen_snapshot(spark, snapshot)
    counts = table_row_counts(FrameTables(spark, reopened), [n for n, _, _, _ in entries]).collect()
    back = {r["table_name"]: r["rows"] for r in counts}
    rows = [(n, saved, back[n]) for n, _, _, saved in entries]
    return spark.createDataFrame(rows, "table_name string, saved_rows bigint, reopened_rows bigint")


def reopen_snapshot(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """Tables of a snapshot, each read with the schema its manifest records."""
    manifest = spark.read.schema(MANIFEST).json(f"{snapshot.rstrip('/')}/manifest").collect()
    return {
        r["table_name"]: spark.read.schema(T.StructType.fromJson(json.loads(r["schema"]))).parquet(f"{snapshot.rstrip('/')}/{r['path']}")
        for r in manifest
    }


# ---------------------------------------------------------------------------
# Views


def register_views(t: LoadedTables) -> DataFrame:
    """Register the five reporting views by name; returns each view's column count."""
    rows = []
    for name, build in views.VIEW_BUILDERS.items():
        build(t).createOrReplaceTempView(name)
        rows.append((name, len(t.spark.table(name).columns)))
    return t.spark.createDataFrame(rows, "view_name string, column_count int")


def export_views(t: LoadedTables, out: str, db: str | None = None) -> DataFrame:
    """Write each reporting view as plain Parquet to its own folder below ``out``, and read it back.

    Folders that exist are not touched: the job fails, so name a new ``out`` for each export. With
    ``db``, catalog views of that database then show the new export, and readers switch to it at once.
    """
    rows = []
    for name, build in views.VIEW_BUILDERS.items():
        path = f"{out.rstrip('/')}/{name}"
        build(t).write.parquet(path)
        rows.append((name, t.spark.read.parquet(path).count()))
    for name, _ in rows if db else []:
        t.spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT * FROM parquet.`{out.rstrip('/')}/{name}`")
    return t.spark.createDataFrame(rows, "view_name string, rows_written bigint")


# ---------------------------------------------------------------------------
# Appends, refreshes, merges


def loaded_film_schema() -> T.StructType:
    return TABLES["film"].loaded_schema


def insert_film_batch(batch: DataFrame, target: str, at: str | dt.datetime | None = None) -> DataFrame:
    """Append films given with a subset of columns; omitted columns take the defaults.

    Defaults: rental_duration 3, rental_rate 4.99, replacement_cost 19.99,
    rating 'G', special_features empty, other omitted columns NULL, and
    last_update the load time, stamped once for the whole batch. The
    existing files are not touched (plain append).
    """
    stamp = at if at is not None else now_seconds()
    schema = loaded_film_schema()
    filled = apply_defaults(batch, {k: v for k, v in FILM_DEFAULTS.items() if k not in batch.columns})
    cols = []
    for f in schema.fields:
        if f.name in filled.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "special_features":
            cols.append(F.array().cast(f.dataType).alias(f.name))
        elif f.name == "last_update":
            cols.append(ntz_literal(stamp).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    filled.select(*cols).write.mode("append").parquet(target)
    return batch.sparkSession.read.schema(schema).parquet(target)


def refresh_table(export: DataFrame, path: str, key: str, version_col: str) -> DataFrame:
    """Refresh a stored table from a newer export, taking only rows changed since the latest one stored.

    The newest version per key stays. The latest change is read from the table itself, so a
    stopped refresh is repeated safely.
    """
    mark = store.read_table(export.sparkSession, path).agg(F.max(version_col)).first()[0]
    changed = export if mark is None else export.filter(F.col(version_col) >= F.lit(mark))
    return merge_latest(changed, path, key, version_col)


def merge_by_key(batch: DataFrame, path: str, key: str, version_col: str) -> DataFrame:
    """Upsert a batch into a stored table: new keys are inserted, newer versions replace; a repeated batch changes nothing."""
    return merge_latest(batch, path, key, version_col)


# ---------------------------------------------------------------------------
# Quarantine

RENTAL_RULES = ("return_before_rental", "unknown_copy", "unknown_renter", "unknown_staff")


def rental_rule_breaks(t: LoadedTables) -> DataFrame:
    """Each distinct rental with the list of rules it breaks (possibly empty)."""
    r = t["rental"]

    def known(table: str, col: str, flag: str) -> DataFrame:
        return t[table].select(col).distinct().withColumn(flag, F.lit(True))

    flagged = (
        r.join(known("inventory", "inventory_id", "_inv"), "inventory_id", "left")
        .join(known("renter", "renter_id", "_ren"), "renter_id", "left")
        .join(known("staff", "staff_id", "_stf"), "staff_id", "left")
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("return_date") < F.col("rental_date"), F.lit("return_before_rental")),
            F.when(F.col("_inv").isNull(), F.lit("unknown_copy")),
            F.when(F.col("_ren").isNull(), F.lit("unknown_renter")),
            F.when(F.col("_stf").isNull(), F.lit("unknown_staff")),
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*r.columns, reasons.alias("reasons"))


def quarantine_rentals(t: LoadedTables, out: str) -> DataFrame:
    """Split rentals into a quarantine table (with reasons) and a clean table.

    Both are written; returns (rental_id, reason) read back from quarantine.
    """
    spark = t.spark
    checkpoint_root(spark)
    checked = rental_rule_breaks(t).checkpoint()
    bad = checked.filter(F.size("reasons") > 0).select(
        *[c for c in checked.columns if c != "reasons"], F.explode("reasons").alias("reason")
    )
    good = checked.filter(F.size("reasons") == 0).drop("reasons")
    store.write_table(bad, f"{out.rstrip('/')}/rental_quarantine")
    store.write_table(good, f"{out.rstrip('/')}/rental_clean")
    return store.read_table(spark, f"{out.rstrip('/')}/rental_quarantine").select("rental_id", "reason")


QUARANTINE_BAD_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental)
SELECT rental_id, 'return_before_rental' AS reason FROM r WHERE return_date < rental_date
UNION ALL SELECT rental_id, 'unknown_copy' FROM r
  WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
UNION ALL SELECT rental_id, 'unknown_renter' FROM r
  WHERE NOT EXISTS (SELECT 1 FROM renter x WHERE x.renter_id = r.renter_id)
UNION ALL SELECT rental_id, 'unknown_staff' FROM r
  WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = r.staff_id)
"""


# Reference SQL for the jobs above, over the raw export tables.

LOAD_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_loaded"
    for n in TABLE_NAMES
)

RELOADED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS rows"
    for n in TABLE_NAMES
)

SNAPSHOT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS saved_rows, count(*) AS reopened_rows "
    f"FROM (SELECT DISTINCT * FROM {n})"
    for n in TABLE_NAMES
)

REGISTERED_VIEW_COLUMNS_SQL = """
SELECT * FROM (VALUES ('customer_list', 9), ('staff_list', 8), ('sales_by_store', 3),
                      ('sales_by_film_category', 2), ('film_list', 8)) AS v(view_name, column_count)
"""

EXPORTED_VIEW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql})) AS rows_written"
    for name, sql in [
        ("customer_list", views.CUSTOMER_LIST_SQL),
        ("staff_list", views.STAFF_LIST_SQL),
        ("sales_by_store", views.SALES_BY_STORE_SQL),
        ("sales_by_film_category", views.SALES_BY_FILM_CATEGORY_SQL),
        ("film_list", views.FILM_LIST_SQL),
    ]
)

LATEST_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"

LATEST_RENTALS_SQL = "SELECT DISTINCT * FROM rental"

RENTALS_BY_MONTH_SQL = """
SELECT date_trunc('month', rental_date)::DATE AS month, count(DISTINCT rental_id) AS rentals
FROM rental GROUP BY 1
"""

SOURCE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_loaded FROM {n}" for n in TABLE_NAMES
)
