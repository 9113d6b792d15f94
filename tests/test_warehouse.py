"""Warehouse jobs: DDL, loads that survive a stop, clustered writes, monthly
folders, appends with defaults, incremental refresh and keyed merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.dedupe import latest_per_key
from reelhouse.plans import warehouse
from reelhouse.session import work_dir
from reelhouse.sources import store
from reelhouse.sources.tables import TABLE_NAMES, TABLES, FrameTables, Tables
from reelhouse.sources.warehouse import LoadedTables


def test_create_tables_is_idempotent_and_lists_declared_types(spark, sf_tiny):
    location = work_dir(spark, "ddl")
    first = jobs.create_tables(spark, sf_tiny, db="ddl_test", location=location).collect()
    spark.sql("INSERT INTO ddl_test.category VALUES (1, 'A', TIMESTAMP_NTZ '2020-01-01 00:00:00')")
    second = jobs.create_tables(spark, sf_tiny, db="ddl_test", location=location).collect()
    assert first == second
    assert spark.table("ddl_test.category").count() == 1
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in first}
    assert types[("film", "special_features")] == "array<string>"
    assert types[("film", "rental_rate")] == "decimal(4,2)"
    assert types[("payment", "payment_date")] == "timestamp_ntz"
    assert ("staff", "picture") not in types and ("address", "location") not in types
    assert [r["position"] for r in first if r["table_name"] == "actor"] == [1, 2, 3, 4]


def test_insert_rows_by_name_fills_declared_defaults(spark, sf_tiny):
    location = work_dir(spark, "ddl2")
    warehouse.create_tables(spark, "ddl_insert", location, names=["film"])
    batch = spark.createDataFrame([(7, "NEW", 1)], "film_id bigint, title string, language_id bigint")
    warehouse.insert_rows(batch, "ddl_insert.film")
    r = warehouse.scan_table(spark, "ddl_insert", "film").first()
    assert (r["rental_duration"], r["rental_rate"], r["replacement_cost"], r["rating"]) == (
        3, Decimal("4.99"), Decimal("19.99"), "G")
    assert abs((dt.datetime.now() - r["last_update"]).total_seconds()) < 300


def test_loading_loaded_tables_changes_nothing(spark, sf_small):
    first = work_dir(spark, "wh")
    report = {r["table_name"]: (r["rows_read"], r["rows_loaded"]) for r in
              warehouse.load_warehouse(spark, sf_small, first).collect()}
    loaded = warehouse.WarehouseTables(spark, first)
    for name in TABLE_NAMES:
        df = loaded[name]
        again = warehouse.load_table(df, name)
        assert again.exceptAll(df).count() == 0 and df.exceptAll(again).count() == 0
        assert df.count() == report[name][1]
    payment = loaded["payment"]
    assert payment.count() == payment.select("payment_id").distinct().count()


def test_reload_after_a_stop_ends_like_one_load(spark, sf_small):
    target = work_dir(spark, "reload")
    warehouse.load_warehouse(spark, sf_small, target, names=TABLE_NAMES[:4])
    half = warehouse.load_table(Tables(spark, sf_small)["renter"], "renter").limit(5)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.new_folder(f"{target}/renter"))  # never ended
    warehouse.load_warehouse(spark, sf_small, target)
    once = work_dir(spark, "once")
    expected = {r["table_name"]: r["rows_loaded"] for r in warehouse.load_warehouse(spark, sf_small, once).collect()}
    got = {r["table_name"]: r["rows"] for r in warehouse.warehouse_row_counts(spark, target).collect()}
    assert got == expected
    again = {r["table_name"]: r["rows"] for r in
             (warehouse.load_warehouse(spark, sf_small, target), warehouse.warehouse_row_counts(spark, target))[1].collect()}
    assert again == expected


def test_sorted_payments_have_disjoint_sorted_files(spark, sf_small):
    old = warehouse.ROWS_PER_FILE
    out = work_dir(spark, "sorted")
    df = jobs.write_sorted_payments(spark, sf_small, out)
    files = df.select(F.input_file_name().alias("f"), "payment_id").groupBy("f").agg(
        F.min("payment_id").alias("lo"), F.max("payment_id").alias("hi")).orderBy("lo").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(files, files[1:]))
    assert df.count() == df.select("payment_id").distinct().count()
    assert old == warehouse.ROWS_PER_FILE


def test_monthly_folders_rerun_replaces_only_present_months(spark, sf_small):
    out = work_dir(spark, "months")
    rental = Tables(spark, sf_small)["rental"].dropDuplicates(["rental_id"])
    full = {r["month"]: r["rentals"] for r in warehouse.write_rentals_by_month(rental, out).collect()}
    one_month = rental.filter(F.trunc(F.to_date("rental_date"), "month") == F.lit("2021-01-01").cast("date"))
    part = {r["month"]: r["rentals"] for r in warehouse.write_rentals_by_month(one_month.limit(3), out).collect()}
    assert part[dt.date(2021, 1, 1)] == 3
    assert {k: v for k, v in part.items() if k != dt.date(2021, 1, 1)} == {
        k: v for k, v in full.items() if k != dt.date(2021, 1, 1)}


def test_readers_by_name_see_the_newest_run_only(spark, sf_tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS served LOCATION '" + work_dir(spark, "served") + "'")
    rental = Tables(spark, sf_tiny)["rental"].dropDuplicates(["rental_id"])
    path, n = work_dir(spark, "served-months"), rental.count()
    for _ in range(2):
        warehouse.write_rentals_by_month(rental, path, "served.rentals")
        assert spark.table("served.rentals").count() == n and "load" not in spark.table("served.rentals").columns
    t = Tables(spark, sf_tiny)
    for some in (t["staff"], t["staff"].limit(5)):
        now = LoadedTables(spark, "", FrameTables(spark, {name: t[name] for name in TABLE_NAMES} | {"staff": some}))
        report = {r.view_name: r.rows_written for r in warehouse.export_views(now, work_dir(spark, "served-views"), "served").collect()}
        assert spark.table("served.staff_list").count() == report["staff_list"]
    assert report["staff_list"] <= 5


def test_insert_film_batch_stamps_one_load_time_and_defaults(spark, sf_tiny):
    target = work_dir(spark, "films")
    spark.createDataFrame([], warehouse.loaded_film_schema()).write.parquet(target)
    batch = Tables(spark, sf_tiny)["film"].select("film_id", "title", "description", "release_year", "language_id",
                                                  "length")
    start = dt.datetime.now().replace(microsecond=0)
    out = warehouse.insert_film_batch(batch.unionAll(batch.limit(2)), target)
    end = dt.datetime.now()
    rows = out.collect()
    assert len(rows) == batch.count() + 2
    stamps = {r["last_update"] for r in rows}
    assert len(stamps) == 1 and start <= stamps.pop() <= end
    assert {(r["rental_duration"], r["rental_rate"], r["replacement_cost"], r["rating"],
             tuple(r["special_features"]), r["original_language_id"]) for r in rows} == {
        (3, Decimal("4.99"), Decimal("19.99"), "G", (), None)}


def test_refresh_takes_newer_rows_and_is_repeatable(spark, sf_small):
    path = work_dir(spark, "refresh")
    rental = Tables(spark, sf_small)["rental"]
    mark = "2025-01-01 00:00:00"
    before = rental.filter(F.col("last_update") < F.lit(mark).cast("timestamp_ntz"))
    store.write_table(latest_per_key(before, ["rental_id"], "last_update"), path)
    first = warehouse.refresh_table(rental, path, "rental_id", "last_update")
    expected = rental.distinct()
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    second = warehouse.refresh_table(rental, path, "rental_id", "last_update")
    assert second.exceptAll(first).count() == 0 and second.count() == first.count()


def test_merge_applies_a_batch_once(spark, sf_small):
    path = work_dir(spark, "merge")
    payment = Tables(spark, sf_small)["payment"]
    on_time = F.timestamp_diff("SECOND", "payment_date", "last_update") <= 7 * 86400
    store.write_table(payment.filter(on_time).dropDuplicates(["payment_id"]), path)
    batch = payment.filter(~on_time)
    merged = warehouse.merge_by_key(batch, path, "payment_id", "last_update")
    expected = payment.distinct()
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    again = warehouse.merge_by_key(batch, path, "payment_id", "last_update")
    assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()


def test_export_views_keeps_spaced_names(spark, sf_tiny):
    out = work_dir(spark, "export")
    rows = {r["view_name"]: r["rows_written"] for r in jobs.export_views(spark, sf_tiny, out).collect()}
    assert set(rows) == {"customer_list", "staff_list", "sales_by_store", "sales_by_film_category", "film_list"}
    assert "zip code" in spark.read.parquet(f"{out}/customer_list").columns


def test_snapshot_reopens_with_the_same_schemas(spark, sf_tiny):
    snap = work_dir(spark, "snap")
    report = jobs.snapshot_database(spark, sf_tiny, snap).collect()
    assert all(r["saved_rows"] == r["reopened_rows"] for r in report)
    reopened = warehouse.reopen_snapshot(spark, snap)
    assert reopened["film"].schema["special_features"].dataType.simpleString() == "array<string>"
    assert list(reopened["staff"].columns) == TABLES["staff"].loaded_columns


def test_quarantine_splits_rentals(spark, sf_small):
    out = work_dir(spark, "quarantine")
    reasons = jobs.quarantine_bad_rentals(spark, sf_small, out)
    clean = store.read_table(spark, f"{out}/rental_clean")
    distinct = Tables(spark, sf_small)["rental"].select("rental_id").distinct().count()
    assert clean.count() + reasons.select("rental_id").distinct().count() == distinct


def test_clustered_distinct_removes_repeats_in_one_shuffle_and_splits_a_hot_key(spark):
    # Made-up rows: key 7 holds most rows (a hot key), with exact repeats and
    # rows that share the key but differ, plus a null key.
    rows = [(7, i % 500, "x") for i in range(3000)] + [(1, 0, "a"), (1, 0, "a"), (1, 1, "b"), (None, 0, None)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, s string")
    out = warehouse.clustered_distinct(df, ["k"], rows=len(rows))
    got = out.collect()
    assert sorted(got, key=str) == sorted(df.distinct().collect(), key=str)
    final_plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("Exchange") == 1
    forced = warehouse.clustered_distinct(df, ["k"]).repartition(1)
    assert forced.count() == 503
    parts = (
        warehouse.clustered_distinct(df.repartition(4), ["k"], rows=8 * warehouse.ROWS_PER_FILE)
        .withColumn("_p", F.spark_partition_id())
        .filter("k = 7")
        .select("_p").distinct().count()
    )
    assert parts > 1


def test_a_new_export_at_the_same_path_is_loaded(spark, sf_tiny, tmp_path):
    root, target = str(tmp_path / "export"), str(tmp_path / "warehouse")
    actors = spark.read.parquet(f"{sf_tiny}/actor.parquet")
    for n in (2, 2, 4):
        if n == 4 or not (tmp_path / "export").exists():
            actors.orderBy("actor_id").limit(n).write.mode("overwrite").parquet(f"{root}/actor.parquet")
        before = store.current(spark, f"{target}/actor")
        report = warehouse.load_warehouse(spark, root, target, ["actor"]).collect()
        assert [tuple(r) for r in report] == [("actor", n, n)]
        kept = before is not None and store.current(spark, f"{target}/actor") == before
        assert kept == (n == 2 and before is not None)


def test_a_moved_snapshot_opens(spark, sf_tiny, tmp_path):
    warehouse.snapshot_database(Tables(spark, sf_tiny), str(tmp_path / "a"), ["store"])
    (tmp_path / "a").rename(tmp_path / "b")
    assert warehouse.reopen_snapshot(spark, str(tmp_path / "b"))["store"].count() == 50


def test_merges_keep_the_latest_version_of_each_key(spark):
    path = work_dir(spark, "merges")
    schema = "k bigint, v string, at timestamp_ntz"
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    store.write_table(spark.createDataFrame([(k, "old", t0) for k in range(100)], schema), path)
    warehouse.merge_by_key(spark.createDataFrame([(5, "new", t1), (5, "older", t0)], schema), path, "k", "at")
    out = warehouse.merge_by_key(spark.createDataFrame([("added", 103, t1), ("stale", 5, t0)], "v string, k bigint, at timestamp_ntz"), path, "k", "at")
    values = {r["k"]: r["v"] for r in out.collect()}
    assert len(values) == out.count() == 101
    assert {k: v for k, v in values.items() if v != "old"} == {5: "new", 103: "added"}
