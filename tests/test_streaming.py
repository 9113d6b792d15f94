"""Streaming jobs over a folder of arriving files, stopped and resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.plans import revenue
from reelhouse.session import work_dir
from reelhouse.sources.tables import TABLES, Tables
from reelhouse.sources.warehouse import LoadedTables
from reelhouse.streaming import jobs

from .conftest import duck_for, rows_match


def _arrive(spark, sf, table, dest, parts=4):
    """Write the table as ``parts`` files, one write each, in row order."""
    df = Tables(spark, sf)[table].withColumn("_o", F.monotonically_increasing_id())
    cuts = df.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_o") > lo)
        if hi is not None:
            cond = cond & (F.col("_o") <= hi)
        chunks.append(df.filter(cond).drop("_o"))
    return chunks


def _stream_twice(spark, sf, table, run):
    root = work_dir(spark, f"test-stream-{table}")
    chunks = _arrive(spark, sf, table, f"{root}/src")
    for c in chunks[:2]:
        c.coalesce(1).write.mode("append").parquet(f"{root}/src")
    run(f"{root}/src", root)
    for c in chunks[2:]:
        c.coalesce(1).write.mode("append").parquet(f"{root}/src")
    out = run(f"{root}/src", root)
    # Running again with nothing new changes nothing.
    return out, run(f"{root}/src", root)


def test_stream_dedupe_delivers_each_payment_once(spark, sf_small):
    out, again = _stream_twice(spark, sf_small, "payment", lambda s, r: jobs.stream_dedupe_payments(
        spark, s, f"{r}/ckpt", f"{r}/out", files_per_trigger=1))
    expected = Tables(spark, sf_small)["payment"].distinct()
    assert out.count() == expected.count() == again.count()
    assert out.exceptAll(expected).count() == 0


def test_stream_revenue_equals_the_batch_result(spark, sf_small):
    out, again = _stream_twice(spark, sf_small, "payment", lambda s, r: jobs.stream_revenue_by_store(
        spark, s, sf_small, f"{r}/ckpt", f"{r}/out", files_per_trigger=1))
    expected = duck_for(sf_small).execute(revenue.STORE_REVENUE_SQL).fetchall()
    assert rows_match(out.collect(), expected) and rows_match(again.collect(), expected)


def test_stream_upsert_keeps_latest_versions(spark, sf_small):
    out, _ = _stream_twice(spark, sf_small, "rental", lambda s, r: jobs.stream_rental_upsert(
        spark, s, f"{r}/ckpt", f"{r}/out", files_per_trigger=1))
    expected = Tables(spark, sf_small)["rental"].distinct()
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_stream_hourly_counts_with_late_rows_merged(spark, sf_small):
    out, _ = _stream_twice(spark, sf_small, "rental", lambda s, r: jobs.stream_hourly_rentals(
        spark, s, f"{r}/ckpt", f"{r}/out", files_per_trigger=1))
    t = LoadedTables(spark, sf_small)
    expected = t["rental"].groupBy(F.date_trunc("hour", "rental_date").cast("timestamp_ntz").alias("w")).count()
    assert rows_match(out.collect(), expected.collect())


def test_a_new_checkpoint_on_an_old_target_skips_nothing(spark):
    root = work_dir(spark, "test-restart")
    t0 = dt.datetime(2024, 3, 1, 10)

    def arrive(folder: str, ids: range, start: dt.datetime) -> None:
        rows = [(i, start, 1, 1, None, 1, start) for i in ids]
        spark.createDataFrame(rows, TABLES["rental"].raw_schema).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")

    def hours(folder: str, checkpoint: str) -> dict:
        out = jobs.stream_hourly_rentals(spark, f"{root}/{folder}", f"{root}/{checkpoint}-h", f"{root}/hours")
        return {r["window_start"]: r["rentals"] for r in out.collect()}

    def ids(folder: str, checkpoint: str) -> int:
        return jobs.stream_rental_upsert(spark, f"{root}/{folder}", f"{root}/{checkpoint}-u", f"{root}/rental").count()

    arrive("a", range(10), t0)
    assert ids("a", "first") == 10 and hours("a", "first") == {t0: 10}
    # 30 days on, the first hour is closed; more of its rows come late, by another stream.
    later = t0 + dt.timedelta(days=30)
    arrive("a", range(10, 13), later)
    assert ids("a", "first") == 13 and hours("a", "first") == {t0: 10, later: 3}
    arrive("b", range(8, 20), t0)
    assert ids("b", "second") == 20 and hours("b", "second") == {t0: 20, later: 3}
    late = spark.read.parquet(f"{root}/hours/arrived/late=true")
    assert late.count() == 12
    assert hours("b", "second") == {t0: 20, later: 3}
