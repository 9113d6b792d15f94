"""Streaming jobs over payment and rental files arriving in a folder.

All jobs read with the table's declared schema, keep progress and state in
a checkpoint folder and stop when the files present are processed
(``availableNow``), so they can run on a schedule and resume where they
left off. Every row counts once: by the file sink's own commit log, or by
``foreachBatch`` writes that give the same result when a batch is replayed. A new
checkpoint is a new stream: its batches are numbered from 0 again.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.time import month_start, plus_days
from reelhouse.operators.dedupe import drop_copies, latest_per_key
from reelhouse.operators.merge import merge_latest
from reelhouse.session import work_dir
from reelhouse.sources import store
from reelhouse.sources.tables import TABLES, table_path


def stream_source(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table's files, with its declared schema."""
    reader = spark.readStream.schema(TABLES[table].raw_schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint for as long as that exists."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


# ---------------------------------------------------------------------------


def stream_dedupe_payments(spark: SparkSession, source: str, checkpoint: str, out: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Append the first arrival of each payment_id to ``out``; later arrivals are dropped.

    The seen ids live in the streaming state store (partitioned by
    payment_id, RocksDB-backed) and survive restarts via the checkpoint.
    """
    s = stream_source(spark, source, "payment", files_per_trigger).dropDuplicates(["payment_id"])
    _run(s.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(TABLES["payment"].raw_schema).parquet(out)


def stream_revenue_by_store(spark: SparkSession, source: str, root: str, checkpoint: str, out: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-store revenue current from a payment stream; rental and inventory are static.

    Payments are de-duplicated in state, joined to the store of each rental,
    and summed per store; that lookup is written once per run, not worked out
    again for every micro-batch. Each micro-batch publishes the complete totals
    as the new content of ``out``.
    """
    rental = drop_copies(
        spark.read.schema(TABLES["rental"].raw_schema).parquet(table_path(root, "rental")), ["rental_id"]
    ).select("rental_id", "inventory_id")
    inv = spark.read.schema(TABLES["inventory"].raw_schema).parquet(table_path(root, "inventory"))
    copies = rental.join(inv.select("inventory_id", "store_id"), "inventory_id").select("rental_id", "store_id")
    lookup = work_dir(spark, "rental-stores")
    copies.write.parquet(lookup)
    copies = spark.read.schema(copies.schema).parquet(lookup)
    pay = (
        stream_source(spark, source, "payment", files_per_trigger)
        .dropDuplicates(["payment_id"])
        .filter("rental_id IS NOT NULL")
        .select("payment_id", "rental_id", "amount")
    )
    totals = pay.join(copies, "rental_id").groupBy("store_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")
    )

    _run(totals.writeStream.outputMode("complete").foreachBatch(lambda batch, _: store.write_table(batch, out) and None).option("checkpointLocation", checkpoint))
    result = store.read_table(spark, out)
    return result.select("store_id", F.col("revenue").cast("decimal(15,2)"), F.col("payments").cast("bigint"))


def stream_rental_upsert(spark: SparkSession, source: str, checkpoint: str, target: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Maintain a current rental table: per rental_id, the version with the latest last_update.

    Each micro-batch is merged into the table (newest wins), so a replayed batch changes nothing.
    """
    cols = [c for c, _ in TABLES["rental"].columns]

    def merge(batch: DataFrame, _: int) -> None:
        merge_latest(batch.select(*cols), target, "rental_id", "last_update")

    _run(
        stream_source(spark, source, "rental", files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return store.read_table(spark, target)


# ---------------------------------------------------------------------------
# Hourly rentals with a lateness allowance

ARRIVED = "rental_id bigint, window_start timestamp_ntz, late string, month date, stream string, batch bigint"
# How far the stream has come: its last batch, the latest rental_date seen, and the batch up to which late rows are merged.
PROGRESS = "stream string, batch bigint, latest string, merged_stream string, merged_batch bigint"
COUNTS = "window_start timestamp_ntz, rentals bigint, revision bigint"


def stream_hourly_rentals(spark: SparkSession, source: str, checkpoint: str, out: str,
                          lateness_days: int = 7, files_per_trigger: int | None = None) -> DataFrame:
    """Rentals per hour of rental time, with rows later than the allowance set aside and merged.

    The watermark of a micro-batch is the latest rental_date seen in earlier
    batches minus ``lateness_days``. Arrived rows are kept by month below
    ``out``/arrived, those behind the watermark apart in its ``late=true``
    folder. Hours that end at or before the advanced watermark are closed and
    their counts published. When the stream is drained, the hours that late
    rows belong to are counted again, and so are those still open; all others
    stay as published. Each rental_id counts once per hour.
    """
    base = out.rstrip("/")
    progress, arrived = f"{base}/progress", f"{base}/arrived"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        last = _progress(s, progress)
        stream = _stream_id(s, checkpoint)
        if last["stream"] == stream and last["batch"] >= batch_id:
            return  # replayed
        before = last["latest"]
        late = F.lit(False) if before is None else F.col("rental_date") < _watermark(before, lateness_days)
        rows = batch.select("rental_id", "rental_date").filter("rental_date IS NOT NULL").dropDuplicates(["rental_id"])
        seen = Observation(f"latest-{stream}-{batch_id}")
        (
            rows.observe(seen, F.max("rental_date").cast("string").alias("latest"))
            .select(
                "rental_id",
                F.date_trunc("hour", "rental_date").cast("timestamp_ntz").alias("window_start"),
                F.coalesce(late, F.lit(False)).cast("string").alias("late"),
                month_start("rental_date").alias("month"),
                F.lit(stream).alias("stream"),
                F.lit(batch_id).cast("bigint").alias("batch"),
            )
            .write.mode("append")  # a batch that runs again repeats its rows, and each rental_id counts once
            .partitionBy("late", "month", "stream", "batch").parquet(arrived)
        )
        latest = max(filter(None, [before, seen.get["latest"]]), default=None)
        if latest is not None and latest != before:
            end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
            closed = end <= _watermark(latest, lateness_days)
            if before is not None:
                closed = closed & (end > _watermark(before, lateness_days)) & (
                    F.col("month") >= month_start(_watermark(before, lateness_days) - F.expr("INTERVAL 1 HOUR"))
                )
            _publish(s.read.schema(ARRIVED).parquet(arrived).filter(closed), base)
        _save_progress(s, progress, last | {"stream": stream, "batch": batch_id, "latest": latest})

    _run(
        stream_source(spark, source, "rental", files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return merge_late_rows(spark, out, lateness_days)


def _progress(spark: SparkSession, path: str) -> dict:
    if store.current(spark, path) is None:
        return dict.fromkeys(("stream", "batch", "latest", "merged_stream", "merged_batch"))
    return store.read_table(spark, path).first().asDict()


def _save_progress(spark: SparkSession, path: str, progress: dict) -> None:
    store.write_table(spark.createDataFrame([progress], PROGRESS), path)


def _watermark(latest: str, lateness_days: int) -> Column:
    return plus_days(F.lit(latest).cast("timestamp_ntz"), -lateness_days)


def _publish(rows: DataFrame, base: str) -> None:
    """Append the counts of the hours in ``rows``; of an hour's counts, the latest revision is valid."""
    counts = rows.groupBy("window_start").agg(F.countDistinct("rental_id").alias("rentals"))
    counts.withColumn("revision", F.lit(time.time_ns())).write.mode("append").parquet(f"{base}/published")


def merge_late_rows(spark: SparkSession, out: str, lateness_days: int = 7) -> DataFrame:
    """Correct the published hours that late rows belong to, add those still open, and return the published table."""
    base = out.rstrip("/")
    last = _progress(spark, f"{base}/progress")
    if last["latest"] is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, rentals bigint")
    if (last["merged_stream"], last["merged_batch"]) != (last["stream"], last["batch"]):
        rows = spark.read.schema(ARRIVED).parquet(f"{base}/arrived")
        new = F.lit(True)
        if last["merged_stream"]:
            new = (F.col("stream") != last["merged_stream"]) | (F.col("batch") > last["merged_batch"])
        mark = _watermark(last["latest"], lateness_days)
        still_open = (F.col("month") >= month_start(mark - F.expr("INTERVAL 1 HOUR"))) & (
            F.col("window_start") + F.expr("INTERVAL 1 HOUR") > mark
        )
        late = rows.filter((F.col("late") == "true") & new)
        hours = late.unionByName(rows.filter(still_open)).select("month", "window_start").distinct()
        _publish(rows.join(hours, ["month", "window_start"], "left_semi"), base)
        _save_progress(spark, f"{base}/progress", last | {"merged_stream": last["stream"], "merged_batch": last["batch"]})
    published = spark.read.schema(COUNTS).parquet(f"{base}/published")
    return latest_per_key(published, ["window_start"], "revision").select("window_start", "rentals")
