"""Every version of a film's price and loan terms with the time it held, and rentals charged by it.

The history grows by one export of the film table at a time: versions that an export
confirms stay open, changed and absent ones end with it, and new ones begin. Adding an
export again confirms what it began, so nothing changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import ntz_literal
from reelhouse.sources.tables import Tables

TERMS = ("rental_rate", "rental_duration")
HISTORY = "film_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, rental_rate decimal(4,2), rental_duration smallint"


def next_history(history: DataFrame, films: DataFrame, at: dt.datetime) -> DataFrame:
    """The history after an export of the films taken ``at`` a time later than all before it."""
    names = history.columns
    open_ = history.filter("valid_to IS NULL").withColumn("known", F.lit(True))
    now = films.select("film_id", *[F.col(c).alias(f"new_{c}") for c in TERMS], F.lit(True).alias("present"))
    both = open_.join(now, "film_id", "full")
    same = F.col("present") & F.col("known")
    for c in TERMS:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    same = F.coalesce(same, F.lit(False))
    old = F.struct("film_id", "valid_from", F.when(~same, ntz_literal(at)).alias("valid_to"), *TERMS)
    new = F.struct("film_id", ntz_literal(at).alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), *[F.col(f"new_{c}").alias(c) for c in TERMS])
    versions = F.array_compact(F.array(F.when(F.col("known"), old), F.when(F.col("present") & ~same, new)))
    return history.filter("valid_to IS NOT NULL").unionByName(both.select(F.explode(versions).alias("v")).select("v.*").select(*names))


def add_export(history: DataFrame | None, films: DataFrame, at: dt.datetime, out: str) -> DataFrame:
    """Write the history with one more export to the new folder ``out`` and read it back. Without ``history``, this is the first."""
    spark = films.sparkSession
    next_history(history or spark.createDataFrame([], HISTORY), films, at).write.parquet(out)
    return spark.read.schema(HISTORY).parquet(out)


def charge_by_version(history: DataFrame, t: Tables) -> DataFrame:
    """Each version with the rentals made while it held and what they cost at its rate."""
    rented = t["rental"].select("inventory_id", "rental_date").join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
    # rentals of one film and second are counted first; then each meets the few versions of its film
    rented = rented.groupBy("film_id", "rental_date").agg(F.count(F.lit(1)).alias("n"))
    held = (F.col("rental_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("rental_date") < F.col("valid_to")))
    counted = history.join(rented, "film_id").filter(held).groupBy("film_id", "valid_from").agg(F.sum("n").alias("rentals"))
    rentals = F.coalesce("rentals", F.lit(0)).cast("bigint")
    charged = (F.col("rental_rate") * rentals.cast("decimal(12,0)")).cast("decimal(15,2)")
    return history.join(counted, ["film_id", "valid_from"], "left").select("film_id", "valid_from", "valid_to", *TERMS, rentals.alias("rentals"), charged.alias("charged"))
