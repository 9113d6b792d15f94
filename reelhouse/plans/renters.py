"""Renter reports: lifetime value, activity, lapses, cohorts, gaps, duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import normalize_name
from reelhouse.functions.time import month_start, ntz_literal, seconds_between
from reelhouse.operators.attribution import film_category_names, rented_copies
from reelhouse.sources.warehouse import LoadedTables

DAY_SECONDS = 86400


def renter_lifetime_value(t: LoadedTables) -> DataFrame:
    """Per renter row: rentals, total paid (fees included), first and last rental.

    Rentals and payments are reduced to one row per renter before the join,
    so the walk-in account's many rows never meet in one join partition.
    """
    rentals = t["rental"].groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = t["payment"].groupBy("renter_id").agg(F.sum("amount").alias("paid"))
    return (
        t["renter"].select("renter_id")
        .join(rentals, "renter_id", "left")
        .join(paid, "renter_id", "left")
        .select(
            "renter_id",
            F.coalesce("rentals", F.lit(0)).alias("rentals"),
            F.coalesce("paid", F.lit(0)).cast("decimal(15,2)").alias("total_paid"),
            "first_rental",
            "last_rental",
        )
    )


RENTER_LIFETIME_VALUE_SQL = """
WITH r AS (SELECT renter_id, count(DISTINCT rental_id) AS rentals, min(rental_date) AS f,
                  max(rental_date) AS l FROM rental GROUP BY 1),
     p AS (SELECT renter_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT x.renter_id, COALESCE(r.rentals, 0) AS rentals, COALESCE(p.paid, 0)::DECIMAL(15,2) AS total_paid,
       r.f AS first_rental, r.l AS last_rental
FROM renter x LEFT JOIN r ON r.renter_id = x.renter_id LEFT JOIN p ON p.renter_id = x.renter_id
"""


def monthly_active_renters(t: LoadedTables) -> DataFrame:
    """Distinct renters per store of the rented copy and month."""
    return (
        rented_copies(t, ("renter_id", "rental_date"))
        .groupBy("store_id", month_start("rental_date").alias("month"))
        .agg(F.countDistinct("renter_id").alias("active_renters"))
    )


MONTHLY_ACTIVE_RENTERS_SQL = """
SELECT i.store_id, date_trunc('month', r.rental_date)::DATE AS month,
       count(DISTINCT r.renter_id) AS active_renters
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2
"""


def lapsed_renters(t: LoadedTables, as_of: str | dt.datetime = "2026-01-01 00:00:00",
                   days: int = 180) -> DataFrame:
    """Active renters with no rental in the ``days`` before ``as_of`` (or none at all)."""
    last = t.raw["rental"].groupBy("renter_id").agg(F.max("rental_date").alias("last_rental"))
    cutoff = ntz_literal(as_of) - F.make_dt_interval(F.lit(days))
    return (
        t["renter"].filter(F.col("active") != 0).select("renter_id")
        .join(last, "renter_id", "left")
        .filter(F.col("last_rental").isNull() | (F.col("last_rental") < cutoff))
    )


LAPSED_RENTERS_SQL = """
SELECT x.renter_id, max(r.rental_date) AS last_rental
FROM renter x LEFT JOIN rental r ON r.renter_id = x.renter_id
WHERE x.active <> 0 GROUP BY x.renter_id
HAVING max(r.rental_date) IS NULL
    OR max(r.rental_date) < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY
"""


def rentals_by_weekday_hour(t: LoadedTables) -> DataFrame:
    """Rentals by ISO weekday (1 = Monday) and hour of the stored time."""
    return (
        t["rental"]
        .groupBy(
            (F.weekday("rental_date") + 1).alias("weekday"),
            F.hour("rental_date").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


RENTALS_BY_WEEKDAY_HOUR_SQL = """
SELECT isodow(rental_date)::INT AS weekday, hour(rental_date)::INT AS hour,
       count(DISTINCT rental_id) AS rentals FROM rental GROUP BY 1, 2
"""


def renter_cohort_retention(t: LoadedTables) -> DataFrame:
    """Share of each first-rental-month cohort renting again N months later.

    Rentals are first reduced to distinct (renter, month) pairs, so a renter
    with many rentals contributes at most one row per month downstream.
    """
    active = t.raw["rental"].select(
        "renter_id", month_start("rental_date").alias("month")
    ).distinct()
    cohort = active.groupBy("renter_id").agg(F.min("month").alias("cohort_month"))
    rows = active.join(cohort, "renter_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    per_cell = rows.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("renters")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_cell.join(sizes, "cohort_month").withColumn(
        "retention", F.col("renters").cast("double") / F.col("cohort_size").cast("double")
    ).select("cohort_month", "months_since", "renters", "cohort_size", "retention")


RENTER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT renter_id, date_trunc('month', rental_date)::DATE AS month FROM rental),
     c AS (SELECT renter_id, min(month) AS cohort_month FROM a GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INT AS months_since,
       count(*) AS renters, s.cohort_size, count(*)::DOUBLE / s.cohort_size AS retention
FROM a JOIN c ON a.renter_id = c.renter_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 4
"""


def renter_rental_gaps(t: LoadedTables) -> DataFrame:
    """Rentals per renter and the mean and longest gap in days between consecutive rentals.

    A renter's rentals are never sorted as one group. Gaps inside one
    calendar day are found with a window over (renter, day); gaps across days
    come from a window over the per-(renter, day) minima and maxima, one row
    per day. The mean gap telescopes to (last - first) / (n - 1).
    """
    r = t["rental"].select("renter_id", "rental_date", F.to_date("rental_date").alias("day"))
    in_day = Window.partitionBy("renter_id", "day").orderBy("rental_date")
    gaps = r.withColumn(
        "_gap", seconds_between(F.lag("rental_date").over(in_day), F.col("rental_date"))
    )
    per_day = gaps.groupBy("renter_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rental_date").alias("lo"),
        F.max("rental_date").alias("hi"),
        F.max("_gap").alias("inner_gap"),
    )
    across = Window.partitionBy("renter_id").orderBy("day")
    per_day = per_day.withColumn(
        "_cross", seconds_between(F.lag("hi").over(across), F.col("lo"))
    )
    agg = per_day.groupBy("renter_id").agg(
        F.sum("n").alias("rentals"),
        F.min("lo").alias("first"),
        F.max("hi").alias("last"),
        F.greatest(F.max("inner_gap"), F.max("_cross")).alias("max_gap"),
    )
    span = seconds_between("first", "last").cast("double") / DAY_SECONDS
    return agg.select(
        "renter_id",
        F.col("rentals").cast("bigint").alias("rentals"),
        F.when(F.col("rentals") > 1, span / (F.col("rentals") - 1)).alias("avg_gap_days"),
        (F.col("max_gap").cast("double") / DAY_SECONDS).alias("max_gap_days"),
    )


RENTER_RENTAL_GAPS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, renter_id, rental_date FROM rental),
     g AS (SELECT renter_id, date_diff('second', lag(rental_date) OVER
                  (PARTITION BY renter_id ORDER BY rental_date), rental_date) / 86400 AS gap FROM r)
SELECT renter_id, count(*) AS rentals, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY 1
"""


def duplicate_renters(t: LoadedTables) -> DataFrame:
    """Renter accounts of one person: same address and same normalised names.

    Matching is an equivalence (equal normalised key), so the groups are the
    key's groups; each member is labelled with the smallest renter_id.
    """
    keyed = t["renter"].select(
        "renter_id",
        "address_id",
        normalize_name("first_name").alias("_f"),
        normalize_name("last_name").alias("_l"),
    )
    groups = keyed.groupBy("_f", "_l", "address_id").agg(
        F.min("renter_id").alias("group_id"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1)
    return keyed.join(groups, ["_f", "_l", "address_id"]).select("renter_id", "group_id")


def co_rented_categories(t: LoadedTables) -> DataFrame:
    """Renters having rented films of both of two category names, per pair of names.

    Each renter is first reduced to their distinct category names; pairs are
    formed per renter from that set, whose size is bounded by the number of
    category names, not by the renter's rentals.
    """
    names = film_category_names(t)
    per_renter = (
        rented_copies(t, ("renter_id",))
        .select("renter_id", "film_id").distinct()
        .join(t["film"].select("film_id"), "film_id")
        .join(names, "film_id")
        .select("renter_id", "name").distinct()
    )
    a = per_renter.select("renter_id", F.col("name").alias("category_a"))
    b = per_renter.select("renter_id", F.col("name").alias("category_b"))
    return (
        a.join(b, "renter_id")
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("renters"))
    )


CO_RENTED_CATEGORIES_SQL = """
WITH n AS (SELECT DISTINCT r.renter_id, c.name FROM rental r
           JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
           JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id)
SELECT a.name AS category_a, b.name AS category_b, count(*) AS renters
FROM n a JOIN n b ON a.renter_id = b.renter_id AND a.name < b.name GROUP BY 1, 2
"""
