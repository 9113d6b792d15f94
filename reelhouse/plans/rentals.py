"""Rental and stock reports: overdue loans, unpaid returns, holds, shelf state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import ntz_literal, plus_days, seconds_between
from reelhouse.operators.attribution import film_category_names, rented_copies
from reelhouse.operators.dedupe import drop_copies
from reelhouse.operators.relational import left_join
from reelhouse.session import checkpoint_root
from reelhouse.sources.warehouse import LoadedTables

DAY_SECONDS = 86400


def overdue_rentals(t: LoadedTables, as_of: str | dt.datetime = "2026-01-01 00:00:00") -> DataFrame:
    """Rentals returned after, or still out past, their due date as of ``as_of``."""
    film = t.raw["film"].select(
        "film_id", F.coalesce("rental_duration", F.lit(3)).cast("int").alias("loan_days")
    )
    r = rented_copies(t, ("renter_id", "rental_date", "return_date")).join(film, "film_id")
    due = plus_days("rental_date", F.col("loan_days"))
    end = F.coalesce(F.col("return_date"), ntz_literal(as_of))
    late = r.select(
        "rental_id",
        "renter_id",
        due.alias("due_date"),
        end.alias("_end"),
        F.col("return_date").isNotNull().alias("returned"),
    ).filter(F.col("_end") > F.col("due_date"))
    days = F.floor(seconds_between("due_date", "_end") / DAY_SECONDS).cast("int")
    return late.select("rental_id", "renter_id", "due_date", days.alias("days_late"), "returned")


OVERDUE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental),
     x AS (SELECT r.rental_id, r.renter_id, r.return_date,
                  r.rental_date + to_days(COALESCE(f.rental_duration, 3)::INT) AS due_date,
                  COALESCE(r.return_date, TIMESTAMP '2026-01-01 00:00:00') AS e
           FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, renter_id, due_date,
       floor(date_diff('second', due_date, e) / 86400)::INT AS days_late,
       return_date IS NOT NULL AS returned
FROM x WHERE e > due_date
"""


def unpaid_rentals(t: LoadedTables) -> DataFrame:
    """Returned rentals that no payment row refers to.

    Repeated deliveries are dropped last, from the few rows left.
    """
    paid = t.raw["payment"].select("rental_id").filter("rental_id IS NOT NULL")
    unpaid = (
        t.raw["rental"].filter("return_date IS NOT NULL")
        .select("rental_id", "renter_id", "rental_date", "return_date")
        .join(paid, "rental_id", "left_anti")
    )
    return drop_copies(unpaid, ["rental_id"])


UNPAID_RENTALS_SQL = """
SELECT DISTINCT rental_id, renter_id, rental_date, return_date FROM rental r
WHERE return_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def payments_without_rental(t: LoadedTables) -> DataFrame:
    """Payments with no rental link ('no_rental') or a link to no rental ('unknown_rental').

    Repeated deliveries are dropped last, from the few rows left.
    """
    p = t.raw["payment"].select("payment_id", "renter_id", "amount", "payment_date", "rental_id")
    fees = p.filter("rental_id IS NULL").withColumn("reason", F.lit("no_rental"))
    unknown = (
        p.filter("rental_id IS NOT NULL")
        .join(t.raw["rental"].select("rental_id"), "rental_id", "left_anti")
        .withColumn("reason", F.lit("unknown_rental"))
    )
    cols = ["payment_id", "renter_id", "amount", "payment_date", "reason"]
    return drop_copies(fees.select(*cols).unionByName(unknown.select(*cols)), ["payment_id"])


PAYMENTS_WITHOUT_RENTAL_SQL = """
SELECT DISTINCT payment_id, renter_id, amount, payment_date,
       CASE WHEN rental_id IS NULL THEN 'no_rental' ELSE 'unknown_rental' END AS reason
FROM payment p
WHERE rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""


def rental_hold_by_category(t: LoadedTables) -> DataFrame:
    """Mean loan length in days per category name, over returned rentals."""
    hold = seconds_between("rental_date", "return_date") / DAY_SECONDS
    returned = t.raw["rental"].select("rental_id", "inventory_id", "rental_date", "return_date").filter(
        "return_date IS NOT NULL AND return_date >= rental_date"
    )
    r = (
        drop_copies(returned, ["rental_id"])
        .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(t["film"].select("film_id"), "film_id")
        .select("rental_id", "film_id", hold.alias("hold"))
    )
    names = film_category_names(t).distinct()
    return r.join(names, "film_id").groupBy(F.col("name").alias("category")).agg(
        F.count(F.lit(1)).alias("rentals"), F.avg("hold").alias("avg_days")
    )


RENTAL_HOLD_BY_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental),
     n AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc
           JOIN category c ON c.category_id = fc.category_id)
SELECT n.name AS category, count(*) AS rentals,
       avg(date_diff('second', r.rental_date, r.return_date) / 86400) AS avg_days
FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN n ON n.film_id = f.film_id
WHERE r.return_date IS NOT NULL AND r.return_date >= r.rental_date GROUP BY 1
"""


def inventory_utilisation(t: LoadedTables) -> DataFrame:
    """Copies, rentals and rentals per copy for every store row."""
    copies = t["inventory"].groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    rentals = rented_copies(t).groupBy("store_id").agg(F.count(F.lit(1)).alias("rentals"))
    out = left_join(t["store"].select("store_id"), copies, "store_id", fill_defaults=True)
    out = left_join(out, rentals, "store_id", fill_defaults=True)
    per_copy = F.when(F.col("copies") == 0, F.lit(None)).otherwise(
        F.col("rentals").cast("double") / F.col("copies").cast("double")
    )
    return out.withColumn("rentals_per_copy", per_copy)


INVENTORY_UTILISATION_SQL = """
WITH c AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY 1),
     r AS (SELECT i.store_id, count(DISTINCT r.rental_id) AS rentals FROM rental r
           JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1)
SELECT s.store_id, COALESCE(c.copies, 0) AS copies, COALESCE(r.rentals, 0) AS rentals,
       CASE WHEN COALESCE(c.copies, 0) = 0 THEN NULL ELSE COALESCE(r.rentals, 0)::DOUBLE / c.copies END
         AS rentals_per_copy
FROM store s LEFT JOIN c ON c.store_id = s.store_id LEFT JOIN r ON r.store_id = s.store_id
"""


def idle_copies(t: LoadedTables) -> DataFrame:
    """Copies that no rental row refers to."""
    return (
        t["inventory"].select("inventory_id", "film_id", "store_id")
        .join(t.raw["rental"].select("inventory_id"), "inventory_id", "left_anti")
    )


IDLE_COPIES_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
"""


def copies_in_stock(t: LoadedTables, as_of: str | dt.datetime = "2025-06-30 12:00:00") -> DataFrame:
    """Copies on the shelf and out on loan per film and store at ``as_of``."""
    at = ntz_literal(as_of)
    out_ids = (
        t.raw["rental"].select("inventory_id", "rental_date", "return_date")
        .filter((F.col("rental_date") <= at) & (F.col("return_date").isNull() | (F.col("return_date") > at)))
        .select("inventory_id").distinct().withColumn("_out", F.lit(1))
    )
    return (
        t["inventory"].select("inventory_id", "film_id", "store_id")
        .join(out_ids, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("_out").alias("out"))
        .withColumn("in_stock", F.col("copies") - F.col("out"))
    )


COPIES_IN_STOCK_SQL = """
WITH o AS (SELECT DISTINCT inventory_id FROM rental
           WHERE rental_date <= TIMESTAMP '2025-06-30 12:00:00'
             AND (return_date IS NULL OR return_date > TIMESTAMP '2025-06-30 12:00:00'))
SELECT i.film_id, i.store_id, count(*) AS copies, count(o.inventory_id) AS out,
       count(*) - count(o.inventory_id) AS in_stock
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id GROUP BY 1, 2
"""


def daily_copies_out(t: LoadedTables) -> DataFrame:
    """Copies out on loan at the end of each day, per store of the copy.

    A loan covers the days from its rental date to the day before its return
    date (the last day it is out at midnight). Overlapping loans of one copy
    are merged first, so counting +1/-1 events per day and taking a running
    sum per store gives distinct copies. No loan is expanded day by day; the
    only per-day rows are one per store and calendar day.
    """
    checkpoint_root(t.spark)
    r = rented_copies(t, ("rental_date", "return_date")).select(
        "store_id",
        "inventory_id",
        F.to_date("rental_date").alias("s"),
        F.date_sub(F.to_date("return_date"), 1).alias("e"),
    ).checkpoint()  # used for the date range, the stores and the loans
    bounds = r.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return t.spark.createDataFrame([], "store_id bigint, day date, copies_out bigint")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    loans = r.select("store_id", "inventory_id", "s", F.coalesce("e", hi).alias("e")).filter(
        F.col("e") >= F.col("s")
    )
    # Merge overlapping loans of one copy: a new run starts when a loan begins
    # after every earlier loan of that copy has ended.
    w = Window.partitionBy("inventory_id", "store_id").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        loans.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
        .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("store_id", "inventory_id", "_run")
        .agg(F.min("s").alias("s"), F.least(F.max("e"), hi).alias("e"))
    )
    # Each run yields its +1 and -1 event from the same row, so the runs are
    # computed once rather than once per event side.
    events = runs.select(
        "store_id",
        F.inline(
            F.array(
                F.struct(F.col("s").alias("day"), F.lit(1).alias("d")),
                F.struct(F.date_add("e", 1).alias("day"), F.lit(-1).alias("d")),
            )
        ),
    )
    delta = events.groupBy("store_id", "day").agg(F.sum("d").alias("d"))
    days = (
        r.select("store_id").distinct()
        .select("store_id", F.explode(F.sequence(lo, hi)).alias("day"))
    )
    running = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(delta, ["store_id", "day"], "left")
        .select(
            "store_id",
            "day",
            F.sum(F.coalesce("d", F.lit(0))).over(running).cast("bigint").alias("copies_out"),
        )
    )


DAILY_COPIES_OUT_SQL = """
WITH r AS (SELECT DISTINCT x.rental_id, x.inventory_id, x.rental_date, x.return_date, i.store_id
           FROM rental x JOIN inventory i ON x.inventory_id = i.inventory_id),
     b AS (SELECT min(rental_date::DATE) AS lo, max(rental_date::DATE) AS hi FROM r),
     d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
     s AS (SELECT DISTINCT store_id FROM r)
SELECT s.store_id, d.day,
       (SELECT count(DISTINCT r.inventory_id) FROM r WHERE r.store_id = s.store_id
          AND r.rental_date < d.day + INTERVAL 1 DAY
          AND (r.return_date IS NULL OR r.return_date >= d.day + INTERVAL 1 DAY)) AS copies_out
FROM s, d
"""


HOURLY_RENTALS_SQL = """
SELECT date_trunc('hour', rental_date) AS window_start, count(DISTINCT rental_id) AS rentals
FROM rental GROUP BY 1
"""


def sold_out_time(t: LoadedTables, start: str | dt.datetime = "2025-01-01 00:00:00", end: str | dt.datetime = "2026-01-01 00:00:00") -> DataFrame:
    """How often, and for how many seconds of a period, all copies that a store holds of a film were out.

    Overlapping loans of a copy count once, films never sold out stay with zeros, and times
    that touch are one. Loans without a return last to the end of the period.
    """
    first, last = ntz_literal(start), ntz_literal(end)
    held = t["inventory"].groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    loans = t["rental"].filter((F.col("rental_date") < last) & (F.col("return_date").isNull() | (F.col("return_date") > F.greatest("rental_date", first))))
    loans = loans.select("inventory_id", F.greatest("rental_date", first).alias("s"), F.least(F.coalesce("return_date", last), last).alias("e"))
    # a copy's loans that overlap or touch are one run: it ends where no earlier loan reaches the next start
    of_copy = Window.partitionBy("inventory_id").orderBy("s", "e")
    reached = F.max("e").over(of_copy.rowsBetween(Window.unboundedPreceding, -1))
    runs = loans.withColumn("new", F.coalesce((F.col("s") > reached).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("new").over(of_copy.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("inventory_id", "run").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    runs = runs.join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id")
    moves = runs.select("film_id", "store_id", F.inline(F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("d")), F.struct(F.col("e").alias("at"), F.lit(-1).alias("d")))))
    moves = moves.groupBy("film_id", "store_id", "at").agg(F.sum("d").alias("d")).filter("d != 0")
    of_film = Window.partitionBy("film_id", "store_id").orderBy("at")
    out = moves.select("film_id", "store_id", F.sum("d").over(of_film).alias("out"), seconds_between("at", F.lead("at").over(of_film)).alias("seconds"))
    gone = out.join(held, ["film_id", "store_id"]).filter("out = copies").groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"))
    return held.join(gone, ["film_id", "store_id"], "left").select(
        "film_id", "store_id", "copies", F.coalesce("n", F.lit(0)).alias("times_sold_out"), F.coalesce("seconds", F.lit(0)).cast("bigint").alias("seconds_sold_out")
    )


SOLD_OUT_TIME_SQL = """
WITH c AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
     l AS (SELECT DISTINCT inventory_id, film_id, store_id, greatest(rental_date, TIMESTAMP '2025-01-01') AS s,
                  least(coalesce(return_date, TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS e
           FROM rental JOIN inventory USING (inventory_id) WHERE return_date IS NULL OR return_date > rental_date),
     b AS (SELECT film_id, store_id, s AS tick FROM l WHERE s < e UNION SELECT film_id, store_id, e FROM l WHERE s < e),
     p AS (SELECT film_id, store_id, tick, lead(tick) OVER (PARTITION BY film_id, store_id ORDER BY tick) AS later FROM b),
     o AS (SELECT p.*, count(DISTINCT inventory_id) AS n FROM p JOIN l USING (film_id, store_id) WHERE s <= tick AND e > tick GROUP BY ALL),
     g AS (SELECT o.*, lag(later) OVER (PARTITION BY film_id, store_id ORDER BY tick) AS earlier FROM o JOIN c USING (film_id, store_id) WHERE n = copies)
SELECT film_id, store_id, copies, count(tick) FILTER (earlier IS NULL OR earlier < tick) AS times_sold_out,
       coalesce(sum(date_diff('second', tick, later)), 0)::BIGINT AS seconds_sold_out
FROM c LEFT JOIN g USING (film_id, store_id) GROUP BY ALL
"""
