"""Film popularity: per-store and per-category rankings, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import seconds_between
from reelhouse.operators.attribution import film_category_names, rented_copies
from reelhouse.operators.dedupe import drop_copies
from reelhouse.operators.topk import top_k, top_k_per_group
from reelhouse.sources.warehouse import LoadedTables


def top_films_per_store(t: LoadedTables, n: int = 3) -> DataFrame:
    """Per store, the ``n`` films rented most from its copies (ties by film_id)."""
    counts = rented_copies(t).groupBy("store_id", "film_id").agg(
        F.count(F.lit(1)).alias("rentals")
    )
    ranked = top_k_per_group(
        counts, ["store_id"], [F.desc("rentals"), F.asc("film_id")], n, split_col="film_id"
    )
    return ranked.select("store_id", "rank", "film_id", "rentals")


TOP_FILMS_PER_STORE_SQL = """
WITH c AS (SELECT i.store_id, i.film_id, count(*) AS rentals
           FROM (SELECT DISTINCT rental_id, inventory_id FROM rental) r
           JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2),
     k AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS rank FROM c)
SELECT store_id, rank, film_id, rentals FROM k WHERE rank <= 3
"""


def top_films_per_category(t: LoadedTables, n: int = 5) -> DataFrame:
    """Per category name, the ``n`` most rented films (ties by film_id)."""
    per_film = rented_copies(t).groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))
    rows = (
        per_film.join(t["film"].select("film_id", "title"), "film_id")
        .join(film_category_names(t).distinct(), "film_id")
        .withColumnRenamed("name", "category")
    )
    ranked = top_k_per_group(
        rows, ["category"], [F.desc("rentals"), F.asc("film_id")], n, split_col="film_id"
    )
    return ranked.select("category", "rank", "film_id", "title", "rentals")


TOP_FILMS_PER_CATEGORY_SQL = """
WITH c AS (SELECT i.film_id, count(*) AS rentals
           FROM (SELECT DISTINCT rental_id, inventory_id FROM rental) r
           JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
     n AS (SELECT DISTINCT fc.film_id, cat.name FROM film_category fc JOIN category cat
           ON cat.category_id = fc.category_id),
     k AS (SELECT n.name AS category, f.film_id, f.title, c.rentals,
                  row_number() OVER (PARTITION BY n.name ORDER BY c.rentals DESC, f.film_id) AS rank
           FROM c JOIN film f ON f.film_id = c.film_id JOIN n ON n.film_id = f.film_id)
SELECT category, rank, film_id, title, rentals FROM k WHERE rank <= 5
"""


def approx_distinct_renters_per_film(t: LoadedTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct renters per film from a mergeable HyperLogLog sketch.

    ``hll_sketch_agg`` (Apache DataSketches) keeps an exact coupon list for
    small groups and a fixed 2^``lg_k`` register array for large ones
    (relative standard error about 1.04 / 2^(lg_k/2), 0.8% at 14), so each
    task ships at most a few kilobytes per film instead of its renter ids.
    """
    r = t.raw["rental"].select("inventory_id", "renter_id")
    inv = t["inventory"].select("inventory_id", "film_id")
    return (
        r.join(inv, "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("renter_id", lg_k)).cast("double").alias("renters"))
    )


def approx_hold_quantiles(t: LoadedTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile loan length in hours per store.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task; its rank error is at most 1 / ``accuracy``.
    """
    hold = seconds_between("rental_date", "return_date").cast("double") / 3600.0
    r = (
        rented_copies(t, ("rental_date", "return_date"))
        .filter("return_date IS NOT NULL AND return_date >= rental_date")
        .select("store_id", hold.alias("hold_hours"))
    )
    q = F.percentile_approx("hold_hours", [0.5, 0.9], accuracy)
    return r.groupBy("store_id").agg(q.alias("_q")).select(
        "store_id", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")
    )


def approx_top_films(t: LoadedTables, n: int = 10) -> DataFrame:
    """The ``n`` most rented films (rental rows, repeats included).

    Counted by a hash aggregate whose map-side partial step keeps one counter
    per film and task (spilling if needed), then a take-ordered top-n; the
    counts are exact, which is within any error allowance.
    """
    r = t.raw["rental"].select("inventory_id")
    inv = t["inventory"].select("inventory_id", "film_id")
    counts = r.join(inv, "inventory_id").groupBy("film_id").agg(
        F.count(F.lit(1)).cast("double").alias("rentals")
    )
    ranked = top_k(counts, [F.desc("rentals"), F.asc("film_id")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "film_id", "rentals")


def stratified_rental_sample(t: LoadedTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of rentals, which keeps ``fraction`` of every store's.

    Each rental is kept when a 64-bit hash of its id and the seed falls below
    ``fraction`` of the hash range. That is independent per rental, so every
    stratum is sampled at the same rate without looking up the copy's store,
    and copies of a row are kept or left together: the scan filters first and
    only the sample is de-duplicated.
    """
    scale = 1 << 52
    u = F.pmod(F.xxhash64("rental_id", F.lit(seed)), F.lit(scale)).cast("double") / scale
    return drop_copies(t.raw["rental"].filter(u < F.lit(fraction)), ["rental_id"])


def dedupe_payments(t: LoadedTables) -> DataFrame:
    """One row per payment_id; copies delivered more than once are dropped."""
    return t["payment"]


DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"
