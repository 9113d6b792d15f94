"""Approximate aggregates within their stated error, and the stratified sample's bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.sources.warehouse import LoadedTables
from reelhouse.functions.time import seconds_between


def test_distinct_renters_within_five_percent(spark, sf_small):
    t = LoadedTables(spark, sf_small)
    exact = (
        t.raw["rental"].join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.countDistinct("renter_id").alias("n"))
    )
    got = jobs.approx_distinct_renters_per_film(spark, sf_small).join(exact, "film_id", "full_outer").collect()
    assert got and all(abs(r["renters"] - r["n"]) <= 0.05 * r["n"] for r in got)


def test_hold_quantiles_are_actual_values_at_the_right_rank(spark, sf_small):
    t = LoadedTables(spark, sf_small)
    holds = (
        t["rental"].join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
        .filter("return_date IS NOT NULL AND return_date >= rental_date")
        .select("store_id", (seconds_between("rental_date", "return_date") / 3600.0).alias("h"))
    )
    by_store = {}
    for r in holds.collect():
        by_store.setdefault(r["store_id"], []).append(r["h"])
    for r in jobs.approx_hold_quantiles(spark, sf_small).collect():
        values = sorted(by_store[r["store_id"]])
        for q, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            ranks = [i / len(values) for i, x in enumerate(values, start=1) if math.isclose(x, v)]
            assert ranks and min(abs(x - q) for x in ranks) <= 0.01 + 1 / len(values)


def test_top_films_within_error(spark, sf_small):
    t = LoadedTables(spark, sf_small)
    counts = (
        t.raw["rental"].join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").count().collect()
    )
    exact = {r["film_id"]: r["count"] for r in counts}
    n = sum(exact.values())
    got = jobs.approx_top_films(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert all(abs(r["rentals"] - exact[r["film_id"]]) <= 0.001 * n for r in got)
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {f for f, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= {r["film_id"] for r in got}


def test_stratified_sample_bounds_and_reproducibility(spark, sf_small):
    a = jobs.stratified_rental_sample(spark, sf_small, seed=7)
    b = jobs.stratified_rental_sample(spark, sf_small, seed=7)
    assert sorted(r["rental_id"] for r in a.collect()) == sorted(r["rental_id"] for r in b.collect())
    assert a.count() == a.select("rental_id").distinct().count()
    t = LoadedTables(spark, sf_small)
    strata = t["rental"].join(t["inventory"].select("inventory_id", "store_id"), "inventory_id", "left")
    sizes = {r["store_id"]: r["count"] for r in strata.groupBy("store_id").count().collect()}
    kept = {r["store_id"]: r["count"] for r in a.join(t["inventory"].select("inventory_id", "store_id"),
                                                      "inventory_id", "left").groupBy("store_id").count().collect()}
    for s, n in sizes.items():
        k = kept.get(s, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2
