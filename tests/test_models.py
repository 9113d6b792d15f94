"""Learned reports: invariants, a planted-signal held-out check, and a brute-force forecast."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from reelhouse.plans import models
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import TABLES, FrameTables
from reelhouse.sources.warehouse import LoadedTables

T0 = dt.datetime(2020, 1, 1)


def test_segments_cover_every_renter_and_separate_them(spark, sf_small):
    t = LoadedTables(spark, sf_small)
    seg = models.renter_segments(t, k=4)
    rows = seg.collect()
    assert len(rows) == t["renter"].count() == len({r["renter_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(4))
    again = {r["renter_id"]: r["segment"] for r in models.renter_segments(t, k=4).collect()}
    assert again == {r["renter_id"]: r["segment"] for r in rows}


def test_recommendations_skip_rented_films(spark, sf_small):
    t = LoadedTables(spark, sf_small)
    recs = models.film_recommendations(t, n=5, max_iter=5)
    rented = (
        t["rental"].join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .select("renter_id", "film_id").distinct()
    )
    assert recs.join(rented, ["renter_id", "film_id"]).count() == 0
    per = recs.groupBy("renter_id").agg({"rank": "max", "film_id": "count"}).collect()
    assert per and all(r["max(rank)"] == r["count(film_id)"] <= 5 for r in per)
    films = t["film"].count()
    heavy = rented.groupBy("renter_id").count().filter(f"count <= {films - 5}").select("renter_id")
    short = recs.groupBy("renter_id").count().filter("count < 5").join(heavy, "renter_id")
    assert short.count() == 0
    assert sorted(recs.repartition(3, "film_id").collect()) == sorted(recs.collect())


def test_ids_are_numbered_in_order_whatever_the_partitioning(spark):
    checkpoint_root(spark)
    ids = [5, 900, 7, 5, 12_000_000_000, -3, 44, 45]
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(parts)
        got = {r["k"]: r["n"] for r in models.dense_ids(df, "k", "n").collect()}
        assert got == {k: n for n, k in enumerate(sorted(set(ids)))}


def test_best_unseen_equals_scoring_everything(spark):
    rng = np.random.default_rng(1)
    users, items = rng.normal(size=(12, 4)).astype("float32"), rng.normal(size=(23, 4)).astype("float32")
    # The last user has seen everything, the one before all but two items.
    seen = [list(range(0, 2 * u, 2)) for u in range(10)] + [list(range(21)), list(range(23))]
    u = spark.createDataFrame([(i, f.tolist(), s) for i, (f, s) in enumerate(zip(users, seen))],
                              "u int, features array<float>, seen array<int>")
    i = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(items)], "i int, features array<float>")
    expected = set()
    for n, (f, s) in enumerate(zip(users, seen)):
        order = sorted((-float(f @ g), k) for k, g in enumerate(items) if k not in s)
        expected |= {(n, k, r) for r, (_, k) in enumerate(order[:4], 1)}
    for block in (5, 100):
        got = {(r["u"], r["i"], r["rank"]) for r in models.best_unseen(u, i, 4, block, 5).collect()}
        assert got == expected


def test_short_factors_are_not_scored_for_users_with_better_items():
    some = pd.DataFrame({"u": [0], "features": [[1.0, 0.0]], "norm": [1.0], "seen": [np.array([0])]})
    long = [[9.0 - i / 1024, 0.0] for i in range(1024)]
    them = pd.DataFrame({"i": range(2048), "features": long + [[np.inf, 0.0]] * 1024, "norm": [f[0] for f in long] + [0.5] * 1024})
    # made up: an item whose factors do not match its length shows whether it was scored
    assert models._best_of_block(some, them, 3).sort_values("i")["i"].to_list() == [1, 2, 3]


def _planted(spark):
    # Made-up history: short-loan films always come back late, long-loan films early.
    film = [(f, "F", None, 2000, 1, None, 3 if f % 2 else 7, Decimal("0.99"), 90, Decimal("9.99"), "G", None, T0)
            for f in range(1, 21)]
    inventory = [(100 + f, f, 1, T0) for f in range(1, 21)]
    renter = [(r, 1, "A", "B", None, 1, 1, T0, T0) for r in range(1, 31)]
    rental = []
    rid = 0
    for day in range(0, 720, 2):
        for f in range(1, 21):
            rid += 1
            start = T0 + dt.timedelta(days=day, hours=f % 12)
            back = start + dt.timedelta(days=5 if f % 2 else 2)
            rental.append((rid, start, 100 + f, 1 + rid % 30, back, 1, T0))
    frames = {n: spark.createDataFrame(rows, TABLES[n].raw_schema) for n, rows in
              (("film", film), ("inventory", inventory), ("renter", renter), ("rental", rental))}
    return LoadedTables(spark, "", raw=FrameTables(spark, frames))


def test_late_return_model_learns_a_planted_signal(spark):
    scored = models.late_return_model(_planted(spark), split_at="2021-06-01 00:00:00").collect()
    assert scored
    accuracy = sum(r["predicted_late"] == r["returned_late"] for r in scored) / len(scored)
    assert accuracy > 0.95


def test_late_return_model_trains_on_what_was_known_at_the_split(spark):
    t = _planted(spark)
    split = dt.datetime(2021, 6, 1)
    # Made-up rentals around the split: never returned, and out across the split.
    more = [(100_001, split - dt.timedelta(days=30), 101, 1, None, 1, T0),
            (100_002, split + dt.timedelta(days=1), 101, 1, None, 1, T0),
            (100_003, split - dt.timedelta(days=1), 101, 1, split + dt.timedelta(days=9), 1, T0)]
    rental = t.raw["rental"].unionByName(spark.createDataFrame(more, TABLES["rental"].raw_schema))
    names = ("film", "inventory", "renter")
    t = LoadedTables(spark, "", raw=FrameTables(spark, {"rental": rental, **{n: t.raw[n] for n in names}}))
    scored = {r["rental_id"]: r for r in models.late_return_model(t, split, as_of="2022-01-01 00:00:00").collect()}
    assert scored[100_002]["returned_late"] is True  # still out, long overdue
    assert 100_001 not in scored and 100_003 not in scored
    early = {r["rental_id"] for r in models.late_return_model(t, split, as_of=split + dt.timedelta(days=2)).collect()}
    assert 100_002 not in early  # not due yet: nothing is known


def test_forecast_matches_a_weighted_seasonal_average(spark, sf_tiny):
    t = LoadedTables(spark, sf_tiny)
    daily = models.daily_store_rentals(t).toPandas()
    got = models.rental_demand_forecast(t, horizon_days=14).toPandas()
    last = daily["day"].max()
    expected = []
    for store, g in daily.groupby("store_id"):
        assert g["day"].max() == last
        w = 0.5 ** (g["day"].map(lambda d: (last - d).days) / 56)
        dow = g["day"].map(lambda d: d.weekday())
        mean = (w * g["rentals"]).groupby(dow).sum() / w.groupby(dow).sum()
        for k in range(1, 15):
            d = last + dt.timedelta(days=k)
            expected.append((store, d, float(mean.get(d.weekday(), 0.0))))
    got_rows = sorted((r.store_id, r.day, r.forecast_rentals) for r in got.itertuples())
    assert [(a, b) for a, b, _ in got_rows] == [(a, b) for a, b, _ in sorted(expected)]
    assert all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(got_rows, sorted(expected)))


def test_a_store_that_went_quiet_is_forecast_for_the_same_days(spark):
    # Made-up history: both stores rent daily at first, store 2 stops after 100 of 400 days.
    inventory = [(1, 1, 1, T0), (2, 1, 2, T0)]
    rental = [(2 * d + c, T0 + dt.timedelta(days=d), c, 1, None, 1, T0) for d in range(400) for c in (1, 2) if c == 1 or d < 100]
    frames = {"inventory": inventory, "rental": rental}
    frames = {n: spark.createDataFrame(rows, TABLES[n].raw_schema) for n, rows in frames.items()}
    rows = models.rental_demand_forecast(LoadedTables(spark, "", raw=FrameTables(spark, frames)), horizon_days=7).collect()
    days = {s: sorted(r["day"] for r in rows if r["store_id"] == s) for s in (1, 2)}
    assert days[1] == days[2] == [(T0 + dt.timedelta(days=400 + k)).date() for k in range(7)]
    assert all(abs(r["forecast_rentals"] - 1) < 1e-9 if r["store_id"] == 1 else r["forecast_rentals"] < 0.1 for r in rows)
