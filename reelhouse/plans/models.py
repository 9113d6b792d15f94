"""Learned reports: renter segments, film recommendations, a late-return
classifier and a daily demand forecast, all trained with ``pyspark.ml`` or
plain DataFrame aggregates on the whole rental history.

Feature tables are built with grouped aggregates (partial aggregation keeps
the walk-in account's many rows from meeting in one task) and the models
train distributed; nothing is collected to the driver except model
coefficients and bounded label lists.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import ntz_literal, plus_days, seconds_between
from reelhouse.operators.attribution import rented_copies
from reelhouse.operators.topk import top_k_per_group
from reelhouse.session import checkpoint_root
from reelhouse.sources.warehouse import LoadedTables

DAY_SECONDS = 86400


# ---------------------------------------------------------------------------
# Renter segments


def renter_features(t: LoadedTables) -> DataFrame:
    """Per renter row: rentals, total paid and mean loan days (0 when unknown)."""
    hold = seconds_between("rental_date", "return_date") / DAY_SECONDS
    r = t["rental"].groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.avg(F.when(F.col("return_date") >= F.col("rental_date"), hold)).alias("avg_hold_days"),
    )
    p = t["payment"].groupBy("renter_id").agg(F.sum("amount").alias("total_paid"))
    return (
        t["renter"].select("renter_id")
        .join(r, "renter_id", "left")
        .join(p, "renter_id", "left")
        .select(
            "renter_id",
            F.coalesce("rentals", F.lit(0)).alias("rentals"),
            F.coalesce("total_paid", F.lit(0)).cast("double").alias("total_paid"),
            F.coalesce("avg_hold_days", F.lit(0.0)).alias("avg_hold_days"),
        )
    )


def renter_segments(t: LoadedTables, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster renters by rental frequency, spend and loan length (k-means).

    Counts and spend are log-scaled and all features standardised, so the
    walk-in account and other heavy renters do not dominate the distances.
    """
    checkpoint_root(t.spark)
    feats = renter_features(t).withColumns(
        {
            "_f_rentals": F.log1p("rentals"),
            "_f_paid": F.log1p(F.greatest(F.col("total_paid"), F.lit(0.0))),
            "_f_hold": F.col("avg_hold_days"),
        }
    ).checkpoint()
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_f_rentals", "_f_paid", "_f_hold"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "renter_id", F.col("segment").cast("int"), "rentals", "total_paid", "avg_hold_days"
    )


# ---------------------------------------------------------------------------
# Recommendations


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """(col, out): distinct ids numbered 0..n-1 in their order, without sorting them in one task.

    Each partition numbers its own ids; the counts of the partitions before it
    (one row per partition) are added. The numbers are checkpointed, so every
    later use sees the same ones.
    """
    place = F.monotonically_increasing_id()  # partition number in the upper bits, row number in the lower 33
    ids = df.select(col).distinct().orderBy(col).select(col, place.alias("_at")).checkpoint()
    ids = ids.select(col, F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")
    )
    return ids.join(parts, "_part").select(col, (F.col("_before") + F.col("_row")).cast("int").alias(out)).checkpoint()


def _best_of_block(some: pd.DataFrame, them: pd.DataFrame, n: int) -> pd.DataFrame:
    """The best ``n`` unseen items of a block for each of its users, longest factors first.

    No product exceeds that of the two lengths, so a user is done once that is below their ``n``-th score.
    """
    found = [pd.DataFrame({"u": [], "i": [], "score": []})]
    if len(some) and len(them):
        them = them.sort_values(["norm", "i"], ascending=[False, True])
        ids, norms = them["i"].to_numpy(), them["norm"].to_numpy()
        factors, place = np.stack(them["features"].to_list()).astype(np.float32), np.argsort(ids)
        for start in range(0, len(some), 512):
            part = some.iloc[start : start + 512]
            vectors, seen = np.stack(part["features"].to_list()).astype(np.float32), part["seen"].to_list()
            who, what = np.repeat(np.arange(len(part)), [len(x) for x in seen]), np.concatenate(seen)
            at = place[np.minimum(np.searchsorted(ids, what, sorter=place), len(ids) - 1)]
            who, at = who[ids[at] == what], at[ids[at] == what]
            scores, items = np.full((len(part), n), -np.inf, np.float32), np.zeros((len(part), n), ids.dtype)
            for low in range(0, len(ids), 1024):
                left = np.flatnonzero(part["norm"].to_numpy() * norms[low] * ROUNDING >= scores.min(axis=1))
                if not len(left):
                    break
                new = vectors @ factors[low : low + 1024].T if len(left) == len(part) else vectors[left] @ factors[low : low + 1024].T
                row = np.full(len(part), -1)
                row[left] = np.arange(len(left))
                here = (at >= low) & (at < low + 1024) & (row[who] >= 0)
                new[row[who[here]], at[here] - low] = -np.inf
                both = np.hstack([scores[left], new])
                names = np.hstack([items[left], np.broadcast_to(ids[low : low + 1024], new.shape)])
                top = np.argpartition(-both, n - 1, axis=1)[:, :n]
                scores[left], items[left] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
            user, top = np.nonzero(scores > -np.inf)
            found.append(pd.DataFrame({"u": part["u"].to_numpy()[user], "i": items[user, top], "score": scores[user, top].astype(np.float64)}))
    return pd.concat(found[1:] or found).astype({"u": "int32", "i": "int32", "score": "float64"})


#: Products are summed in single precision, so a bound is taken a little larger.
ROUNDING = 1.0001


def best_unseen(users: DataFrame, items: DataFrame, n: int, users_at_once: int = 50_000, items_at_once: int = 20_000) -> DataFrame:
    """Per user, the ``n`` items with the highest factor product that they have not seen: (u, i, score).

    ``users`` holds (u, features, seen), ``items`` (i, features), both numbered from 0. Items are put into
    blocks by the length of their factors. All users meet the block of the longest; further blocks
    are met only by users for whom they can hold a better item. Each
    block passes on ``n`` items per user at most, so no list is as long as the catalogue.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    users = users.select("*", norm.alias("norm"), F.floor(F.col("u") / users_at_once).cast("int").alias("a")).checkpoint()
    items = items.withColumn("norm", norm).checkpoint()
    count = items.count()
    shares = [1 - at / count for at in range(items_at_once, count, items_at_once)]
    cuts = sorted(set(items.approxQuantile("norm", shares, 0.1 * items_at_once / count)), reverse=True) if shares else []
    items = items.withColumn("b", sum([(F.col("norm") < cut).cast("int") for cut in cuts], F.lit(0)))
    longest = items.groupBy("b").agg(F.max("norm").alias("longest"))  # a row per block

    def meet(some: DataFrame) -> DataFrame:
        pairs = some.select(F.col("a").alias("_a"), F.col("b").alias("_b")).distinct()  # a row per pair of blocks
        them = items.join(F.broadcast(pairs), F.col("b") == F.col("_b")).select("_a", "_b", "i", "features", "norm")
        score = lambda x, y: _best_of_block(x, y, n)
        return some.select("a", "b", "u", "features", "seen", "norm").groupBy("a", "b").cogroup(them.groupBy("_a", "_b")).applyInPandas(score, "u int, i int, score double")

    first = meet(users.withColumn("b", F.lit(0))).checkpoint()
    least = first.groupBy("u").agg(F.when(F.count("i") >= n, F.min("score")).alias("least"))
    later = users.join(least, "u", "left").join(F.broadcast(longest.filter("b > 0")), F.col("least").isNull() | (F.col("norm") * F.col("longest") * ROUNDING >= F.col("least")))
    return top_k_per_group(first.unionByName(meet(later)), ["u"], [F.desc("score"), F.asc("i")], n)


def film_recommendations(t: LoadedTables, n: int = 10, rank: int = 16, max_iter: int = 10,
                         reg: float = 0.1, alpha: float = 10.0, seed: int = 42) -> DataFrame:
    """Per renter, the ``n`` best-scored films they have not rented (implicit-feedback ALS)."""
    checkpoint_root(t.spark)
    pairs = (
        rented_copies(t, ("renter_id",))
        .join(t["film"].select("film_id"), "film_id")
        .groupBy("renter_id", "film_id")
        .agg(F.count(F.lit(1)).cast("float").alias("times"))
    ).filter("renter_id IS NOT NULL").checkpoint()
    users = dense_ids(pairs, "renter_id", "u")
    items = dense_ids(pairs, "film_id", "i")
    data = pairs.join(users, "renter_id").join(items, "film_id").select("u", "i", "times").checkpoint()
    out_schema = "renter_id bigint, rank int, film_id bigint, score double"
    if data.isEmpty():
        return t.spark.createDataFrame([], out_schema)
    als = ALS(userCol="u", itemCol="i", ratingCol="times", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop")
    model = als.fit(data)
    seen = data.groupBy("u").agg(F.collect_list("i").alias("seen"))  # a film once per renter
    top = best_unseen(
        model.userFactors.withColumnRenamed("id", "u").join(seen, "u"),
        model.itemFactors.withColumnRenamed("id", "i"),
        n,
    )
    return top.join(users, "u").join(items, "i").select(
        "renter_id", F.col("rank").cast("int"), "film_id", "score"
    ).checkpoint()


# ---------------------------------------------------------------------------
# Late returns


def rental_time_features(t: LoadedTables) -> DataFrame:
    """Every rental with what is known when the copy leaves the shelf, its due date and its return."""
    film = t["film"].select(
        "film_id",
        F.col("rental_duration").cast("int").alias("loan_days"),
        F.col("rental_rate").cast("double").alias("rate"),
        F.coalesce(F.col("length"), F.lit(0)).cast("double").alias("length"),
        "rating",
    )
    active = t["renter"].select("renter_id", F.col("active").cast("double").alias("renter_active"))
    r = (
        rented_copies(t, ("renter_id", "rental_date", "return_date"))
        .join(film, "film_id")
        .join(active, "renter_id", "left")
    )
    return r.select(
        "rental_id",
        "rental_date",
        "return_date",
        plus_days("rental_date", F.col("loan_days")).alias("due"),
        "loan_days",
        "rate",
        "length",
        "rating",
        F.coalesce("renter_active", F.lit(1.0)).alias("renter_active"),
        F.hour("rental_date").cast("double").alias("hour"),
        (F.weekday("rental_date") + 1).cast("double").alias("weekday"),
    )


def late_return_model(t: LoadedTables, split_at: str | dt.datetime = "2025-01-01 00:00:00",
                      as_of: str | dt.datetime = "2026-01-01 00:00:00") -> DataFrame:
    """Train a logistic model on what was known at ``split_at``; score the rentals made from then on.

    A rental's outcome is settled once its due date has passed: it is late if
    it had not come back by then, whether or not it has come back since. The
    model is trained on the rentals settled at ``split_at``. Returns the later
    rentals that are back or overdue as of ``as_of``, with the predicted
    probability of a late return, the predicted class and the actual outcome.
    """
    checkpoint_root(t.spark)
    late = F.col("return_date").isNull() | (F.col("return_date") > F.col("due"))
    data = rental_time_features(t).withColumn("late", late.cast("double")).checkpoint()
    cut = ntz_literal(split_at)
    train = data.filter(F.col("due") <= cut)
    settled = F.col("return_date").isNotNull() | (F.col("due") <= ntz_literal(as_of))
    test = data.filter((F.col("rental_date") >= cut) & settled)
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="rating", outputCol="_rating_i", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_rating_i"], outputCols=["_rating_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["loan_days", "rate", "length", "renter_active", "hour", "weekday", "_rating_v"],
                outputCol="_x",
            ),
            StandardScaler(inputCol="_x", outputCol="_xs"),
            LogisticRegression(featuresCol="_xs", labelCol="late", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    # Score with the feature stages and a built-in expression over the learned
    # weights (one per feature). The fitted classifier keeps its training
    # summary, which holds the session and cannot be shipped to executors
    # once the session has observed metrics, so it is not used to transform.
    *feature_stages, classifier = model.stages
    features = test
    for stage in feature_stages:
        features = stage.transform(features)
    weights = classifier.coefficients.toArray().tolist()
    x = vector_to_array(F.col("_xs"))
    logit = F.lit(float(classifier.intercept))
    for i, w in enumerate(weights):
        logit = logit + F.lit(float(w)) * x[i]
    probability = 1.0 / (1.0 + F.exp(-logit))
    return features.select(
        "rental_id",
        probability.alias("late_probability"),
        (probability > F.lit(0.5)).alias("predicted_late"),
        F.col("late").cast("boolean").alias("returned_late"),
    )


# ---------------------------------------------------------------------------
# Demand forecast


def daily_store_rentals(t: LoadedTables) -> DataFrame:
    """Rentals per store of the copy and calendar day, zero-filled from the store's first rental to the last day of all stores."""
    checkpoint_root(t.spark)
    r = rented_copies(t, ("rental_date",)).select("store_id", F.to_date("rental_date").alias("day"))
    counts = r.filter("day IS NOT NULL").groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("rentals")).checkpoint()
    last = counts.agg(F.max("day")).first()[0]
    grid = counts.groupBy("store_id").agg(F.min("day").alias("lo")).select(
        "store_id", F.explode(F.sequence("lo", F.lit(last).cast("date"))).alias("day")
    )
    return grid.join(counts, ["store_id", "day"], "left").select(
        "store_id", "day", F.coalesce("rentals", F.lit(0)).alias("rentals")
    )


def rental_demand_forecast(t: LoadedTables, horizon_days: int = 28, half_life_weeks: float = 8.0) -> DataFrame:
    """Daily rentals per store for the ``horizon_days`` after the last day of history, the same days for all stores.

    Seasonal average: for each store and weekday, the mean daily rentals over
    the whole history, where a day's weight halves every ``half_life_weeks``
    weeks. Days without rentals count as zero, so a store that went quiet is
    forecast to stay quiet.
    """
    daily = daily_store_rentals(t)
    last = F.max("day").over(Window.partitionBy("store_id"))  # equal for all stores
    weight = F.pow(F.lit(0.5), F.date_diff("last_day", "day") / F.lit(7.0 * half_life_weeks))
    profile = (
        daily.withColumn("last_day", last)
        .withColumn("w", weight)
        .groupBy("store_id", "last_day", F.dayofweek("day").alias("dow"))
        .agg((F.sum(F.col("w") * F.col("rentals")) / F.sum("w")).alias("forecast_rentals"))
    )
    future = profile.select("store_id", "last_day").distinct().select(
        "store_id",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    return future.join(profile.drop("last_day"), ["store_id", "dow"], "left").select(
        "store_id", "day", F.coalesce("forecast_rentals", F.lit(0.0)).alias("forecast_rentals")
    )
