"""Keeping revenue totals current from changed rows alone.

A total is a sum over payments joined to rentals, copies and the categories of their
films. When rows of these tables change, each removed row counts as -1 and each new one
as +1, and the change of the sum is that of one table after the other:

    changed payments x old rentals x old copies x old categories
    + new payments x changed rentals x old copies x old categories + ...

so every join starts from changed rows. A correction is a removal and an addition.

Totals are kept as a ledger: the first totals, then one folder with the differences of
every change. A folder is written once, so applying a change again does nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.tables import Tables

LEDGER = "store_id bigint, category string, payments bigint, revenue decimal(25,2), change string"

#: The tables that a payment passes on the way to its store and category, and the column that leads to each.
STEPS = (("payments", None), ("rentals", "rental_id"), ("copies", "inventory_id"), ("categories", "film_id"))


def revenue_inputs(t: Tables) -> dict[str, DataFrame]:
    """The columns that decide revenue by store and category; ``t`` has each payment and rental once."""
    categories = t["film"].select("film_id").join(t["film_category"].select("film_id", "category_id"), "film_id")
    categories = categories.join(t["category"].select("category_id", F.col("name").alias("category")), "category_id")
    return {
        "payments": t["payment"].filter("rental_id IS NOT NULL").select("payment_id", "rental_id", "amount"),
        "rentals": t["rental"].select("rental_id", "inventory_id"),
        "copies": t["inventory"].select("inventory_id", "film_id", "store_id"),
        "categories": categories.select("film_id", "category"),
    }


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that were removed (times: -1) or added (1); rows found in both cancel out before anything is joined."""
    both = before.withColumn("times", F.lit(-1)).unionByName(after.withColumn("times", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("times").alias("times")).filter("times != 0")


def _totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Payments and revenue by store and category; one of the tables may have ``times``. Joins start from that table."""
    start = next((i for i, (name, _) in enumerate(STEPS) if "times" in tables[name].columns), 0)
    rows = tables[STEPS[start][0]]
    for i in [*range(start - 1, -1, -1), *range(start + 1, len(STEPS))]:
        rows = rows.join(tables[STEPS[i][0]], STEPS[i + 1 if i < start else i][1])
    times = F.col("times") if "times" in rows.columns else F.lit(1)
    return rows.groupBy("store_id", "category").agg(
        F.sum(times).cast("bigint").alias("payments"), F.sum(F.col("amount") * times.cast("decimal(10,0)")).cast("decimal(25,2)").alias("revenue")
    )


def store_totals(t: Tables, ledger: str) -> None:
    """Start a ledger with the totals of the warehouse as it is."""
    _totals(revenue_inputs(t)).write.mode("ignore").parquet(f"{ledger.rstrip('/')}/change=first")


def apply_changes(before: Tables, after: Tables, ledger: str, change: str) -> None:
    """Add what changed between two states to the ledger, under the name of the change; a name counts once."""
    old, new = revenue_inputs(before), revenue_inputs(after)
    parts = []
    for i, (name, _) in enumerate(STEPS):
        tables = {other: (new if j < i else old)[other] for j, (other, _) in enumerate(STEPS)}
        parts.append(_totals(tables | {name: signed_changes(old[name], new[name])}))
    moved = reduce(DataFrame.unionByName, parts).groupBy("store_id", "category").agg(F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(25,2)").alias("revenue"))
    moved.write.mode("ignore").parquet(f"{ledger.rstrip('/')}/change={change}")


def read_totals(t: Tables, ledger: str, since: str) -> DataFrame:
    """(store_id, category, revenue_before, revenue_after): totals without the change ``since``, and with it."""
    rows = t.spark.read.schema(LEDGER).parquet(ledger)
    earlier = ~F.col("change").eqNullSafe(since)
    total = lambda c, some: F.coalesce(F.sum(F.when(some, F.col(c))), F.lit(0))
    sums = rows.groupBy("store_id", "category").agg(
        total("revenue", earlier).cast("decimal(15,2)").alias("revenue_before"),
        total("revenue", F.lit(True)).cast("decimal(15,2)").alias("revenue_after"),
        total("payments", earlier).alias("n_before"),
        total("payments", F.lit(True)).alias("n_after"),
    )
    return sums.filter("n_before > 0 OR n_after > 0").drop("n_before", "n_after")
