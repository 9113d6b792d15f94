"""Erasing what the shop no longer needs to know about people, and showing readers only their own rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import ntz_literal, plus_days
from reelhouse.sources.tables import Tables

#: Personal columns and what they hold once erased.
ERASED_RENTER = {"first_name": "", "last_name": "", "email": None}
ERASED_ADDRESS = {"address": "", "phone": "", "address2": None, "postal_code": None}


def _erase(df: DataFrame, columns: dict[str, str | None]) -> DataFrame:
    return df.withColumns({c: F.when(F.col("erased"), F.lit(v)).otherwise(F.col(c)) for c, v in columns.items()})


def erase_lapsed_renters(t: Tables, out: str, as_of: str | dt.datetime = "2026-01-01 00:00:00", keep_days: int = 365) -> DataFrame:
    """Write the renter and address tables without the personal data of renters who left ``keep_days`` ago.

    A renter with a loan still out, or with any rental, return or payment since then, stays. An
    address stays if anyone else has it. All rows and ids remain, so reports do not change, and
    running this again changes nothing. Returns one row per renter as written.
    """
    limit = plus_days(ntz_literal(as_of), -keep_days)
    # repeated deliveries do not matter for the latest time
    active = t["rental"].select("renter_id", F.coalesce(F.greatest("rental_date", "return_date"), "rental_date").alias("at"), F.col("return_date").isNull().alias("out"))
    active = active.unionByName(t["payment"].select("renter_id", F.col("payment_date").alias("at"), F.lit(False).alias("out")))
    active = active.groupBy("renter_id").agg(F.max("at").alias("at"), F.max("out").alias("out"))
    renters = t["renter"].join(active, "renter_id", "left")
    gone = (F.col("create_date") < limit) & F.coalesce(F.col("at") < limit, F.lit(True)) & ~F.coalesce("out", F.lit(False))
    renters = renters.withColumn("erased", F.coalesce(gone, F.lit(False)))
    left = renters.filter("erased").select("address_id").distinct()
    needed = reduce(DataFrame.union, [renters.filter("NOT erased").select("address_id"), t["staff"].select("address_id"), t["store"].select("address_id")])
    left = left.join(needed, "address_id", "left_anti").withColumn("erased", F.lit(True))
    addresses = t["address"].join(left, "address_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    written = {}
    for name, df, columns in (("renter", renters, ERASED_RENTER), ("address", addresses, ERASED_ADDRESS)):
        rows = _erase(df, columns).select(*t[name].columns, "erased")
        rows.write.parquet(f"{out.rstrip('/')}/{name}")
        written[name] = t.spark.read.schema(rows.schema).parquet(f"{out.rstrip('/')}/{name}")
    renter = written["renter"].select("renter_id", "erased", *ERASED_RENTER, "address_id")
    home = written["address"].select("address_id", "address", "address2", "postal_code", "phone")
    return renter.join(home, "address_id", "left").drop("address_id")


ERASED_RENTERS_SQL = """
WITH x AS (
  SELECT r.*, create_date < TIMESTAMP '2025-01-01'
    AND NOT EXISTS (SELECT 1 FROM rental l WHERE l.renter_id = r.renter_id AND (return_date IS NULL OR return_date >= TIMESTAMP '2025-01-01' OR rental_date >= TIMESTAMP '2025-01-01'))
    AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.renter_id = r.renter_id AND payment_date >= TIMESTAMP '2025-01-01') AS erased
  FROM renter r),
a AS (SELECT *, address_id IN (SELECT address_id FROM x WHERE erased) AND address_id NOT IN (
    SELECT address_id FROM x WHERE NOT erased UNION SELECT address_id FROM staff UNION SELECT address_id FROM store) AS gone FROM address)
SELECT renter_id, erased, CASE WHEN erased THEN '' ELSE first_name END AS first_name, CASE WHEN erased THEN '' ELSE last_name END AS last_name,
       CASE WHEN NOT erased THEN email END AS email, CASE WHEN gone THEN '' ELSE address END AS address, CASE WHEN NOT gone THEN address2 END AS address2,
       CASE WHEN NOT gone THEN postal_code END AS postal_code, CASE WHEN gone THEN '' ELSE phone END AS phone
FROM x LEFT JOIN a USING (address_id)
"""


def rows_for_reader(df: DataFrame, policies: DataFrame, column: str = "store_id", reader: Column | None = None) -> DataFrame:
    """The rows that the current user may see, by ``policies`` (user_name, value).

    A policy without a value opens all rows to its user; a user without a policy sees none.
    Register the result as a view: it asks for the user again in every session that reads it.
    """
    mine = policies.filter(F.col("user_name") == (F.current_user() if reader is None else reader)).select(F.col("value").alias("_value"))
    return df.join(mine, F.col("_value").isNull() | (F.col("_value") == F.col(column)), "left_semi")
