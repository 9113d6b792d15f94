"""Tables derived from the warehouse for its readers: flat rental facts, country and
city tables, a word index of films, merged renter accounts, renter balances, and
the part of the warehouse in which every reference holds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import fold_width, normalize_name
from reelhouse.functions.time import now_seconds, ntz_literal, plus_days, seconds_between
from reelhouse.operators.attribution import film_category_names
from reelhouse.plans.warehouse import clustered
from reelhouse.session import checkpoint_root
from reelhouse.sources import store
from reelhouse.sources.tables import RELATIONSHIPS, TABLE_NAMES, TABLES, Tables
from reelhouse.sources.warehouse import LoadedTables

DAY_SECONDS = 86400


def _money(c: F.Column | str) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(15,2)")


def _written(df: DataFrame, path: str) -> DataFrame:
    store.write_table(df, path)
    return store.read_table(df.sparkSession, path)


# ---------------------------------------------------------------------------
# Rental facts and balances


def rental_facts(t: LoadedTables) -> DataFrame:
    """One row per rental with its film, categories, store, place and money.

    No rental is left out: a link that finds no row leaves its columns NULL, and
    ``categories`` empty. Rentals and payments share one exchange on rental_id.
    """
    paid = t.payments_by_rental().groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    names = film_category_names(t).groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories"))
    films = t["film"].select("film_id", "title").join(names, "film_id", "left")
    places = t["address"].select("address_id", F.col("city").alias("store_city"), F.col("country").alias("store_country"))
    stores = t["store"].select("store_id", "address_id").join(places, "address_id", "left").drop("address_id")
    copies = t["inventory"].select("inventory_id", "film_id", "store_id")
    return (
        t.rentals_by_id()
        .select("rental_id", "renter_id", "rental_date", "return_date", "inventory_id")
        .join(paid, "rental_id", "left")
        .join(copies.join(films, "film_id", "left").join(stores, "store_id", "left"), "inventory_id", "left")
        .select(
            "rental_id", "renter_id", "rental_date", "return_date", "film_id", "store_id", "title",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            "store_city", "store_country", _money("paid").alias("paid"),
        )
    )


def build_rental_facts(t: LoadedTables, out: str) -> DataFrame:
    """Write the flat rental table below ``out`` and return it."""
    return _written(rental_facts(t), f"{out}/rental_facts")


RENTAL_FACTS_SQL = """
SELECT r.rental_id, r.renter_id, r.rental_date, r.return_date, i.film_id, i.store_id, f.title,
       coalesce((SELECT list_sort(list(DISTINCT c.name)) FROM film_category fc JOIN category c USING (category_id)
                 WHERE fc.film_id = f.film_id), []) AS categories,
       a.city AS store_city, a.country AS store_country, coalesce(p.paid, 0)::DECIMAL(15,2) AS paid
FROM (SELECT DISTINCT * FROM rental) r
LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1) p
  ON p.rental_id = r.rental_id
"""


def renter_balances(t: LoadedTables, as_of: str | dt.datetime, day_fee: Decimal) -> DataFrame:
    """What each renter owes at ``as_of``: rates and late fees of their rentals less what was paid for them.

    A rental costs its film's rate, and ``day_fee`` for each whole day it came back
    late. Payments count for the renter of the rental, whoever paid. Both are summed
    per rental first, so a renter with very many rentals is summed before the shuffle.
    """
    now = ntz_literal(as_of)
    paid = t.payments_by_rental().where(F.col("payment_date") <= now).groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    terms = t["inventory"].select("inventory_id", "film_id").join(t["film"].select("film_id", "rental_rate", "rental_duration"), "film_id")
    late = seconds_between(plus_days("rental_date", F.col("rental_duration").cast("int")), "return_date")
    days = F.when(F.col("return_date") <= now, F.floor(F.greatest(late, F.lit(0)) / DAY_SECONDS)).otherwise(0)
    owed = (
        t.rentals_by_id()
        .where(F.col("rental_date") <= now)
        .join(paid, "rental_id", "left")
        .join(terms, "inventory_id")
        .select("renter_id", "paid", (F.col("rental_rate") + days.cast("decimal(9,0)") * F.lit(day_fee)).alias("charged"))
        .groupBy("renter_id")
        .agg(_money(F.sum("charged")).alias("charged"), _money(F.sum("paid")).alias("paid"))
    )
    return t["renter"].select("renter_id").join(owed, "renter_id", "left").select(
        "renter_id", _money("charged").alias("charged"), _money("paid").alias("paid"),
        (_money("charged") - _money("paid")).cast("decimal(15,2)").alias("balance"),
    )


RENTER_BALANCES_SQL = """
WITH counted AS (
  SELECT r.rental_id, r.renter_id, coalesce(f.rental_rate, 4.99) + CASE WHEN r.return_date <= TIMESTAMP '2025-06-30 12:00:00'
    THEN greatest(0, floor((epoch(r.return_date) - epoch(r.rental_date)) / 86400 - coalesce(f.rental_duration, 3)))::INT ELSE 0 END AS cost
  FROM (SELECT DISTINCT * FROM rental) r JOIN inventory USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.rental_date <= TIMESTAMP '2025-06-30 12:00:00'),
charged AS (SELECT renter_id, sum(cost) AS v FROM counted GROUP BY 1),
paid AS (SELECT c.renter_id, sum(p.amount) AS v FROM (SELECT DISTINCT * FROM payment) p JOIN counted c USING (rental_id)
         WHERE p.payment_date <= TIMESTAMP '2025-06-30 12:00:00' GROUP BY 1)
SELECT renter_id, coalesce(c.v, 0)::DECIMAL(15,2) AS charged, coalesce(p.v, 0)::DECIMAL(15,2) AS paid,
       (coalesce(c.v, 0) - coalesce(p.v, 0))::DECIMAL(15,2) AS balance
FROM renter LEFT JOIN charged c USING (renter_id) LEFT JOIN paid p USING (renter_id)
"""


# ---------------------------------------------------------------------------
# Geography


def split_geography(t: LoadedTables, out: str) -> DataFrame:
    """Write country, city and slim address tables below ``out``; return the rows of the first two.

    Of the addresses that name an id, the one written last decides what it stands
    for (of several, the one with the smallest address_id).
    """
    latest = F.struct("last_update", -F.col("address_id"))
    stamp = ntz_literal(now_seconds())

    def entities(name: str, values: F.Column) -> DataFrame:
        rows = t["address"].where(F.col(f"{name}_id").isNotNull()).groupBy(F.col(f"{name}_id").alias("id"))
        return rows.agg(F.max_by(values, latest).alias("v")).select("id", "v.*", stamp.alias("last_update"))

    country = _written(entities("country", F.struct(F.col("country").alias("name"))), f"{out}/country")
    city = _written(entities("city", F.struct(F.col("city").alias("name"), "country_id")), f"{out}/city")
    store.write_table(t["address"].drop("city", "country_id", "country"), f"{out}/address")
    columns = ["table_name", "id", "name", "country_id", "last_update"]
    country = country.withColumns({"table_name": F.lit("country"), "country_id": F.lit(None).cast("bigint")})
    return country.select(columns).union(city.withColumn("table_name", F.lit("city")).select(columns))


# The load time is left out: it differs from run to run.
SPLIT_GEOGRAPHY_SQL = """
SELECT 'country' AS table_name, country_id AS id, country AS name, NULL::BIGINT AS country_id FROM address
QUALIFY row_number() OVER (PARTITION BY address.country_id ORDER BY last_update DESC, address_id) = 1
UNION ALL
SELECT 'city', city_id, city, country_id FROM address
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY last_update DESC, address_id) = 1
"""


# ---------------------------------------------------------------------------
# Film search


def film_words(t: LoadedTables) -> DataFrame:
    """One row per film and distinct word of its title or description, with the hits in each.

    Words are runs of letters, marks and numbers, in lower case after NFKC.
    """
    def words(column: str) -> F.Column:
        found = F.regexp_extract_all(fold_width(column), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
        return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda w: F.struct(w.alias("word"), F.lit(column).alias("place")))

    each = t["film"].select("film_id", F.explode(F.concat(words("title"), words("description"))).alias("w"))
    hits = [F.count_if(F.col("w.place") == c).alias(f"{c}_hits") for c in ("title", "description")]
    return each.groupBy(F.col("w.word").alias("word"), "film_id").agg(*hits)


def film_search_index(t: LoadedTables, out: str) -> DataFrame:
    """Write the word index below ``out``, clustered on the word so that a search reads few files, and return it."""
    return _written(clustered(film_words(t), ["word", "film_id"]), f"{out}/film_words")


def find_films(index: DataFrame, words: Iterable[str]) -> DataFrame:
    """film_id of the films that hold all of ``words``, most hits first."""
    spark = index.sparkSession
    asked = spark.createDataFrame([(w,) for w in words], "word string").select(fold_width("word").alias("word"))
    wanted = sorted({r.word for r in asked.collect()})  # the words of one search
    hits = index.where(F.col("word").isin(wanted)).groupBy("film_id").agg(
        F.count("*").alias("found"), F.sum(F.col("title_hits") + F.col("description_hits")).alias("hits")
    )
    return hits.where(F.col("found") == len(wanted)).orderBy(F.desc("hits"), "film_id").select("film_id")


# ---------------------------------------------------------------------------
# Renters who signed up twice


def merge_duplicate_renters(t: LoadedTables, out: str) -> DataFrame:
    """Merge the accounts of one person into the one with the smallest id.

    Accounts are one person's when address and normalised names are equal. Written
    below ``out``: merged_accounts (renter_id, kept_id), and renter, rental and
    payment with the rows moved. Returns what every remaining account now has.
    """
    person = ["_first", "_last", "address_id"]
    keyed = t["renter"].select("renter_id", "address_id", normalize_name("first_name").alias("_first"), normalize_name("last_name").alias("_last"))
    people = keyed.groupBy(*person).agg(F.min("renter_id").alias("kept_id"))
    same = [keyed[c].eqNullSafe(people[c]) for c in person]
    moved = keyed.join(people, same[0] & same[1] & same[2]).where("renter_id <> kept_id").select("renter_id", "kept_id")
    moved = _written(moved, f"{out}/merged_accounts")

    def moved_rows(name: str) -> DataFrame:
        rows = t[name].join(moved, "renter_id", "left").withColumn("renter_id", F.coalesce("kept_id", "renter_id"))
        return _written(rows.select(*t[name].columns), f"{out}/{name}")

    renter = _written(t["renter"].join(moved, "renter_id", "left_anti"), f"{out}/renter")
    rentals = moved_rows("rental").groupBy("renter_id").agg(F.count("*").alias("rentals"))
    payments = moved_rows("payment").groupBy("renter_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("total_paid"))
    extra = moved.groupBy(F.col("kept_id").alias("renter_id")).agg(F.count("*").alias("extra"))
    joined = renter.select("renter_id")
    for part in (extra, rentals, payments):
        joined = joined.join(part, "renter_id", "left")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("extra", "rentals", "payments")}
    return joined.select(
        "renter_id", (count["extra"] + 1).alias("accounts"), count["rentals"].alias("rentals"),
        count["payments"].alias("payments"), _money("total_paid").alias("total_paid"),
    )


# ---------------------------------------------------------------------------
# References that hold

#: Every table after those it refers to. Stores and staff refer to each other.
REFERENCE_ORDER = ("film", "actor", "category", "address", "store", "staff", "film_actor", "film_category", "renter", "inventory", "rental", "payment")
MUTUAL = ("store", "staff")


def _with_kept(rows: DataFrame, name: str, ids: dict[str, DataFrame]) -> DataFrame:
    """Add ``kept``: whether all references of a row that are not NULL are among the ids of their tables."""
    columns, kept = rows.columns, F.lit(True)
    for i, r in enumerate(r for r in RELATIONSHIPS if r.child_table == name):
        parent = ids[r.parent_table].select(F.col(r.parent_column).alias(f"_parent{i}"))
        rows = rows.join(parent, F.col(r.child_column) == F.col(f"_parent{i}"), "left")
        kept = kept & (F.col(r.child_column).isNull() | F.col(f"_parent{i}").isNotNull())
    return rows.select(*columns, kept.alias("kept"))


def _mutual_ids(t: Tables, ids: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Ids of the stores and staff that remain when those that depend on a missing row are gone.

    Each round drops what refers to something dropped in the round before, until nothing more goes.
    """
    checkpoint_root(t.spark)
    left = {n: t[n].select(*TABLES[n].key).distinct() for n in MUTUAL}
    before = None
    while True:
        refers = {n: [r.child_column for r in RELATIONSHIPS if r.child_table == n] for n in MUTUAL}
        left = {
            n: _with_kept(t[n].select(*TABLES[n].key, *refers[n]), n, ids | left).where("kept").select(*TABLES[n].key).distinct().checkpoint()
            for n in MUTUAL
        }
        now = [left[n].count() for n in MUTUAL]
        if now == before:
            return left
        before = now


def enforce_relationships(t: Tables, out: str) -> DataFrame:
    """Set aside every row that depends, directly or through other rows, on a missing one.

    Each table is written once below ``out``, split into the folders ``kept=true`` (the
    largest set of rows in which all references hold) and ``kept=false``. Returns the
    counts per table. ``out`` must not hold these tables yet.
    """
    spark, ids, counts = t.spark, {}, []
    for name in REFERENCE_ORDER:
        if name == MUTUAL[0]:
            ids |= _mutual_ids(t, ids)
        marked = _with_kept(t[name].distinct(), name, ids)
        path = f"{out.rstrip('/')}/{name}"
        marked.write.partitionBy("kept").parquet(path)
        marked = spark.read.schema(marked.schema).parquet(path)
        if len(TABLES[name].key) == 1:
            ids[name] = marked.where("kept").select(*TABLES[name].key).distinct()
        counts.append(marked.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_loaded"), F.count_if("kept").alias("rows_kept"),
            F.count_if(~F.col("kept")).alias("rows_set_aside"),
        ))
    result = counts[0]
    for part in counts[1:]:
        result = result.union(part)
    return result


def _holds(name: str) -> str:
    return " AND ".join(
        [f"(c.{r.child_column} IS NULL OR c.{r.child_column} IN (SELECT {r.parent_column} FROM ok_{r.parent_table}))"
         for r in RELATIONSHIPS if r.child_table == name] or ["true"]
    )


ENFORCED_ROWS_SQL = (
    """WITH RECURSIVE gone(kind, id) AS (
  SELECT 'store', store_id FROM store WHERE manager_staff_id NOT IN (SELECT staff_id FROM staff)
     OR address_id NOT IN (SELECT address_id FROM address)
  UNION SELECT 'staff', staff_id FROM staff WHERE store_id NOT IN (SELECT store_id FROM store)
     OR address_id NOT IN (SELECT address_id FROM address)
  UNION SELECT l.kind, l.id FROM gone JOIN (
    SELECT 'store' AS kind, store_id AS id, 'staff' AS parent, manager_staff_id AS ref FROM store
    UNION ALL SELECT 'staff', staff_id, 'store', store_id FROM staff) l ON l.parent = gone.kind AND l.ref = gone.id),
"""
    + ",\n".join(
        f"ok_{n} AS (SELECT DISTINCT * FROM {n} c WHERE "
        + (f"{n}_id NOT IN (SELECT id FROM gone WHERE kind = '{n}')" if n in MUTUAL else _holds(n)) + ")"
        for n in REFERENCE_ORDER
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, a AS rows_loaded, b AS rows_kept, a - b AS rows_set_aside "
        f"FROM (SELECT count(*) AS a FROM (SELECT DISTINCT * FROM {n})), (SELECT count(*) AS b FROM ok_{n})"
        for n in TABLE_NAMES
    )
)
