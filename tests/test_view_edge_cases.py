"""Reporting-view semantics on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.operators.relational import left_join
from reelhouse.plans import renters, views
from reelhouse.sources.tables import TABLES, FrameTables
from reelhouse.sources.warehouse import LoadedTables

T0 = dt.datetime(2020, 1, 1)


def _frames(spark, **rows):
    frames = {}
    for name, spec in TABLES.items():
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame(data, spec.raw_schema)
    return LoadedTables(spark, "", raw=FrameTables(spark, frames))


def _address(i, city, country, postal="12345"):
    return (i, f"{i} Main St", None, "D", i, city, i, country, postal, "555", b"\x00", T0)


def test_customer_list_labels_activity_and_keeps_null_zip(spark):
    t = _frames(
        spark,
        renter=[(1, 1, "A", "B", None, 10, 0, T0, T0), (2, 1, "C", "D", None, 11, 1, T0, T0),
                (3, 1, "E", "F", None, 12, 2, T0, T0), (4, 1, "G", "H", None, 99, 1, T0, T0)],
        address=[_address(10, "X", "Y"), _address(11, "X", "Y", None), _address(12, "X", "Y")],
    )
    rows = {r["ID"]: r for r in views.customer_list(t).collect()}
    assert set(rows) == {1, 2, 3}
    assert [rows[i]["notes"] for i in (1, 2, 3)] == ["", "active", "active"]
    assert rows[2]["zip code"] is None
    assert rows[1]["name"] == "A B"


def test_staff_list_keeps_inactive_staff(spark):
    t = _frames(
        spark,
        staff=[(1, "A", "B", 10, None, None, 1, 0, "a", None, T0)],
        address=[_address(10, "X", "Y")],
    )
    assert [r["ID"] for r in views.staff_list(t).collect()] == [1]


def _sales_world(spark, extra_payments=()):
    stores = [(1, 1, 10, T0), (2, 2, 11, T0), (3, 3, 12, T0)]
    staff = [(1, "Ann", "Lee", 10, None, None, 1, 1, "a", None, T0),
             (2, "Bo", "Ma", 11, None, None, 2, 1, "b", None, T0),
             (3, "Ann", "Lee", 12, None, None, 3, 1, "c", None, T0)]
    address = [_address(10, "Zeta", "Alpha"), _address(11, "Able", "Beta"), _address(12, "Zeta", "Alpha")]
    film = [(1, "F1", None, 2000, 1, None, 3, Decimal("0.99"), 90, Decimal("9.99"), "G", None, T0),
            (2, "F2", None, 2000, 1, None, 3, Decimal("0.99"), 90, Decimal("9.99"), "G", None, T0)]
    category = [(1, "Drama", T0), (2, "Drama", T0), (3, "Comedy", T0)]
    film_category = [(1, 1, T0), (1, 3, T0), (2, 2, T0), (99, 3, T0)]
    inventory = [(100, 1, 1, T0), (101, 2, 2, T0), (102, 1, 3, T0), (103, 99, 1, T0)]
    rental = [(1000, T0, 100, 1, None, 2, T0), (1001, T0, 101, 1, None, 2, T0), (1002, T0, 102, 1, None, 3, T0),
              (1003, T0, 103, 1, None, 1, T0)]
    payment = [(1, 1, 2, 1000, Decimal("5.00"), T0, T0), (2, 1, 2, 1001, Decimal("2.00"), T0, T0),
               (3, 1, 3, 1002, Decimal("1.00"), T0, T0), (4, 1, 1, None, Decimal("7.00"), T0, T0),
               (5, 1, 1, 1003, Decimal("3.00"), T0, T0), (1, 1, 2, 1000, Decimal("5.00"), T0, T0),
               *extra_payments]
    return _frames(spark, store=stores, staff=staff, address=address, film=film, category=category,
                   film_category=film_category, inventory=inventory, rental=rental, payment=payment)


def test_sales_by_store_credits_the_copy_owner_and_keeps_equal_labels_apart(spark):
    t = _sales_world(spark)
    got = [tuple(r) for r in views.sales_by_store(t).collect()]
    # Store 1 owns copy 100 (paid to staff of store 2) and copy 103 (film missing: still a sale).
    assert sorted(got) == sorted([("Zeta,Alpha", "Ann Lee", Decimal("8.00")),
                                  ("Zeta,Alpha", "Ann Lee", Decimal("1.00")),
                                  ("Able,Beta", "Bo Ma", Decimal("2.00"))])
    assert [r[0] for r in got][-1] == "Able,Beta"


def test_sales_by_film_category_counts_each_category_and_merges_names(spark):
    t = _sales_world(spark)
    got = {r["category"]: r["total_sales"] for r in views.sales_by_film_category(t).collect()}
    # Film 1 (5.00 + 1.00) is in Drama and Comedy; film 2 (2.00) in the other Drama;
    # the payment without a rental and the copy of the missing film count nowhere.
    assert got == {"Drama": Decimal("8.00"), "Comedy": Decimal("6.00")}


def test_film_list_drops_uncast_films_and_repeats_shared_names(spark):
    t = _frames(
        spark,
        film=[(1, "F1", None, 2000, 1, None, None, None, None, None, None, None, T0),
              (2, "F2", "d", 2000, 1, None, 3, Decimal("0.99"), 90, Decimal("9.99"), "G", None, T0)],
        category=[(1, "Drama", T0), (2, "Drama", T0), (3, "Empty", T0)],
        film_category=[(1, 1, T0), (1, 2, T0), (2, 1, T0)],
        actor=[(1, "Al", "Bo", T0), (2, "Al", "Bo", T0), (3, "Cy", "Di", T0)],
        film_actor=[(1, 1, T0), (2, 1, T0), (3, 1, T0)],
    )
    rows = views.film_list(t).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["FID"], r["category"], r["description"], r["length"], r["price"], r["rating"]) == (
        1, "Drama", None, None, Decimal("4.99"), "G")
    # Two actors share a name, and the film is in two categories named Drama.
    assert r["actors"] == ", ".join(["Al Bo"] * 4 + ["Cy Di"] * 2)


def test_duplicate_renters_match_on_normalised_names_and_address(spark):
    # Made-up accounts: (renter_id, address_id, first name, last name).
    people = [(1, 7, "Ana", "De  Souza"), (5, 7, " ana ", "de souza"), (3, 7, "ANA", "De Souza"), (4, 8, "Ana", "De Souza"),
              (6, 7, "An\u00e1", "De Souza"), (8, 9, "Jose\u0301", "Li"), (9, 9, "Jos\u00e9", "LI"), (10, 9, "Jose", "Li")]
    renter = spark.createDataFrame(people, "renter_id bigint, address_id bigint, first_name string, last_name string")
    for f in TABLES["renter"].raw_schema.fields:
        if f.name not in renter.columns:
            renter = renter.withColumn(f.name, F.lit(None).cast(f.dataType))
    t = LoadedTables(spark, "", raw=FrameTables(spark, {"renter": renter}))
    assert sorted(map(tuple, renters.duplicate_renters(t).collect())) == [(1, 1), (3, 1), (5, 1), (8, 8), (9, 8)]


def test_left_join_fills_only_rows_without_a_match(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, None, None)], "k int, n bigint, s string")
    assert sorted(map(tuple, left_join(left, right, "k", fill_defaults=True).collect())) == [(1, None, None), (2, 0, "")]
