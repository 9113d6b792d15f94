"""Comparing, refreshing and keeping history across states of the warehouse, against full computations."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import changes, compare, history
from reelhouse.sources.tables import TABLE_NAMES, FrameTables
from reelhouse.sources.warehouse import LoadedTables


@pytest.fixture(scope="module")
def tables(spark, sf_tiny):
    t = LoadedTables(spark, sf_tiny)
    return {n: spark.createDataFrame(t[n].collect(), t[n].schema).cache() for n in TABLE_NAMES}


def test_differences_are_found_and_swapping_sides_mirrors_them(spark, tables):
    rental = tables["rental"].select("rental_id", "rental_date", "return_date", "staff_id")
    ids = sorted(r[0] for r in rental.select("rental_id").collect())
    gone, new, moved = ids[3], ids[40], ids[-1]
    source = rental.filter(F.col("rental_id") != new)
    copy = rental.filter(F.col("rental_id") != gone).withColumn("staff_id", F.when(F.col("rental_id") == moved, None).otherwise(F.col("staff_id")))
    for width in (1, 500, 10**9):
        found = {tuple(map(str, r)) for r in compare.compare_rows(source, copy, ("rental_id",), "rental", width).collect()}
        assert found == {("rental", str(gone), "missing", "[]"), ("rental", str(new), "added", "[]"), ("rental", str(moved), "changed", "['staff_id']")}
        back = {tuple(map(str, r)) for r in compare.compare_rows(copy, source, ("rental_id",), "rental", width).collect()}
        swap = {"missing": "added", "added": "missing"}
        assert back == {(a, b, swap.get(c, c), d) for a, b, c, d in found}
    assert compare.compare_rows(source, source, ("rental_id",), "rental").count() == 0


def test_one_changed_row_is_found_in_its_range_alone(spark, tables):
    film = tables["film"].select("film_id", "length", "release_year")
    # a NULL that moves to the next column changes no hash of the values alone
    some = film.filter("length IS NOT NULL").first().film_id
    here = F.col("film_id") == some
    a = film.withColumn("release_year", F.when(~here, F.col("release_year")))
    b = a.withColumns({"release_year": F.when(here, F.col("length")).otherwise(F.col("release_year")), "length": F.when(~here, F.col("length"))})
    ranges = compare.differing_ranges(compare.range_sums(a, "film_id", 10), compare.range_sums(b, "film_id", 10)).collect()
    assert [r[0] for r in ranges] == [some // 10]


def test_ranges_differ_by_rows_or_sums_or_stand_on_one_side(spark):
    schema = "range long, rows long, sum1 decimal(30,0), sum2 decimal(30,0)"
    left = spark.createDataFrame([(r, 2, Decimal(5), Decimal(7)) for r in (0, 1, 2, 3, 4)], schema)
    right = spark.createDataFrame([(r, n, Decimal(a), Decimal(b)) for r, n, a, b in ((0, 2, 5, 7), (1, 3, 5, 7), (2, 2, 6, 7), (3, 2, 5, 8), (5, 2, 5, 7))], schema)
    ranges = compare.differing_ranges(left, right)
    assert sorted(r[0] for r in ranges.collect()) == [1, 2, 3, 4, 5]
    plan = ranges._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan  # both sides are looked through once
    assert compare.differing_ranges(left, left).count() == 0


def test_totals_follow_changes_in_every_table(spark, tables):
    before = dict(tables)
    after = dict(tables)
    before["payment"] = tables["payment"].filter("payment_id % 5 <> 0").withColumn("amount", F.when(F.col("payment_id") % 7 == 0, -F.col("amount")).otherwise(F.col("amount")).cast("decimal(5,2)"))
    before["rental"] = tables["rental"].filter("rental_id % 11 <> 0")
    after["rental"] = tables["rental"].filter("rental_id % 13 <> 0")
    before["inventory"] = tables["inventory"].withColumn("store_id", F.when(F.col("inventory_id") % 3 == 0, 1).otherwise(F.col("store_id")).cast("bigint"))
    after["film_category"] = tables["film_category"].filter("film_id % 4 <> 0")
    after["category"] = tables["category"].withColumn("name", F.when(F.col("category_id") == 3, "New").otherwise(F.col("name")))
    old, new = FrameTables(spark, before), FrameTables(spark, after)
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/totals"
    changes.store_totals(old, ledger)
    changes.apply_changes(old, new, ledger, "week-1")
    changes.apply_changes(old, new, ledger, "week-1")  # delivered twice
    found = {(r.store_id, r.category): (r.revenue_before, r.revenue_after) for r in changes.read_totals(new, ledger, "week-1").collect()}
    full = [{(r.store_id, r.category): r.revenue for r in changes._totals(changes.revenue_inputs(t)).collect()} for t in (old, new)]
    assert found == {k: tuple(f.get(k, Decimal(0)) for f in full) for k in full[0].keys() | full[1].keys()}


def test_price_versions(spark):
    """Three exports of three films, made up for the test."""
    def films(*rows):
        return spark.createDataFrame([(i, Decimal(rate), days) for i, rate, days in rows], "film_id long, rental_rate decimal(4,2), rental_duration smallint")

    base, first, second, third = tempfile.mkdtemp(prefix="history-"), *[dt.datetime(2020, m, 1) for m in (1, 2, 3)]
    h = history.add_export(None, films((1, "1.00", 3), (2, "2.00", 3), (3, "3.00", 3)), first, f"{base}/1")
    h = history.add_export(h, films((1, "1.00", 3), (3, "3.00", 4)), second, f"{base}/2")
    last = films((1, "1.00", 3), (2, "2.00", 3), (3, "3.00", 4))
    h = history.add_export(h, last, third, f"{base}/3")
    want = {(1, first, None, 3), (2, first, second, 3), (2, third, None, 3), (3, first, second, 3), (3, second, None, 4)}
    assert {(r.film_id, r.valid_from, r.valid_to, r.rental_duration) for r in h.collect()} == want
    again = history.add_export(h, last, third, f"{base}/4")
    assert sorted(map(str, again.collect())) == sorted(map(str, h.collect()))
    rental = spark.createDataFrame([(1, 7, first), (2, 7, second), (3, 7, third), (4, 8, second), (5, 9, dt.datetime(2019, 1, 1))], "rental_id long, inventory_id long, rental_date timestamp_ntz")
    copies = spark.createDataFrame([(7, 3), (8, 2), (9, 1)], "inventory_id long, film_id long")
    charged = history.charge_by_version(h, FrameTables(spark, {"rental": rental, "inventory": copies}))
    assert {(r.film_id, r.valid_from): (r.rentals, r.charged) for r in charged.collect() if r.rentals} == {(3, first): (1, Decimal("3.00")), (3, second): (2, Decimal("6.00"))}
    assert charged.count() == 5


def test_range_sums_are_not_worked_out_again_for_the_rows(spark):
    a = spark.range(500).selectExpr("id", "id AS x")
    found = compare.compare_rows(a, a.selectExpr("id", "x + 1 AS x"), ("id",), "t", width=1)
    assert found.count() == 500
    assert "xxhash64" not in found._jdf.queryExecution().optimizedPlan().toString()
