"""Derived tables: search index, merged renters and consistent references, against plain versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import regex

from reelhouse.sources import warehouse
from reelhouse import jobs
from reelhouse.plans import derived
from reelhouse.sources import store
from reelhouse.sources.tables import RELATIONSHIPS, TABLE_NAMES, TABLES, FrameTables
from reelhouse.sources.warehouse import LoadedTables

from .test_view_edge_cases import T0, _address, _frames


def _words(text):
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", text or "").lower()))


def test_search_index_counts_every_word(spark, sf_tiny, tmp_path):
    films = spark.read.parquet(f"{sf_tiny}/film.parquet").collect()
    want = {}
    for f in films:
        title, description = _words(f.title), _words(f.description)
        want |= {(w, f.film_id): (title[w], description[w]) for w in title | description}
    index = jobs.film_search_index(spark, sf_tiny, str(tmp_path))
    assert {(r.word, r.film_id): (r.title_hits, r.description_hits) for r in index.collect()} == want
    asked = list(_words(films[0].title))[:2]
    found = {r.film_id for r in derived.find_films(index, [w.upper() for w in asked]).collect()}
    assert found == {f.film_id for f in films if all((w, f.film_id) in want for w in asked)}


def test_merged_renters_keep_all_rentals_and_payments(spark, sf_small, tmp_path):
    people, owner = defaultdict(list), {}
    fold = lambda v: " ".join(unicodedata.normalize("NFKC", v).casefold().split())
    for r in spark.read.parquet(f"{sf_small}/renter.parquet").collect():
        people[r.address_id, fold(r.first_name), fold(r.last_name)].append(r.renter_id)
    for ids in people.values():
        owner |= dict.fromkeys(ids, min(ids))
    tables = {n: spark.read.parquet(f"{sf_small}/{n}.parquet").distinct().collect() for n in ("rental", "payment")}
    rentals = Counter(owner.get(r.renter_id) for r in tables["rental"])
    payments, paid = Counter(), Counter()
    for p in tables["payment"]:
        payments[owner.get(p.renter_id)] += 1
        paid[owner.get(p.renter_id)] += p.amount
    want = {i: (n, rentals[i], payments[i], paid[i]) for i, n in Counter(owner.values()).items()}
    assert any(n > 1 for n, *_ in want.values())
    found = jobs.merge_duplicate_renters(spark, sf_small, str(tmp_path)).collect()
    assert {r.renter_id: tuple(r[1:]) for r in found} == want and len(found) == len(want)
    merged = {n: store.read_table(spark, f"{tmp_path}/{n}") for n in ("renter", "rental", "payment")}
    assert merged["rental"].count() == len(tables["rental"])
    again = derived.merge_duplicate_renters(LoadedTables(spark, "", raw=FrameTables(spark, merged)), f"{tmp_path}/again")
    assert {r.accounts for r in again.collect()} == {1}


def test_rows_that_depend_on_a_missing_one_are_set_aside(spark, tmp_path):
    """Store 1 loses its manager, whose own store 2 has none; store 3 and its manager need only each other."""
    one = Decimal(1)
    staff = lambda i, store_id: (i, "A", "B", 10, None, None, store_id, 1, "a", None, T0)
    t = _frames(
        spark,
        address=[_address(10, "X", "Y")],
        store=[(1, 11, 10, T0), (2, 99, 10, T0), (3, 13, 10, T0)],
        staff=[staff(11, 2), staff(13, 3)],
        renter=[(1, 1, "A", "B", None, 10, 1, T0, T0), (3, 3, "C", "D", None, 10, 1, T0, T0)],
        payment=[(1, 3, 13, None, one, T0, T0), (1, 3, 13, None, one, T0, T0), (2, 1, 13, None, one, T0, T0), (3, 3, 13, 7, one, T0, T0)],
    )
    found = {r.table_name: tuple(r[1:]) for r in derived.enforce_relationships(t.raw, str(tmp_path)).collect()}
    assert found == {n: (0, 0, 0) for n in TABLE_NAMES} | {
        "address": (1, 1, 0), "store": (3, 1, 2), "staff": (2, 1, 1), "renter": (2, 1, 1), "payment": (3, 1, 2)
    }
    read = lambda n: spark.read.schema(TABLES[n].raw_schema.add("kept", "boolean")).parquet(f"{tmp_path}/{n}").where("kept").drop("kept")
    kept = FrameTables(spark, {n: read(n) for n in TABLE_NAMES})
    again = derived.enforce_relationships(kept, f"{tmp_path}/again").collect()
    assert sum(r.rows_set_aside for r in again) == 0 and sum(r.rows_kept for r in again) == 5


def test_tables_come_after_those_they_refer_to():
    place = derived.REFERENCE_ORDER.index
    assert sorted(derived.REFERENCE_ORDER) == sorted(TABLE_NAMES)
    for r in RELATIONSHIPS:
        assert {r.child_table, r.parent_table} == set(derived.MUTUAL) or place(r.parent_table) < place(r.child_table)


def test_larger_rentals_are_shared_by_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(warehouse, "BYTES_PER_TASK", 20_000)
    t = warehouse.LoadedTables(spark, sf_small)
    tasks = {df.rdd.getNumPartitions() for df in (t.rentals_by_id(), t.payments_by_rental())}
    assert len(tasks) == 1 and tasks.pop() > 20
