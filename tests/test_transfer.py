"""Handing over the warehouse: joins survive new ids, store databases are complete, erased people stay erased."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import privacy, rentals, transfer
from reelhouse.sources.tables import RELATIONSHIPS, TABLE_NAMES, FrameTables
from reelhouse.sources.warehouse import LoadedTables
from tests.conftest import duck_for, rows_match


@pytest.fixture(scope="module")
def tables(spark, sf_tiny):
    return LoadedTables(spark, sf_tiny)


def test_new_ids_keep_every_link(spark, tables, sf_tiny, monkeypatch):
    monkeypatch.setattr(transfer, "IDS_PER_RANGE", 100)  # several ranges
    out = tempfile.mkdtemp(prefix="ids-") + "/new"
    ids = transfer.renumber_ids(tables, out)
    assert rows_match(ids.collect(), duck_for(sf_tiny).execute(transfer.RENUMBERED_IDS_SQL).fetchall())
    new = FrameTables(spark, {n: spark.read.parquet(f"{out}/{n}") for n in TABLE_NAMES})
    for r in RELATIONSHIPS[-6:]:
        matches = [t[r.child_table].join(t[r.parent_table].select(F.col(r.parent_column).alias("k")), F.col(r.child_column) == F.col("k")).count() for t in (tables, new)]
        assert matches[0] == matches[1]
    again = transfer.renumber_ids(new, out + "-again")
    assert again.filter("old_id <> new_id").isEmpty()


def test_ranges_of_ids_are_shared_among_tasks(spark, tables, monkeypatch):
    monkeypatch.setattr(transfer, "IDS_PER_RANGE", 100)
    ids = transfer.number_ids(tables, tempfile.mkdtemp(prefix="ids-") + "/new")
    assert len(ids.inputFiles()) > len(transfer.LARGEST_ID)


def test_store_databases_are_complete(spark, tables):
    out = tempfile.mkdtemp(prefix="stores-") + "/all"
    counts = transfer.split_by_store(tables, out).collect()
    assert len(counts) == 12 * tables["store"].count()
    con = duckdb.connect()
    for n in TABLE_NAMES:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{out}/{n}/*/*.parquet', hive_partitioning = true)")
        tables[n].write.parquet(f"{out}-whole/{n}")
        con.execute(f"CREATE VIEW whole_{n} AS SELECT * FROM read_parquet('{out}-whole/{n}/*.parquet')")
        held = dict(con.execute(f"SELECT database, count(*) FROM {n} GROUP BY 1").fetchall())
        assert {r.store_id: r.rows for r in counts if r.table_name == n and r.rows} == held
    for r in RELATIONSHIPS:
        lost = con.execute(
            f"SELECT count(*) FROM {r.child_table} c WHERE {r.child_column} IN (SELECT {r.parent_column} FROM whole_{r.parent_table}) "
            f"AND NOT EXISTS (SELECT 1 FROM {r.parent_table} p WHERE p.database = c.database AND p.{r.parent_column} = c.{r.child_column})"
        ).fetchone()
        assert lost == (0,), r
    assert con.execute("SELECT count(*) FROM inventory WHERE store_id <> database").fetchone() == (0,)


def test_erasing_twice_changes_nothing(spark, tables, sf_tiny):
    out = tempfile.mkdtemp(prefix="erased-")
    first = privacy.erase_lapsed_renters(tables, f"{out}/1").collect()
    assert rows_match(first, duck_for(sf_tiny).execute(privacy.ERASED_RENTERS_SQL).fetchall())
    assert any(r.erased for r in first) and not all(r.erased for r in first)
    written = {n: spark.read.parquet(f"{out}/1/{n}").drop("erased") for n in ("renter", "address")}
    again = FrameTables(spark, {n: tables[n] for n in TABLE_NAMES} | written)
    assert rows_match(privacy.erase_lapsed_renters(again, f"{out}/2").collect(), first)


def test_sold_out_time(tables, sf_tiny):
    assert rows_match(rentals.sold_out_time(tables).collect(), duck_for(sf_tiny).execute(rentals.SOLD_OUT_TIME_SQL).fetchall())
