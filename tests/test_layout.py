"""Stored layouts: what the plans and files of the common queries leave out."""

import uuid

from pyspark.sql import functions as F

from reelhouse.plans import layout, privacy, revenue
from reelhouse.session import work_dir
from reelhouse.sources.warehouse import LoadedTables
from tests.conftest import duck_for, rows_match


def test_colocated_facts_join_without_an_exchange(spark, sf_tiny):
    db = f"facts_{uuid.uuid4().hex[:8]}"
    t = LoadedTables(spark, sf_tiny)
    found = layout.colocated_store_revenue(t, db, work_dir(spark, "facts"), buckets=4)
    assert rows_match(found.collect(), duck_for(sf_tiny).execute(revenue.STORE_REVENUE_SQL).fetchall())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables of any size
        plan = layout.colocated_payments(spark, db)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert spark.table(f"{db}.fee").count() == t["payment"].filter("rental_id IS NULL").count()


def test_a_filter_on_either_key_skips_files(spark):
    pairs = spark.range(40_000).select((F.col("id") % 200 * 7).alias("actor_id"), F.floor(F.col("id") / 200).alias("film_id"))
    stored = layout.write_crosswise(pairs, ("actor_id", "film_id"), work_dir(spark, "pairs"), files=16)
    spans = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in pairs.columns for n, f in (("a", F.min), ("b", F.max))]).collect()
    assert len(spans) == 16 and stored.count() == 40_000
    for column, values in (("actor_id", range(0, 1400, 7)), ("film_id", range(200))):
        read = [sum(s[f"a_{column}"] <= v <= s[f"b_{column}"] for s in spans) for v in values]
        assert sum(read) / len(read) < 8


def test_looking_up_another_column_skips_row_groups(spark):
    rows = spark.range(400_000).select(F.col("id").alias("payment_id"), F.xxhash64("id").alias("rental_id"))
    wanted = rows.filter("payment_id = 77777").first().rental_id
    read = []
    for lookups in ({}, {"rental_id": 400_000}):
        stored = layout.write_with_lookup(rows.coalesce(1), "payment_id", lookups, work_dir(spark, "lookup"), group_bytes=200_000)
        hit = stored.filter(F.col("rental_id") == wanted)
        assert [r.payment_id for r in hit.collect()] == [77777]
        scan = hit._jdf.queryExecution().executedPlan().collectLeaves().head()
        read.append(scan.metrics().apply("numOutputRows").value())
    assert read[1] * 3 < read[0]


def test_readers_see_their_own_rows_of_one_table(spark):
    """Readers and stores are made up for the test."""
    rows = spark.createDataFrame([(i, i % 3) for i in range(9)], "inventory_id int, store_id int")
    policies = spark.createDataFrame([("ann", 1), ("ann", 2), ("bo", None), ("bo", 1)], "user_name string, value int")
    seen = lambda who: sorted({r.store_id for r in privacy.rows_for_reader(rows, policies, reader=F.lit(who)).collect()})
    assert (seen("ann"), seen("bo"), seen("cy")) == ([1, 2], [0, 1, 2], [])
    assert privacy.rows_for_reader(rows, policies, reader=F.lit("bo")).count() == 9
    me = policies.select(F.current_user().alias("user_name"), F.lit(1).alias("value")).limit(1)
    privacy.rows_for_reader(rows, me).createOrReplaceTempView("my_inventory")
    assert spark.table("my_inventory").count() == 3
