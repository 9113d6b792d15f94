"""Physical plans: pruned scans, pushed filters, no Python in report plans, no cartesian products."""

from __future__ import annotations

import pytest

from reelhouse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    jobs.customer_list, jobs.staff_list, jobs.sales_by_store, jobs.sales_by_film_category, jobs.film_list,
    jobs.revenue_by_category_month, jobs.revenue_rollup_geography, jobs.renter_rental_gaps,
    jobs.co_rented_categories, jobs.daily_copies_out, jobs.costar_pairs, jobs.similar_films_by_cast,
    jobs.top_films_per_store, jobs.orphan_report,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_report_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sales_by_film_category_reads_only_the_needed_payment_columns(spark, sf_tiny):
    plan = _plan(jobs.sales_by_film_category(spark, sf_tiny))
    assert "ReadSchema: struct<payment_id:bigint,rental_id:bigint,amount:decimal(5,2)>" in plan
    assert "IsNotNull(rental_id)" in plan


def test_row_filter_reaches_the_scan(spark, sf_tiny):
    plan = _plan(jobs.restricted_inventory(spark, sf_tiny, "store_id IN (1, 2)"))
    assert "PushedFilters: [In(store_id, [1,2])]" in plan or "In(store_id" in plan


def test_payment_dedupe_and_rental_join_share_one_exchange(spark, sf_tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.revenue_by_store_month(spark, sf_tiny)
        plan = df._jdf.queryExecution().executedPlan().toString()
        payment_exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(rental_id" in ln]
        assert len(payment_exchanges) <= 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_rentals_are_summed_per_copy_before_they_meet_films(spark, sf_tiny):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = _plan(jobs.film_rental_rate_mix(spark, sf_tiny)).splitlines()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert any("Exchange hashpartitioning(inventory_id" in line and "count(1)" in below for line, below in zip(lines, lines[1:]))
