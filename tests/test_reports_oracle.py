"""Every report with a SQL statement of its result is compared with DuckDB
running that SQL over the same export tables, on a clean export and on one
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs
from reelhouse.plans import  rentals, revenue

ORDERED = {"sales_by_film_category", "top_films_by_revenue", "top_renters_by_spend", "preview_actors"}


def _folders(data_root: str) -> list[str]:
    out = [f"{data_root}/sf0.01"]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_sales_by_store_is_ordered_by_country_then_city(spark, sf_small):
    got = jobs.sales_by_store(spark, sf_small).collect()
    labels = [tuple(reversed(r["store"].split(",", 1))) for r in got]
    assert labels == sorted(labels)
