"""Entry points: each job takes a session and the folder holding the table
exports, and returns the job's result as a DataFrame.

These are the functions a scheduler or notebook calls; the plans they wrap
take tables (or DataFrames) and can be composed freely.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import (
    audit,
    catalogue,
    derived,
    graphs,
    layout,
    models,
    popularity,
    privacy,
    rentals,
    renters,
    revenue,
    transfer,
    views,
    warehouse,
)
from reelhouse.streaming import jobs as streaming
from reelhouse.session import checkpoint_root, work_dir
from reelhouse.sources.tables import Tables
from reelhouse.sources.warehouse import LoadedTables


def customer_list(spark: SparkSession, root: str) -> DataFrame:
    """Renter directory with address, city, country and an activity note."""
    return views.customer_list(LoadedTables(spark, root))


def staff_list(spark: SparkSession, root: str) -> DataFrame:
    """Staff directory with address, city and country."""
    return views.staff_list(LoadedTables(spark, root))


def sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store owning the rented copy, ordered by country and city."""
    return views.sales_by_store(LoadedTables(spark, root))


def sales_by_film_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per film category name, highest first."""
    return views.sales_by_film_category(LoadedTables(spark, root))


def film_list(spark: SparkSession, root: str) -> DataFrame:
    """Film catalogue with category, price, rating and cast."""
    return views.film_list(LoadedTables(spark, root))


# --- catalogue -------------------------------------------------------------


def actor_info(spark: SparkSession, root: str) -> DataFrame:
    """Per actor, their films grouped by category."""
    return catalogue.actor_info(LoadedTables(spark, root))


def film_revenue_per_copy(spark: SparkSession, root: str) -> DataFrame:
    """Which films to restock or retire: revenue per copy held."""
    return revenue.film_revenue_per_copy(LoadedTables(spark, root))


def late_fee_leakage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missed late fees per store and month; the rentals behind them are written to ``out``, a new folder."""
    path = out or work_dir(spark, "missed-late-fees")
    revenue.missed_late_fees(LoadedTables(spark, root)).write.parquet(path)
    return revenue.late_fee_leakage(spark.read.parquet(path))


def preview_actors(spark: SparkSession, root: str) -> DataFrame:
    """The first five actors by id."""
    return catalogue.preview_actors(Tables(spark, root))


def count_actors(spark: SparkSession, root: str) -> DataFrame:
    """Number of actor rows."""
    return catalogue.count_actors(Tables(spark, root))


def restricted_inventory(spark: SparkSession, root: str,
                         predicate: str | None = "store_id IN (1, 2)") -> DataFrame:
    """Inventory rows passing a per-user row filter."""
    return catalogue.restricted_inventory(Tables(spark, root), predicate)


def category_film_counts(spark: SparkSession, root: str) -> DataFrame:
    """Existing films per category, empty categories included."""
    return catalogue.category_film_counts(Tables(spark, root))


def uncatalogued_films(spark: SparkSession, root: str) -> DataFrame:
    """Films lacking a category or a cast."""
    return catalogue.uncatalogued_films(Tables(spark, root))


def special_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per special feature."""
    return catalogue.special_feature_counts(Tables(spark, root))


def films_by_rating_language(spark: SparkSession, root: str) -> DataFrame:
    """Film count, mean length and mean rate per rating and language."""
    return catalogue.films_by_rating_language(Tables(spark, root))


def store_inventory_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Copies per store and category name."""
    return catalogue.store_inventory_by_category(LoadedTables(spark, root))


def clean_film(spark: SparkSession, root: str) -> DataFrame:
    """Film rows in loaded form."""
    return catalogue.clean_film(Tables(spark, root))


# --- revenue ---------------------------------------------------------------


def revenue_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and payments per store of the rented copy."""
    return revenue.revenue_by_store_month(LoadedTables(spark, root))


def store_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month: rentals, distinct renters, late-return share and revenue."""
    return revenue.store_monthly_kpis(LoadedTables(spark, root))


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per category name."""
    return revenue.revenue_by_category_month(LoadedTables(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country of the store owning the copy."""
    return revenue.revenue_by_country(LoadedTables(spark, root))


def revenue_rollup_geography(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by country, city and store with subtotals."""
    return revenue.revenue_rollup_geography(LoadedTables(spark, root))


def top_films_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten films earning most."""
    return revenue.top_films_by_revenue(LoadedTables(spark, root))


def actor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the films of each actor."""
    return revenue.actor_revenue(LoadedTables(spark, root))


def top_renters_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The twenty renters paying most."""
    return revenue.top_renters_by_spend(LoadedTables(spark, root))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day with a running total."""
    return revenue.daily_revenue_running_total(LoadedTables(spark, root))


def category_revenue_share_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Category shares of each store's revenue."""
    return revenue.category_revenue_share_by_store(LoadedTables(spark, root))


def film_rental_rate_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and revenue per price point and rating."""
    return revenue.film_rental_rate_mix(LoadedTables(spark, root))


def staff_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Payments and revenue per staff member and month."""
    return revenue.staff_revenue_by_month(LoadedTables(spark, root))


def cross_store_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken by another store's staff than the copy's store."""
    return revenue.cross_store_payments(LoadedTables(spark, root))


# --- rentals ---------------------------------------------------------------


def overdue_rentals(spark: SparkSession, root: str,
                    as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Rentals past their due date as of a time."""
    return rentals.overdue_rentals(LoadedTables(spark, root), as_of)


def unpaid_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Returned rentals without any payment."""
    return rentals.unpaid_rentals(LoadedTables(spark, root))


def payments_without_rental(spark: SparkSession, root: str) -> DataFrame:
    """Payments that no rental explains."""
    return rentals.payments_without_rental(LoadedTables(spark, root))


def rental_hold_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean loan length per category name."""
    return rentals.rental_hold_by_category(LoadedTables(spark, root))


def inventory_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Copies, rentals and rentals per copy per store."""
    return rentals.inventory_utilisation(LoadedTables(spark, root))


def idle_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies never rented."""
    return rentals.idle_copies(LoadedTables(spark, root))


def copies_in_stock(spark: SparkSession, root: str,
                    as_of: str = "2025-06-30 12:00:00") -> DataFrame:
    """Copies in and out per film and store at a time."""
    return rentals.copies_in_stock(LoadedTables(spark, root), as_of)


def sold_out_time(spark: SparkSession, root: str, start: str = "2025-01-01 00:00:00", end: str = "2026-01-01 00:00:00") -> DataFrame:
    """How often and how long each store had no copy of a film left on the shelf."""
    return rentals.sold_out_time(LoadedTables(spark, root), start, end)


def daily_copies_out(spark: SparkSession, root: str) -> DataFrame:
    """Copies out at the end of each day per store."""
    return rentals.daily_copies_out(LoadedTables(spark, root))


# --- renters ---------------------------------------------------------------


def renter_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, total paid and first/last rental per renter."""
    return renters.renter_lifetime_value(LoadedTables(spark, root))


def monthly_active_renters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct renters per store and month."""
    return renters.monthly_active_renters(LoadedTables(spark, root))


def lapsed_renters(spark: SparkSession, root: str,
                   as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Active renters without a rental in 180 days."""
    return renters.lapsed_renters(LoadedTables(spark, root), as_of)


def rentals_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rental counts by weekday and hour."""
    return renters.rentals_by_weekday_hour(LoadedTables(spark, root))


def renter_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention by first-rental cohort."""
    return renters.renter_cohort_retention(LoadedTables(spark, root))


def renter_rental_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive rentals per renter."""
    return renters.renter_rental_gaps(LoadedTables(spark, root))


def duplicate_renters(spark: SparkSession, root: str) -> DataFrame:
    """Renter accounts of the same person."""
    return renters.duplicate_renters(LoadedTables(spark, root))


def co_rented_categories(spark: SparkSession, root: str) -> DataFrame:
    """Renters per pair of category names rented."""
    return renters.co_rented_categories(LoadedTables(spark, root))


# --- audits ----------------------------------------------------------------


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references per documented relationship."""
    return audit.orphan_report(Tables(spark, root))


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking declared constraints."""
    return audit.constraint_report(Tables(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows written over a week after their event, per month."""
    return audit.late_arrival_report(Tables(spark, root))


def geography_consistency(spark: SparkSession, root: str) -> DataFrame:
    """City and country ids with conflicting names or parents."""
    return audit.geography_consistency(Tables(spark, root))


def row_count_report(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Row counts against an expected-count manifest."""
    return audit.row_count_report(Tables(spark, root), manifest)


# --- popularity ------------------------------------------------------------


def top_films_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Three most rented films per store."""
    return popularity.top_films_per_store(LoadedTables(spark, root))


def top_films_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Five most rented films per category name."""
    return popularity.top_films_per_category(LoadedTables(spark, root))


def approx_distinct_renters_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct renters per film."""
    return popularity.approx_distinct_renters_per_film(LoadedTables(spark, root))


def approx_hold_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p90 loan hours per store."""
    return popularity.approx_hold_quantiles(LoadedTables(spark, root))


def approx_top_films(spark: SparkSession, root: str) -> DataFrame:
    """Ten most rented films."""
    return popularity.approx_top_films(LoadedTables(spark, root))


def stratified_rental_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Reproducible per-store sample of rentals."""
    return popularity.stratified_rental_sample(LoadedTables(spark, root), fraction, seed)


def dedupe_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with repeated deliveries removed."""
    return popularity.dedupe_payments(LoadedTables(spark, root))


# --- co-star graph ---------------------------------------------------------


def costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Actor pairs sharing two or more films."""
    return graphs.costar_pairs(Tables(spark, root))


def actor_costar_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of actors through shared films."""
    return graphs.actor_costar_components(Tables(spark, root))


def actor_separation_degrees(spark: SparkSession, root: str, source: int | None = None) -> DataFrame:
    """Degrees of separation from one actor."""
    return graphs.actor_separation_degrees(Tables(spark, root), source)


def actor_centrality(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of actors on the co-star graph."""
    return graphs.actor_centrality(Tables(spark, root))


def similar_films_by_cast(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar films by cast overlap."""
    return graphs.similar_films_by_cast(Tables(spark, root))


# --- warehouse -------------------------------------------------------------

DEFAULT_DB = "rental"


def create_tables(spark: SparkSession, root: str, db: str = DEFAULT_DB,
                  location: str | None = None) -> DataFrame:
    """Create the warehouse database and its typed tables if missing; list their columns.

    The default location is a fixed folder below the checkpoint folder, so
    running the job again finds the tables it created before.
    """
    location = location or f"{checkpoint_root(spark)}/reelhouse/{db}.db"
    return warehouse.create_tables(spark, db, location, root=root)


def load_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the twelve exports into a typed, clustered warehouse; rows read and kept per table."""
    return warehouse.load_warehouse(spark, root, target or work_dir(spark, "warehouse"))


def snapshot_database(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """Save loaded tables with a manifest and reopen them from it."""
    return warehouse.snapshot_database(Tables(spark, root), snapshot or work_dir(spark, "snapshot"))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the five reporting views; column count per view."""
    return warehouse.register_views(LoadedTables(spark, root))


def export_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each reporting view to its own folder; rows read back per view."""
    return warehouse.export_views(LoadedTables(spark, root), out or work_dir(spark, "views"))


def write_sorted_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payments stored clustered on payment_id, read back."""
    t = LoadedTables(spark, root)
    return warehouse.write_sorted(t["payment"], out or work_dir(spark, "payment_sorted"), ["payment_id"])


def write_rentals_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rentals written one folder per month; rows read back per month."""
    t = LoadedTables(spark, root)
    return warehouse.write_rentals_by_month(t["rental"], out or work_dir(spark, "rentals_by_month"))


def quarantine_bad_rentals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rentals breaking a warehouse rule, one row per broken rule; clean rentals kept apart."""
    return warehouse.quarantine_rentals(LoadedTables(spark, root), out or work_dir(spark, "quarantine"))


# --- derived tables ----------------------------------------------------------


def build_rental_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rental with its film, categories, store, place and money in one row, written for dashboards."""
    return derived.build_rental_facts(LoadedTables(spark, root), out or work_dir(spark, "rental-facts"))


def renter_balances(spark: SparkSession, root: str, as_of: str = "2025-06-30 12:00:00", day_fee: str = "1.00") -> DataFrame:
    """What each renter owes at a given time."""
    return derived.renter_balances(LoadedTables(spark, root), as_of, Decimal(day_fee))


def split_geography(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Country and city tables restored from the addresses, with slim addresses beside them."""
    return derived.split_geography(LoadedTables(spark, root), out or work_dir(spark, "geography"))


def film_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index of the words in film titles and descriptions; search it with ``derived.find_films``."""
    return derived.film_search_index(LoadedTables(spark, root), out or work_dir(spark, "film-search"))


def merge_duplicate_renters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One account per person, holding the rentals and payments of all their accounts."""
    return derived.merge_duplicate_renters(LoadedTables(spark, root), out or work_dir(spark, "merged-renters"))


def enforce_relationships(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The part of the warehouse in which all references hold, with the other rows set aside; counts per table."""
    return derived.enforce_relationships(Tables(spark, root), out or work_dir(spark, "consistent"))


def colocated_store_revenue(spark: SparkSession, root: str, db: str | None = None, location: str | None = None, buckets: int = 16) -> DataFrame:
    """Revenue per store from payments and rentals stored in equal buckets, which join without a shuffle."""
    location = location or work_dir(spark, "colocated")
    return layout.colocated_store_revenue(LoadedTables(spark, root), db or "facts_" + location.rsplit("-", 1)[1], location, buckets)


def write_crosswise_cast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cast table stored so that looking up an actor or a film skips most files."""
    return layout.write_crosswise(LoadedTables(spark, root)["film_actor"], ("actor_id", "film_id"), out or work_dir(spark, "cast"))


def erase_lapsed_renters(spark: SparkSession, root: str, out: str | None = None, as_of: str = "2026-01-01 00:00:00", keep_days: int = 365) -> DataFrame:
    """Renter and address tables without the personal data of renters who left long ago."""
    return privacy.erase_lapsed_renters(LoadedTables(spark, root), out or work_dir(spark, "erased"), as_of, keep_days)


def renumber_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The warehouse with short ids, and which new id each old one became."""
    return transfer.renumber_ids(LoadedTables(spark, root), out or work_dir(spark, "renumbered"))


def split_by_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A self-contained database for every store; rows per store and table."""
    return transfer.split_by_store(LoadedTables(spark, root), out or work_dir(spark, "stores"))


# --- models ----------------------------------------------------------------


def renter_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Behaviour segments of renters (k-means on frequency, spend, loan length)."""
    return models.renter_segments(LoadedTables(spark, root), k)


def film_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Unrented films recommended to each renter (implicit ALS)."""
    return models.film_recommendations(LoadedTables(spark, root), n)


def late_return_model(spark: SparkSession, root: str,
                      split_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Late-return probabilities for rentals after a time, trained on earlier returns."""
    return models.late_return_model(LoadedTables(spark, root), split_at)


def rental_demand_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Daily rentals per store forecast for the coming weeks."""
    return models.rental_demand_forecast(LoadedTables(spark, root), horizon_days)


# --- streaming -------------------------------------------------------------


def stream_dedupe_payments(spark: SparkSession, source: str, checkpoint: str, out: str) -> DataFrame:
    """Each payment delivered once to ``out`` from a folder of arriving payment files."""
    return streaming.stream_dedupe_payments(spark, source, checkpoint, out)
