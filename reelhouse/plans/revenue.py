"""Revenue reports over payments attributed through rental and copy.

Payments count once per payment_id. Wherever labels (store, address,
category, film) are needed, revenue is first summed per store or film and
only the per-group totals are joined to the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import day_of, month_start, plus_days
from reelhouse.operators.attribution import film_category_names, paid_copies, rented_copies
from reelhouse.operators.topk import top_k
from reelhouse.sources.warehouse import LoadedTables

SUM_TYPE = "decimal(15,2)"

_FACTS = """
WITH payment_l AS (SELECT DISTINCT * FROM payment),
     rental_l AS (SELECT DISTINCT * FROM rental),
     paid AS (SELECT p.*, i.film_id, i.store_id
              FROM payment_l p JOIN rental_l r ON p.rental_id = r.rental_id
              JOIN inventory i ON r.inventory_id = i.inventory_id)
"""


def _money(c) -> F.Column:
    return F.sum(c).cast(SUM_TYPE)


def revenue_by_store_month(t: LoadedTables) -> DataFrame:
    """Monthly revenue and payment count per store owning the rented copy."""
    return (
        paid_copies(t, ("amount", "payment_date"))
        .groupBy("store_id", month_start("payment_date").alias("month"))
        .agg(_money("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )


REVENUE_BY_STORE_MONTH_SQL = _FACTS + """
SELECT store_id, date_trunc('month', payment_date)::DATE AS month,
       SUM(amount)::DECIMAL(15,2) AS revenue, count(*) AS payments
FROM paid GROUP BY 1, 2
"""


def revenue_by_category_month(t: LoadedTables) -> DataFrame:
    """Monthly revenue per category name; a payment counts for each category of its film."""
    per_film = (
        paid_copies(t, ("amount", "payment_date"))
        .groupBy("film_id", month_start("payment_date").alias("month"))
        .agg(F.sum("amount").alias("film_revenue"))
    )
    return (
        per_film.join(t["film"].select("film_id"), "film_id")
        .join(film_category_names(t), "film_id")
        .groupBy(F.col("name").alias("category"), "month")
        .agg(_money("film_revenue").alias("revenue"))
    )


REVENUE_BY_CATEGORY_MONTH_SQL = _FACTS + """
SELECT c.name AS category, date_trunc('month', p.payment_date)::DATE AS month,
       SUM(p.amount)::DECIMAL(15,2) AS revenue
FROM paid p JOIN film f ON p.film_id = f.film_id
JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
"""


def _store_totals(t: LoadedTables) -> DataFrame:
    return paid_copies(t).groupBy("store_id").agg(F.sum("amount").alias("store_revenue"))


def _store_places(t: LoadedTables) -> DataFrame:
    store = t["store"].select("store_id", "address_id")
    addr = t["address"].select("address_id", "city", "country")
    return store.join(addr, "address_id").select("store_id", "city", "country")


def revenue_by_country(t: LoadedTables) -> DataFrame:
    """Revenue per country of the store owning the rented copy."""
    return (
        _store_totals(t)
        .join(_store_places(t), "store_id")
        .groupBy("country")
        .agg(_money("store_revenue").alias("revenue"))
    )


REVENUE_BY_COUNTRY_SQL = _FACTS + """
SELECT a.country, SUM(p.amount)::DECIMAL(15,2) AS revenue
FROM paid p JOIN store s ON p.store_id = s.store_id JOIN address a ON s.address_id = a.address_id
GROUP BY 1
"""


def revenue_rollup_geography(t: LoadedTables) -> DataFrame:
    """Revenue by country, city and store with subtotals and a grand total (ROLLUP)."""
    rolled = (
        _store_totals(t)
        .join(_store_places(t), "store_id")
        .rollup("country", "city", "store_id")
        .agg(_money("store_revenue").alias("revenue"), F.grouping_id().alias("_g"))
    )
    level = (
        F.when(F.col("_g") == 0, "store")
        .when(F.col("_g") == 1, "city")
        .when(F.col("_g") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "country", "city", "store_id", "revenue")


REVENUE_ROLLUP_GEOGRAPHY_SQL = _FACTS + """
SELECT CASE grouping(a.country, a.city, p.store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       a.country, a.city, p.store_id, SUM(p.amount)::DECIMAL(15,2) AS revenue
FROM paid p JOIN store s ON p.store_id = s.store_id JOIN address a ON s.address_id = a.address_id
GROUP BY ROLLUP (a.country, a.city, p.store_id)
"""


def _film_revenue(t: LoadedTables) -> DataFrame:
    per_film = paid_copies(t).groupBy("film_id").agg(F.sum("amount").alias("film_revenue"))
    return per_film.join(t["film"].select("film_id", "title"), "film_id")


def top_films_by_revenue(t: LoadedTables, n: int = 10) -> DataFrame:
    """The ``n`` films earning most, ties by film_id."""
    films = _film_revenue(t).select(
        "film_id", "title", F.col("film_revenue").cast(SUM_TYPE).alias("revenue")
    )
    ranked = top_k(films, [F.desc("revenue"), F.asc("film_id")], n)
    return ranked.select("rank", "film_id", "title", "revenue")


TOP_FILMS_BY_REVENUE_SQL = _FACTS + """
SELECT row_number() OVER (ORDER BY SUM(p.amount) DESC, f.film_id) AS rank, f.film_id, f.title,
       SUM(p.amount)::DECIMAL(15,2) AS revenue
FROM paid p JOIN film f ON p.film_id = f.film_id GROUP BY f.film_id, f.title
ORDER BY rank LIMIT 10
"""


def actor_revenue(t: LoadedTables) -> DataFrame:
    """Revenue of each actor's films; a payment is credited to every actor of its film."""
    cast = (
        t["film_actor"].select("film_id", "actor_id")
        .join(t["actor"].select("actor_id"), "actor_id")
    )
    return (
        _film_revenue(t)
        .join(cast, "film_id")
        .groupBy("actor_id")
        .agg(_money("film_revenue").alias("revenue"))
    )


ACTOR_REVENUE_SQL = _FACTS + """
SELECT a.actor_id, SUM(p.amount)::DECIMAL(15,2) AS revenue
FROM paid p JOIN film f ON p.film_id = f.film_id JOIN film_actor fa ON fa.film_id = f.film_id
JOIN actor a ON a.actor_id = fa.actor_id GROUP BY 1
"""


def top_renters_by_spend(t: LoadedTables, n: int = 20) -> DataFrame:
    """The ``n`` renters paying most (fees included), ties by renter_id."""
    per_renter = t["payment"].groupBy("renter_id").agg(
        _money("amount").alias("total_paid"), F.count(F.lit(1)).alias("payments")
    )
    ranked = top_k(per_renter, [F.desc("total_paid"), F.asc("renter_id")], n)
    return ranked.select("rank", "renter_id", "total_paid", "payments")


TOP_RENTERS_BY_SPEND_SQL = """
SELECT row_number() OVER (ORDER BY SUM(amount) DESC, renter_id) AS rank, renter_id,
       SUM(amount)::DECIMAL(15,2) AS total_paid, count(*) AS payments
FROM (SELECT DISTINCT * FROM payment) GROUP BY renter_id ORDER BY rank LIMIT 20
"""


def daily_revenue_running_total(t: LoadedTables) -> DataFrame:
    """Revenue per day and cumulative revenue up to each day.

    The running sum is a window over the per-day totals: one row per
    calendar day, so its single ordered partition stays small at any scale.
    """
    per_day = t["payment"].groupBy(day_of("payment_date").alias("day")).agg(
        F.sum("amount").alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day",
        F.col("revenue").cast(SUM_TYPE).alias("revenue"),
        F.sum("revenue").over(w).cast(SUM_TYPE).alias("cumulative_revenue"),
    )


DAILY_REVENUE_RUNNING_TOTAL_SQL = """
SELECT day, revenue::DECIMAL(15,2) AS revenue,
       (SUM(revenue) OVER (ORDER BY day))::DECIMAL(15,2) AS cumulative_revenue
FROM (SELECT payment_date::DATE AS day, SUM(amount) AS revenue
      FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
"""


def category_revenue_share_by_store(t: LoadedTables) -> DataFrame:
    """Each category name's share of a store's category-attributed revenue."""
    per_store_film = paid_copies(t).groupBy("store_id", "film_id").agg(
        F.sum("amount").alias("r")
    )
    per_cat = (
        per_store_film.join(t["film"].select("film_id"), "film_id")
        .join(film_category_names(t), "film_id")
        .groupBy("store_id", F.col("name").alias("category"))
        .agg(_money("r").alias("revenue"))
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    share = F.when(store_total == 0, F.lit(None)).otherwise(
        F.col("revenue").cast("double") / store_total.cast("double")
    )
    return per_cat.select("store_id", "category", "revenue", share.alias("share"))


CATEGORY_REVENUE_SHARE_BY_STORE_SQL = _FACTS + """
SELECT store_id, category, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY store_id) = 0 THEN NULL
            ELSE revenue::DOUBLE / (SUM(revenue) OVER (PARTITION BY store_id))::DOUBLE END AS share
FROM (SELECT p.store_id, c.name AS category, SUM(p.amount)::DECIMAL(15,2) AS revenue
      FROM paid p JOIN film f ON p.film_id = f.film_id
      JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
      GROUP BY 1, 2)
"""


def film_rental_rate_mix(t: LoadedTables) -> DataFrame:
    """Rentals and their revenue per loaded rental_rate and rating.

    Rentals meet their payments first and are summed per copy there, so only these sums go on to copies and films.
    """
    film = t["film"].select("film_id", "rental_rate", "rating")
    paid = t.payments_by_rental().groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    per_copy = (
        t.rentals_by_id().select("rental_id", "inventory_id")
        .join(paid, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("paid"))
    )
    return (
        per_copy.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(film, "film_id")
        .groupBy("rental_rate", "rating")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        )
    )


FILM_RENTAL_RATE_MIX_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     p AS (SELECT rental_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
           WHERE rental_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(f.rental_rate, 4.99)::DECIMAL(4,2) AS rental_rate, COALESCE(f.rating, 'G') AS rating,
       count(*) AS rentals, COALESCE(SUM(p.paid), 0)::DECIMAL(15,2) AS revenue
FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
LEFT JOIN p ON p.rental_id = r.rental_id GROUP BY 1, 2
"""


def staff_revenue_by_month(t: LoadedTables) -> DataFrame:
    """Payments and revenue per staff member and month, with the staff row's store."""
    per_staff = t["payment"].groupBy("staff_id", month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), _money("amount").alias("revenue")
    )
    staff = t["staff"].select("staff_id", "store_id")
    return per_staff.join(staff, "staff_id", "left").select(
        "staff_id", "month", "store_id", "payments", "revenue"
    )


STAFF_REVENUE_BY_MONTH_SQL = """
SELECT p.staff_id, date_trunc('month', p.payment_date)::DATE AS month, s.store_id,
       count(*) AS payments, SUM(p.amount)::DECIMAL(15,2) AS revenue
FROM (SELECT DISTINCT * FROM payment) p LEFT JOIN staff s ON s.staff_id = p.staff_id
GROUP BY 1, 2, 3
"""


def cross_store_payments(t: LoadedTables) -> DataFrame:
    """Payments taken by staff of another store than the one owning the rented copy."""
    staff = t["staff"].select("staff_id", F.col("store_id").alias("staff_store_id"))
    return (
        paid_copies(t, ("staff_id",))
        .join(staff, "staff_id")
        .filter(F.col("staff_store_id") != F.col("store_id"))
        .select("payment_id", "staff_store_id", F.col("store_id").alias("copy_store_id"))
    )


CROSS_STORE_PAYMENTS_SQL = _FACTS + """
SELECT p.payment_id, s.store_id AS staff_store_id, p.store_id AS copy_store_id
FROM paid p JOIN staff s ON s.staff_id = p.staff_id WHERE s.store_id <> p.store_id
"""


STORE_REVENUE_SQL = _FACTS + """
SELECT store_id, SUM(amount)::DECIMAL(15,2) AS revenue, count(*) AS payments FROM paid GROUP BY 1
"""


def store_monthly_kpis(t: LoadedTables) -> DataFrame:
    """One row per store and month: rentals, distinct renters, late-return share and revenue.

    Rentals, renters and the late share are counted by the month a copy of
    the store was rented; a rental is late when it came back after its
    film's loan period (three days when the film has none), and the share
    is taken over the returned rentals. Revenue is the payments taken in
    the month for the store's copies. Each side is aggregated per store and
    month first, so the join only meets one row per group.
    """
    film = t.raw["film"].select(
        "film_id", F.coalesce("rental_duration", F.lit(3)).cast("int").alias("loan_days")
    )
    r = rented_copies(t, ("renter_id", "rental_date", "return_date")).join(film, "film_id")
    late = F.col("return_date") > plus_days("rental_date", F.col("loan_days"))
    loans = r.groupBy("store_id", month_start("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("renter_id").alias("renters"),
        F.count_if(F.col("return_date").isNotNull()).alias("_returned"),
        F.count_if(late).alias("_late"),
    )
    money = (
        paid_copies(t, ("amount", "payment_date"))
        .groupBy("store_id", month_start("payment_date").alias("month"))
        .agg(_money("amount").alias("revenue"))
    )
    a, b = loans.alias("a"), money.alias("b")
    joined = a.join(
        b,
        F.col("a.store_id").eqNullSafe(F.col("b.store_id")) & F.col("a.month").eqNullSafe(F.col("b.month")),
        "full",
    )
    return joined.select(
        F.coalesce("a.store_id", "b.store_id").alias("store_id"),
        F.coalesce("a.month", "b.month").alias("month"),
        F.coalesce("a.rentals", F.lit(0)).alias("rentals"),
        F.coalesce("a.renters", F.lit(0)).alias("renters"),
        (F.col("a._late") / F.when(F.col("a._returned") > 0, F.col("a._returned"))).alias("late_share"),
        F.coalesce("b.revenue", F.lit(0).cast(SUM_TYPE)).alias("revenue"),
    )


STORE_MONTHLY_KPIS_SQL = _FACTS + """,
     loans AS (SELECT i.store_id, date_trunc('month', r.rental_date)::DATE AS month,
                      count(*) AS rentals, count(DISTINCT r.renter_id) AS renters,
                      count(r.return_date) AS returned,
                      count(*) FILTER (WHERE r.return_date >
                          r.rental_date + to_days(COALESCE(f.rental_duration, 3)::INT)) AS late
               FROM rental_l r JOIN inventory i ON r.inventory_id = i.inventory_id
               JOIN film f ON f.film_id = i.film_id
               GROUP BY 1, 2),
     money AS (SELECT store_id, date_trunc('month', payment_date)::DATE AS month,
                      SUM(amount)::DECIMAL(15,2) AS revenue
               FROM paid GROUP BY 1, 2)
SELECT COALESCE(l.store_id, m.store_id) AS store_id, COALESCE(l.month, m.month) AS month,
       COALESCE(l.rentals, 0) AS rentals, COALESCE(l.renters, 0) AS renters,
       l.late / NULLIF(l.returned, 0) AS late_share,
       COALESCE(m.revenue, 0)::DECIMAL(15,2) AS revenue
FROM loans l FULL JOIN money m
  ON l.store_id IS NOT DISTINCT FROM m.store_id AND l.month IS NOT DISTINCT FROM m.month
"""


def film_revenue_per_copy(t: LoadedTables) -> DataFrame:
    """Copies, rental revenue and revenue per copy of every film, films without either included."""
    copies = t["inventory"].groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    paid = paid_copies(t).groupBy("film_id").agg(F.sum("amount").alias("revenue"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(15,2)")
    return (
        t["film"].select("film_id", "title")
        .join(copies, "film_id", "left")
        .join(paid, "film_id", "left")
        .select("film_id", "title", F.coalesce("copies", F.lit(0)).alias("copies"), revenue.alias("revenue"))
        .withColumn("revenue_per_copy", F.when(F.col("copies") > 0, F.col("revenue").cast("double") / F.col("copies")))
    )


FILM_REVENUE_PER_COPY_SQL = """
WITH paid AS (
    SELECT i.film_id, sum(p.amount) AS revenue
    FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) p
    JOIN (SELECT DISTINCT rental_id, inventory_id FROM rental) r USING (rental_id)
    JOIN inventory i USING (inventory_id) GROUP BY 1),
copies AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY 1)
SELECT film_id, title, coalesce(copies, 0) AS copies, coalesce(revenue, 0)::DECIMAL(15, 2) AS revenue,
    revenue_per_copy FROM (
    SELECT f.film_id, f.title, c.copies, p.revenue,
        CASE WHEN c.copies > 0 THEN coalesce(p.revenue, 0)::DOUBLE / c.copies END AS revenue_per_copy
    FROM film f LEFT JOIN copies c USING (film_id) LEFT JOIN paid p USING (film_id))
"""


def missed_late_fees(t: LoadedTables) -> DataFrame:
    """Rentals returned late for which no more than the film's base rate was paid, with their renter.

    The late rentals are found first, so only their payments are summed.
    """
    film = t["film"].select(
        "film_id",
        F.coalesce("rental_duration", F.lit(3)).cast("int").alias("days"),
        F.coalesce("rental_rate", F.lit(4.99).cast("decimal(4,2)")).alias("rate"),
    )
    loans = rented_copies(t, ("renter_id", "rental_date", "return_date")).join(film, "film_id")
    late = loans.withColumn("due", F.expr("rental_date + make_dt_interval(days)")).filter("return_date > due")
    paid = t["payment"].groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    return (
        late.join(paid, "rental_id", "left")
        .filter(F.coalesce("paid", F.lit(0)) <= F.col("rate"))
        .select(
            "rental_id", "renter_id", "store_id", "film_id", "return_date",
            F.expr("timestampdiff(SECOND, due, return_date) div 86400").alias("days_late"),
        )
    )


def late_fee_leakage(missed: DataFrame) -> DataFrame:
    """Missed late fees per store and month of return."""
    month = F.trunc(F.col("return_date").cast("date"), "month").alias("month")
    return missed.groupBy("store_id", month).agg(F.count(F.lit(1)).alias("rentals"), F.sum("days_late").alias("days_late"))


LATE_FEE_LEAKAGE_SQL = """
WITH loans AS (
    SELECT r.*, i.store_id, coalesce(f.rental_rate, 4.99) AS rate,
        rental_date + to_days(coalesce(f.rental_duration, 3)::INTEGER) AS due
    FROM (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental) r
    JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)),
paid AS (SELECT rental_id, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) GROUP BY 1)
SELECT store_id, date_trunc('month', return_date)::DATE AS month, count(*) AS rentals,
    sum(floor(epoch(return_date - due) / 86400))::BIGINT AS days_late
FROM loans LEFT JOIN paid USING (rental_id)
WHERE return_date > due AND coalesce(paid, 0) <= rate GROUP BY ALL
"""
