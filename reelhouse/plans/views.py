"""The five reporting views: customer and staff directories, sales by store,
sales by film category and the film catalogue with its cast.

Each view is a lazy DataFrame over the loaded tables, so filters a caller adds
are pushed into the Parquet scans. Aggregating views sum per store or film
first and only then join the labels, so the label joins see one row per
group instead of one per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import concat_label, flag_label, full_name
from reelhouse.operators.attribution import film_category_names, paid_copies
from reelhouse.operators.relational import (
    group_concat,
    inner_join,
    project_alias,
    sort_by_keys,
    sort_by_measure,
    sum_by,
    with_geography,
    with_manager,
)
from reelhouse.sources.warehouse import LoadedTables

SALES_TYPE = "decimal(15,2)"

VIEW_NAMES = (
    "customer_list",
    "staff_list",
    "sales_by_store",
    "sales_by_film_category",
    "film_list",
)


def customer_list(t: LoadedTables) -> DataFrame:
    """Renter directory; inactive renters are kept and labelled '' in notes."""
    rows = with_geography(t["renter"], t["address"])
    return project_alias(
        rows,
        {
            "ID": "renter_id",
            "name": full_name(),
            "address": "address",
            "zip code": "postal_code",
            "phone": "phone",
            "city": "city",
            "country": "country",
            "notes": flag_label("active", "active", ""),
            "SID": "store_id",
        },
    )


CUSTOMER_LIST_SQL = """
SELECT r.renter_id AS "ID", r.first_name || ' ' || r.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, a.city, a.country,
       CASE WHEN r.active <> 0 THEN 'active' ELSE '' END AS notes, r.store_id AS "SID"
FROM renter r JOIN address a ON r.address_id = a.address_id
"""


def staff_list(t: LoadedTables) -> DataFrame:
    """Staff directory, active or not."""
    rows = with_geography(t["staff"], t["address"])
    return project_alias(
        rows,
        {
            "ID": "staff_id",
            "name": full_name(),
            "address": "address",
            "zip code": "postal_code",
            "phone": "phone",
            "city": "city",
            "country": "country",
            "SID": "store_id",
        },
    )


STAFF_LIST_SQL = """
SELECT s.staff_id AS "ID", s.first_name || ' ' || s.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, a.city, a.country, s.store_id AS "SID"
FROM staff s JOIN address a ON s.address_id = a.address_id
"""


def sales_by_store(t: LoadedTables) -> DataFrame:
    """Revenue per store owning the rented copy, labelled 'city,country' and by manager.

    Sums per store_id first, then looks up the store, its address and its
    manager; stores without sales, address or manager row drop out. Ordered
    by country, then city.
    """
    per_store = (
        paid_copies(t)
        .groupBy("store_id")
        .agg(F.sum("amount").cast(SALES_TYPE).alias("total_sales"))
    )
    store = t["store"].select("store_id", "address_id", "manager_staff_id")
    labelled = with_manager(with_geography(inner_join(per_store, store, "store_id"), t["address"], cols=("city", "country")),
                            t["staff"])
    return sort_by_keys(
        labelled.withColumn("store", concat_label("city", ",", "country")),
        ["country", "city"],
        ["store", "manager", "total_sales"],
    )


_LOADED_FACTS = """
WITH payment_l AS (SELECT DISTINCT * FROM payment),
     rental_l AS (SELECT DISTINCT * FROM rental)
"""

SALES_BY_STORE_SQL = _LOADED_FACTS + """
SELECT a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(SUM(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM payment_l p
JOIN rental_l r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN store s ON i.store_id = s.store_id
JOIN address a ON s.address_id = a.address_id
JOIN staff m ON s.manager_staff_id = m.staff_id
GROUP BY s.store_id, a.city, a.country, m.first_name, m.last_name
ORDER BY a.country, a.city
"""


def sales_by_film_category(t: LoadedTables) -> DataFrame:
    """Revenue per category name, highest first.

    A payment counts in full for each category row of its film, so totals may
    exceed revenue; same-named categories merge. Revenue is summed per film
    before the (many-to-many) category join.
    """
    per_film = (
        paid_copies(t).groupBy("film_id").agg(F.sum("amount").alias("film_sales"))
    )
    film = t["film"].select("film_id")
    per_category = (
        inner_join(inner_join(per_film, film, "film_id"), film_category_names(t), "film_id")
        .withColumnRenamed("name", "category")
    )
    return sort_by_measure(sum_by(per_category, "category", "film_sales", "total_sales"), "total_sales", ["category"])


SALES_BY_FILM_CATEGORY_SQL = _LOADED_FACTS + """
SELECT c.name AS category, CAST(SUM(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM payment_l p
JOIN rental_l r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY total_sales DESC
"""


def film_list(t: LoadedTables) -> DataFrame:
    """Catalogue: one row per film and category name, cast names sorted and joined.

    Names are collected per (film, category name) from the film's category
    rows times its cast rows, so repeats multiply as the joins do; the film
    attributes are looked up afterwards instead of being grouped on.
    """
    cast = (
        t["film_actor"]
        .select("film_id", "actor_id")
        .join(t["actor"].select("actor_id", full_name().alias("actor_name")), "actor_id")
        .select("film_id", "actor_name")
    )
    film = t["film"].select(
        F.col("film_id"),
        "title",
        "description",
        F.col("rental_rate").alias("price"),
        "length",
        "rating",
    )
    cast_lists = (
        film_category_names(t)
        .join(cast, "film_id")
        .groupBy("film_id", F.col("name").alias("category"))
        .agg(group_concat(F.col("actor_name"), ", ").alias("actors"))
    )
    return inner_join(cast_lists, film, "film_id").select(
        F.col("film_id").alias("FID"),
        "title",
        "description",
        "category",
        "price",
        "length",
        "rating",
        "actors",
    )


FILM_LIST_SQL = """
SELECT f.film_id AS "FID", f.title, f.description, c.name AS category,
       COALESCE(f.rental_rate, 4.99)::DECIMAL(4,2) AS price, f.length,
       COALESCE(f.rating, 'G') AS rating,
       string_agg(a.first_name || ' ' || a.last_name, ', '
                  ORDER BY a.first_name || ' ' || a.last_name) AS actors
FROM category c
JOIN film_category fc ON c.category_id = fc.category_id
JOIN film f ON fc.film_id = f.film_id
JOIN film_actor fa ON f.film_id = fa.film_id
JOIN actor a ON fa.actor_id = a.actor_id
GROUP BY f.film_id, f.title, f.description, c.name, f.rental_rate, f.length, f.rating
"""

VIEW_BUILDERS = {
    "customer_list": customer_list,
    "staff_list": staff_list,
    "sales_by_store": sales_by_store,
    "sales_by_film_category": sales_by_film_category,
    "film_list": film_list,
}
