"""Catalogue reports: actors, categories, features, ratings and shelf stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import set_to_array
from reelhouse.operators.attribution import film_category_names
from reelhouse.operators.cleaning import clean_film_rows
from reelhouse.operators.relational import count_rows, preview
from reelhouse.sources.tables import Tables
from reelhouse.sources.warehouse import LoadedTables


def preview_actors(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` actors with the smallest ids, in id order (a top-k, not a sort)."""
    return preview(t["actor"], ["actor_id"], n)


PREVIEW_ACTORS_SQL = "SELECT * FROM actor ORDER BY actor_id LIMIT 5"


def count_actors(t: Tables) -> DataFrame:
    """Number of actor rows, the post-load check."""
    return count_rows(t["actor"], "actor_rows")


COUNT_ACTORS_SQL = "SELECT count(*) AS actor_rows FROM actor"


def row_filter(df: DataFrame, predicate: str | None) -> DataFrame:
    """Rows for which a configured SQL condition is true; all rows when it is empty.

    A filtered view, not access control. The condition is a Catalyst
    expression, so comparisons on plain columns reach the Parquet scan.
    """
    if predicate is None or not predicate.strip():
        return df
    return df.filter(F.expr(predicate))


def restricted_inventory(t: Tables, predicate: str | None = "store_id IN (1, 2)") -> DataFrame:
    """Inventory rows passing the per-user row filter."""
    return row_filter(t["inventory"], predicate)


RESTRICTED_INVENTORY_SQL = "SELECT * FROM inventory WHERE store_id IN (1, 2)"


def category_film_counts(t: Tables) -> DataFrame:
    """Existing films per category row; empty categories give 0."""
    fc = t["film_category"].select("category_id", "film_id")
    films = fc.join(t["film"].select("film_id"), "film_id")
    counts = films.groupBy("category_id").agg(F.countDistinct("film_id").alias("films"))
    return (
        t["category"]
        .select("category_id", "name")
        .join(counts, "category_id", "left")
        .select("category_id", "name", F.coalesce("films", F.lit(0)).alias("films"))
    )


CATEGORY_FILM_COUNTS_SQL = """
SELECT c.category_id, c.name, count(DISTINCT f.film_id) AS films
FROM category c
LEFT JOIN film_category fc ON fc.category_id = c.category_id
LEFT JOIN film f ON f.film_id = fc.film_id
GROUP BY c.category_id, c.name
"""


def uncatalogued_films(t: Tables) -> DataFrame:
    """Films without a (valid) category or without a (valid) cast member."""
    with_cat = (
        t["film_category"].select("film_id", "category_id")
        .join(t["category"].select("category_id"), "category_id", "left_semi")
        .select("film_id").distinct().withColumn("has_category", F.lit(True))
    )
    with_cast = (
        t["film_actor"].select("film_id", "actor_id")
        .join(t["actor"].select("actor_id"), "actor_id", "left_semi")
        .select("film_id").distinct().withColumn("has_cast", F.lit(True))
    )
    return (
        t["film"].select("film_id", "title")
        .join(with_cat, "film_id", "left")
        .join(with_cast, "film_id", "left")
        .select(
            "film_id",
            "title",
            F.coalesce("has_category", F.lit(False)).alias("has_category"),
            F.coalesce("has_cast", F.lit(False)).alias("has_cast"),
        )
        .filter(~(F.col("has_category") & F.col("has_cast")))
    )


UNCATALOGUED_FILMS_SQL = """
SELECT f.film_id, f.title,
  EXISTS (SELECT 1 FROM film_category fc JOIN category c ON fc.category_id = c.category_id
          WHERE fc.film_id = f.film_id) AS has_category,
  EXISTS (SELECT 1 FROM film_actor fa JOIN actor a ON fa.actor_id = a.actor_id
          WHERE fa.film_id = f.film_id) AS has_cast
FROM film f
WHERE NOT (has_category AND has_cast)
"""


def special_feature_counts(t: Tables) -> DataFrame:
    """Films offering each special feature, after splitting the raw SET text."""
    items = t["film"].select(
        "film_id", F.explode(set_to_array("special_features")).alias("feature")
    )
    return (
        items.filter(F.col("feature") != "")
        .groupBy("feature")
        .agg(F.countDistinct("film_id").alias("films"))
    )


SPECIAL_FEATURE_COUNTS_SQL = """
WITH items AS (
  SELECT film_id, regexp_replace(unnest(string_split(special_features, ',')),
                                 '^\\s+|\\s+$', '', 'g') AS feature
  FROM film WHERE special_features IS NOT NULL AND special_features NOT IN ('', 'NULL'))
SELECT feature, count(DISTINCT film_id) AS films FROM items WHERE feature <> '' GROUP BY feature
"""


def films_by_rating_language(t: Tables) -> DataFrame:
    """Film count, mean length and mean rental rate per rating and language."""
    film = clean_film_rows(t["film"].distinct())
    return film.groupBy("rating", "language_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg(F.col("length").cast("double")).alias("avg_length"),
        F.avg(F.col("rental_rate").cast("double")).alias("avg_rental_rate"),
    )


FILMS_BY_RATING_LANGUAGE_SQL = """
SELECT COALESCE(rating, 'G') AS rating, language_id, count(*) AS films,
       avg(length::DOUBLE) AS avg_length, avg(COALESCE(rental_rate, 4.99)::DOUBLE) AS avg_rental_rate
FROM (SELECT DISTINCT * FROM film) GROUP BY 1, 2
"""


def store_inventory_by_category(t: LoadedTables) -> DataFrame:
    """Copies per store and category name; a copy counts once per name."""
    inv = t["inventory"].select("inventory_id", "film_id", "store_id")
    names = film_category_names(t).distinct()
    return (
        inv.join(t["film"].select("film_id"), "film_id")
        .join(names, "film_id")
        .groupBy("store_id", F.col("name").alias("category"))
        .agg(F.countDistinct("inventory_id").alias("copies"))
    )


STORE_INVENTORY_BY_CATEGORY_SQL = """
SELECT i.store_id, c.name AS category, count(DISTINCT i.inventory_id) AS copies
FROM inventory i JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY i.store_id, c.name
"""


def clean_film(t: Tables) -> DataFrame:
    """Distinct raw film rows in loaded form (feature arrays, defaults filled)."""
    return clean_film_rows(t["film"].distinct())


CLEAN_FILM_SQL = r"""
SELECT film_id, title, description, release_year, language_id, original_language_id,
       COALESCE(rental_duration, 3)::SMALLINT AS rental_duration,
       COALESCE(rental_rate, 4.99)::DECIMAL(4,2) AS rental_rate, length,
       COALESCE(replacement_cost, 19.99)::DECIMAL(5,2) AS replacement_cost,
       COALESCE(rating, 'G') AS rating,
       CASE WHEN special_features IS NULL OR special_features IN ('', 'NULL') THEN []::VARCHAR[]
            ELSE list_transform(string_split(special_features, ','),
                 lambda x: regexp_replace(x, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) END
         AS special_features,
       last_update
FROM (SELECT DISTINCT * FROM film)
"""


def actor_info(t: LoadedTables) -> DataFrame:
    """Per actor one string of their films, grouped by category name: ``Action: A, B; Drama: C``."""
    films = t["film"].select("film_id", "title")
    cast = t["film_actor"].select("actor_id", "film_id").distinct().join(films, "film_id")
    # a film in two categories of one name stands there once
    named = cast.join(film_category_names(t).distinct(), "film_id")
    groups = named.groupBy("actor_id", "name").agg(F.sort_array(F.collect_list("title")).alias("titles"))
    text = F.transform(F.sort_array(F.collect_list(F.struct("name", "titles"))), lambda g: F.concat(g["name"], F.lit(": "), F.array_join(g["titles"], ", ")))
    info = groups.groupBy("actor_id").agg(F.array_join(text, "; ").alias("film_info"))
    actors = t["actor"].select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")
    return actors.withColumn("film_info", F.coalesce("film_info", F.lit("")))


ACTOR_INFO_SQL = """
WITH named AS (
    SELECT DISTINCT fa.actor_id, c.name, f.film_id, f.title
    FROM film_actor fa JOIN film f USING (film_id) JOIN film_category fc USING (film_id) JOIN category c USING (category_id)),
groups AS (SELECT actor_id, name, string_agg(title, ', ' ORDER BY title) AS titles FROM named GROUP BY ALL),
info AS (SELECT actor_id, string_agg(name || ': ' || titles, '; ' ORDER BY name) AS film_info FROM groups GROUP BY ALL)
SELECT actor_id, first_name, last_name, coalesce(film_info, '') AS film_info FROM actor LEFT JOIN info USING (actor_id)
"""
