"""Co-star graph reports: pairs, components, separation, centrality, similar casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import bipartite_bfs, bipartite_components, pagerank, pair_members
from reelhouse.operators.topk import top_k_per_group
from reelhouse.sources.tables import Tables


def _cast_links(t: Tables) -> DataFrame:
    return t["film_actor"].select("actor_id", "film_id").distinct()


def costar_pairs(t: Tables, min_films: int = 2) -> DataFrame:
    """Actor pairs (smaller id first) sharing at least ``min_films`` films."""
    pairs = pair_members(_cast_links(t), "film_id", "actor_id").filter(F.col("a") < F.col("b"))
    return (
        pairs.groupBy(F.col("a").alias("actor_a"), F.col("b").alias("actor_b"))
        .agg(F.countDistinct("film_id").alias("films"))
        .filter(F.col("films") >= min_films)
    )


COSTAR_PAIRS_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(DISTINCT a.film_id) AS films
FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(DISTINCT a.film_id) >= 2
"""


def actor_costar_components(t: Tables) -> DataFrame:
    """Each actor (from actor or film_actor) with the least actor_id of its component."""
    comps = bipartite_components(
        _cast_links(t), "actor_id", "film_id", nodes=t["actor"].select("actor_id")
    )
    return comps.select("actor_id", F.col("component").alias("component_id"))


def actor_separation_degrees(t: Tables, source: int | None = None) -> DataFrame:
    """Fewest shared-film links from ``source`` (default: least actor with a film) to each actor."""
    links = _cast_links(t)
    if source is None:
        row = links.agg(F.min("actor_id")).first()
        source = row[0] if row else None
        if source is None:
            return t.spark.createDataFrame([], "actor_id bigint, degree int")
    return bipartite_bfs(links, "actor_id", "film_id", int(source))


def actor_centrality(t: Tables, damping: float = 0.85) -> DataFrame:
    """PageRank of actors on the co-star graph (one edge per co-star pair)."""
    pairs = pair_members(_cast_links(t), "film_id", "actor_id")
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    ranks = pagerank(edges, damping=damping)
    return ranks.select(F.col("node").alias("actor_id"), "rank")


def similar_films_by_cast(t: Tables, n: int = 5) -> DataFrame:
    """Per film, the ``n`` films with the highest cast Jaccard similarity (ties by film_id)."""
    links = _cast_links(t)
    sizes = links.groupBy("film_id").agg(F.count(F.lit(1)).alias("size"))
    shared = (
        pair_members(links, "actor_id", "film_id")
        .groupBy(F.col("a").alias("film_id"), F.col("b").alias("other_film_id"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    scored = (
        shared.join(sizes, "film_id")
        .join(sizes.select(F.col("film_id").alias("other_film_id"), F.col("size").alias("osize")), "other_film_id")
        .select(
            "film_id",
            "other_film_id",
            (F.col("shared") / (F.col("size") + F.col("osize") - F.col("shared"))).alias("similarity"),
        )
    )
    ranked = top_k_per_group(
        scored, ["film_id"], [F.desc("similarity"), F.asc("other_film_id")], n, split_col="other_film_id"
    )
    return ranked.select("film_id", F.col("rank").cast("int").alias("rank"), "other_film_id", "similarity")


SIMILAR_FILMS_BY_CAST_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
     s AS (SELECT film_id, count(*) AS size FROM fa GROUP BY 1),
     p AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared
           FROM fa a JOIN fa b ON a.actor_id = b.actor_id AND a.film_id <> b.film_id GROUP BY 1, 2),
     j AS (SELECT p.film_id, p.other_film_id, p.shared::DOUBLE / (s1.size + s2.size - p.shared) AS similarity
           FROM p JOIN s s1 ON s1.film_id = p.film_id JOIN s s2 ON s2.film_id = p.other_film_id),
     k AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id) AS rank FROM j)
SELECT film_id, rank::INT AS rank, other_film_id, similarity FROM k WHERE rank <= 5
"""


# Reference SQL by transitive closure; practical for small casts only.
ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
edges AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id),
reach(src, dst) AS (SELECT src, dst FROM edges
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
nodes AS (SELECT actor_id FROM actor UNION SELECT actor_id FROM film_actor)
SELECT n.actor_id, LEAST(n.actor_id, COALESCE(min(r.dst), n.actor_id)) AS component_id
FROM nodes n LEFT JOIN reach r ON r.src = n.actor_id GROUP BY n.actor_id
"""

ACTOR_SEPARATION_DEGREES_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
edges AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b
          ON a.film_id = b.film_id AND a.actor_id <> b.actor_id),
bfs(actor_id, degree) AS (SELECT min(actor_id), 0 FROM fa
                          UNION SELECT e.dst, b.degree + 1 FROM bfs b JOIN edges e ON e.src = b.actor_id
                          WHERE b.degree < (SELECT count(DISTINCT actor_id) FROM fa))
SELECT actor_id, min(degree)::INT AS degree FROM bfs GROUP BY actor_id
"""
