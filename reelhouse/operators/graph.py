"""Graph algorithms on the actor-film incidence table, as iterated DataFrame joins.

Connectivity and distances walk the bipartite actor-film graph directly,
so co-star pairs are never formed for them. Where a pair list is the result
itself (co-star edges, shared-cast films), pairs are generated by a join on
the shared member in which large groups are salted across many tasks.

Iterations cut their lineage with ``DataFrame.checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root, work_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pair_members(
    df: DataFrame,
    group: str,
    member: str,
    hot_size: int = 5000,
    splits: int = 32,
) -> DataFrame:
    """Ordered pairs (a, b), a != b, of members sharing a group, with the group.

    The join is on the group key; a group with more than ``hot_size``
    members is split into ``splits`` buckets on one side and replicated on
    the other, so its pairs are produced by many tasks instead of one.
    Ordinary groups are neither split nor replicated.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    nsplit = F.when(F.col("_size") > hot_size, F.lit(splits)).otherwise(F.lit(1))
    sized = df.select(group, member).join(sizes.select(group, nsplit.alias("_n")), group)
    left = sized.select(
        group,
        F.col(member).alias("a"),
        F.pmod(F.xxhash64(F.col(member)), F.col("_n")).alias("_salt"),
    )
    right = sized.select(
        group,
        F.col(member).alias("b"),
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_salt"),
    )
    return left.join(right, [group, "_salt"]).filter(F.col("a") != F.col("b")).select(group, "a", "b")


def bipartite_components(
    links: DataFrame, node: str, hub: str, nodes: DataFrame | None = None
) -> DataFrame:
    """Connected components of nodes linked through shared hubs (films).

    Min-label propagation over the bipartite graph: each hub takes the least
    label of its nodes, each node the least label of its hubs and then the label of the
    node it is labelled with, until nothing changes. That last step doubles the reach of
    a label each time, so rounds grow with the logarithm of the longest path.
    Returns (node, component) with component the least node id.
    ``nodes`` adds nodes without links (their own component).
    """
    links = _cut(links.select(node, hub).distinct())
    all_nodes = links.select(node)
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(node))
    labels = _cut(all_nodes.distinct().withColumn("label", F.col(node)))
    while True:
        hub_label = links.join(labels, node).groupBy(hub).agg(F.min("label").alias("hl"))
        offer = links.join(hub_label, hub).groupBy(node).agg(F.min("hl").alias("offer"))
        nxt = _cut(
            labels.join(offer, node, "left")
            .select(node, F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old"))
        )
        # a popular label is one row in the join
        further = nxt.select("label").distinct().join(nxt.select(F.col(node).alias("label"), F.col("label").alias("_next")), "label")
        nxt = _cut(nxt.join(further, "label").select(node, F.col("_next").alias("label"), "_old"))
        changed = nxt.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt.drop("_old")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def bipartite_bfs(links: DataFrame, node: str, hub: str, source) -> DataFrame:
    """Hop distance from ``source`` to every reachable node through shared hubs.

    Breadth-first, one level at a time. What a level leads to lies in the level before it, in
    itself or in the next, so only the last hubs and nodes are left out, and each level is
    written once and not read again until the end. Returns (node, degree).
    """
    links = _cut(links.select(node, hub).distinct())
    spark = links.sparkSession
    levels = work_dir(spark, "levels")
    frontier = spark.createDataFrame([(source,)], [node]).select(F.col(node).cast("bigint"))
    hubs = spark.createDataFrame([], f"{hub} bigint")
    depth = 0
    while not frontier.isEmpty():
        frontier.write.parquet(f"{levels}/degree={depth}")
        depth += 1
        hubs = _cut(frontier.join(links, node).select(hub).distinct().join(hubs, hub, "left_anti"))
        frontier = _cut(hubs.join(links, hub).select(node).distinct().join(frontier, node, "left_anti"))
    return spark.read.schema(f"{node} bigint, degree int").parquet(levels)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 300,
    steps_per_check: int = 10,
) -> DataFrame:
    """PageRank on an undirected, unweighted graph given as directed pairs (src, dst).

    Every node has at least one edge, so mass is conserved. Power iteration
    runs ``steps_per_check`` steps per job; the lineage is then cut and the
    L1 change compared with ``tol``. Raises if ``max_iter`` steps do not get there.
    """
    edges = edges.select("src", "dst").distinct()
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    edges_w = _cut(edges.join(deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    nodes = _cut(edges_w.select(F.col("src").alias("node")).distinct())
    n = nodes.count()
    base = (1.0 - damping) / n
    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(0, max_iter, steps_per_check):
        last = ranks
        for _ in range(steps_per_check):
            contrib = (
                edges_w.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
            )
            ranks = nodes.join(contrib, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank")
            )
        ranks = _cut(ranks)
        # Change over the last block of steps, both sides already materialised.
        delta = (
            ranks.join(last.withColumnRenamed("rank", "_p"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("_p")))).first()[0]
        )
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"the ranks did not settle within {max_iter} steps")
