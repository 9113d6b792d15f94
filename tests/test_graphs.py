"""Graph reports against brute-force computations on small generated casts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from itertools import combinations

import numpy as np
import pytest

from reelhouse.operators.graph import pair_members
from reelhouse.plans import graphs
from reelhouse.sources.tables import TABLES, FrameTables

T0 = dt.datetime(2020, 1, 1)


def _cast(seed: int, actors: int = 30, films: int = 25, per_film: int = 4):
    rng = random.Random(seed)
    pairs = set()
    for f in range(1, films + 1):
        for a in rng.sample(range(1, actors + 1), rng.randint(1, per_film)):
            pairs.add((a, f))
    # One hot film with a third of all rows.
    for a in range(1, actors + 1):
        pairs.add((a, 1000))
    return sorted(pairs)


def _tables(spark, pairs, extra_actors=()):
    fa = spark.createDataFrame([(a, f, T0) for a, f in pairs], TABLES["film_actor"].raw_schema)
    ids = sorted({a for a, _ in pairs} | set(extra_actors))
    actor = spark.createDataFrame([(a, "A", "B", T0) for a in ids], TABLES["actor"].raw_schema)
    return FrameTables(spark, {"film_actor": fa, "actor": actor})


def _by_film(pairs):
    cast = defaultdict(set)
    for a, f in pairs:
        cast[f].add(a)
    return cast


def test_pair_members_splits_hot_groups_without_changing_pairs(spark):
    pairs = _cast(1)
    df = spark.createDataFrame(pairs, "actor_id bigint, film_id bigint")
    plain = {tuple(r) for r in pair_members(df, "film_id", "actor_id", hot_size=10**9).collect()}
    split = {tuple(r) for r in pair_members(df, "film_id", "actor_id", hot_size=5, splits=7).collect()}
    expected = {(f, a, b) for f, cast in _by_film(pairs).items() for a in cast for b in cast if a != b}
    assert plain == split == expected


def test_costar_pairs_and_components(spark):
    pairs = [(a, f) for a, f in _cast(2) if f != 1000]
    t = _tables(spark, pairs, extra_actors=[500])
    shared = defaultdict(int)
    for cast in _by_film(pairs).values():
        for a, b in combinations(sorted(cast), 2):
            shared[(a, b)] += 1
    got = {(r["actor_a"], r["actor_b"]): r["films"] for r in graphs.costar_pairs(t).collect()}
    assert got == {k: v for k, v in shared.items() if v >= 2}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cast in _by_film(pairs).values():
        cast = sorted(cast)
        for b in cast[1:]:
            ra, rb = find(cast[0]), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {a for a, _ in pairs} | {500}
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {r["actor_id"]: r["component_id"] for r in graphs.actor_costar_components(t).collect()}
    assert got == expected


def test_separation_degrees_match_breadth_first_search(spark):
    pairs = [(a, f) for a, f in _cast(3, per_film=2) if f != 1000]
    t = _tables(spark, pairs)
    adj = defaultdict(set)
    for cast in _by_film(pairs).values():
        for a in cast:
            adj[a] |= cast - {a}
    src = min(a for a, _ in pairs)
    dist, todo = {src: 0}, deque([src])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    got = {r["actor_id"]: r["degree"] for r in graphs.actor_separation_degrees(t).collect()}
    assert got == dist


def test_pagerank_matches_the_linear_solution(spark):
    pairs = _cast(4)
    t = _tables(spark, pairs)
    adj = defaultdict(set)
    for cast in _by_film(pairs).values():
        for a in cast:
            adj[a] |= cast - {a}
    nodes = sorted(a for a in adj if adj[a])
    idx = {a: i for i, a in enumerate(nodes)}
    n, d = len(nodes), 0.85
    m = np.zeros((n, n))
    for j in nodes:
        for i in adj[j]:
            m[idx[i], idx[j]] = 1.0 / len(adj[j])
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r["actor_id"]: r["rank"] for r in graphs.actor_centrality(t).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for a in nodes:
        assert got[a] == pytest.approx(exact[idx[a]], rel=1e-6)


def test_similar_films_by_cast_top_five(spark):
    pairs = _cast(5)
    t = _tables(spark, pairs)
    cast = _by_film(pairs)
    expected = []
    for f in cast:
        scored = []
        for g in cast:
            inter = len(cast[f] & cast[g])
            if g != f and inter:
                scored.append((-(inter / len(cast[f] | cast[g])), g))
        for rank, (neg, g) in enumerate(sorted(scored)[:5], start=1):
            expected.append((f, rank, g, -neg))
    got = sorted(tuple(r) for r in graphs.similar_films_by_cast(t).collect())
    assert [g[:3] for g in got] == [e[:3] for e in sorted(expected)]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(got, sorted(expected)))
