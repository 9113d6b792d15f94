"""Hard negatives against scores of all pairs; the vectors are made up for the tests."""

import math

import numpy as np
import pytest

from reelhouse.llm.hard_negatives import MultiIndex, fit_codes, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def mined(rows, every, window=(50, 95)):
    rows = [r for r in rows if None not in r and None not in r[1] and all(map(math.isfinite, r[1])) and all(abs(x) < 65536 for x in r[1])]
    vectors = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    out = []
    for anchor, _, label in rows:
        if anchor % every:
            continue
        score = lambda i: sum(a * b for a, b in zip(vectors[anchor], vectors[i]))
        ranked = sorted((-score(i), i, other == label) for i, _, other in rows if i != anchor)
        for positive, p, _ in [x for x in ranked if x[2]][:5]:
            fit = [x for x in ranked if not x[2] and window[0] * -positive <= 100 * -x[0] <= window[1] * -positive]
            out += [(anchor, p, n + 1, i, -positive, -s) for n, (s, i, _) in enumerate(fit[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Clusters with copies, and odd rows."""
    r = np.random.default_rng(2)
    centres = r.normal(size=(6, 7))
    rows = [(i, (centres[i % 6] + r.normal(size=7) * r.choice([0.05, 0.6])).astype(np.float32).tolist(), int(r.integers(4))) for i in range(700)]
    rows += [(700 + i, rows[5][1], i % 3) for i in range(40)]  # equal vectors
    rows += [(800, None, 1), (801, [1.0] * 7, None), (802, [float("nan")] * 7, 1), (803, [1.0, float("inf")], 1), (804, [None, 1.0], 1), (810, [], 1), (820, [2.0, 1.0], 1), (830, [0.0] * 7, 2)]
    rows += [(840, [70000.0] + [0.0] * 6, 1), (850, [60000.0] + [1.0] * 6, 1), (860, [-50000.0] + [1.0] * 6, 1), (870, [40000.0] + [1.0] * 6, 2)]
    return rows


@pytest.mark.parametrize("block", [100_000, 150])
def test_finds_what_comparing_all_pairs_finds(spark, vectors, block):
    frame = spark.createDataFrame(vectors, SCHEMA).selectExpr("*", "5 AS i", "6 AS scores", "7 AS vector")
    found = mine_hard_negatives(frame, every=10, rows_per_block=block)
    assert sorted(map(tuple, found.collect())) == mined(vectors, 10)


def test_cells_come_by_bound_and_the_walk_stops_early():
    r = np.random.default_rng(4)
    centres = 40 * r.normal(size=(30, 8))
    rows = np.floor(centres[r.integers(30, size=6000)] + r.normal(size=(6000, 8)))
    index = MultiIndex(np.arange(6000), np.zeros(6000, np.int64), rows, (fit_codes(rows[:500, :4]), fit_codes(rows[:500, 4:])))
    anchor = rows[:1]
    bounds = [b[0] for b in index.bounds(anchor)]
    cells = list(index.walk(*bounds))
    assert [b for b, _, _ in cells] == sorted((b for b, _, _ in cells), reverse=True)
    assert sorted(i for _, a, b in cells for i in range(a, b)) == list(range(6000))
    assert all((index.vectors[a:b] @ anchor[0]).max() <= bound for bound, a, b in cells)
    seen = []
    partner = lambda labels: seen.append(len(labels)) or labels == 0
    (score, _), = index.search(0, anchor[0], bounds, partner, [None], 5, index.vectors, at_once=100)
    assert score.tolist() == sorted(rows[1:] @ anchor[0], reverse=True)[:5]
    assert sum(seen) < 3000


def test_empty_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1)], SCHEMA)).count() == 0
