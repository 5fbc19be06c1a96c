"""Graph jobs against brute-force answers on small made-up baskets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from martlake.operators import graphs
from martlake.operators.graphs import basket_pagerank, connected_components
from martlake.plans.baskets import pair_counts


def _baskets(seed: int = 3, n: int = 60, big: int = 12):
    """Made-up baskets: many small ones, repeated pairs, and a few big ones."""
    rnd = random.Random(seed)
    items = [f"p{i:02d}" for i in range(40)]
    out = []
    for b in range(n):
        size = rnd.choice([1, 2, 2, 3, 4])
        out += [(f"o{b}", it) for it in rnd.sample(items, size)]
    for b in range(3):  # baskets larger than the light-basket bound below
        out += [(f"big{b}", it) for it in rnd.sample(items, big)]
    return sorted(set(out))


def _brute_pairs(rows, min_baskets=2):
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_baskets}


def test_pair_counts_exact_with_heavy_baskets(spark):
    rows = _baskets()
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r.orders for r in pair_counts(df, block=5).collect()}
    assert got == _brute_pairs(rows)
    got_whole = {(r.product_a, r.product_b): r.orders for r in pair_counts(df).collect()}
    assert got_whole == _brute_pairs(rows)
    once = {(r.product_a, r.product_b): r.orders for r in pair_counts(df, 1, block=5).collect()}
    assert once == _brute_pairs(rows, 1)


def _brute_pagerank(rows, d=0.85):
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    baskets = {k: v for k, v in baskets.items() if len(v) >= 2}
    nodes = sorted({p for v in baskets.values() for p in v})
    idx = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for items in baskets.values():
        for a, b in itertools.permutations(items, 2):
            w[idx[a], idx[b]] += 1
    transition = w / w.sum(axis=1, keepdims=True)
    m = len(nodes)
    rank = np.linalg.solve(np.eye(m) - d * transition.T, np.full(m, (1 - d) / m))
    return dict(zip(nodes, rank))


def test_basket_pagerank_is_the_fixed_point(spark):
    rows = _baskets(seed=11)
    df = spark.createDataFrame(rows, "basket string, item string")
    got = {r.item: r.rank for r in basket_pagerank(df).collect()}
    want = _brute_pagerank(rows)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-10 * max(1.0, v) + 1e-12, k


def test_ranks_are_not_broadcast(spark):
    """Every round would send them all through one process."""
    df = spark.createDataFrame(_baskets(seed=5), "basket string, item string")
    calls = []

    def watched(frame, purpose):
        calls.append(frame._jdf.queryExecution().executedPlan().toString())
        return stored(frame, purpose)

    stored, graphs.stored_copy = graphs.stored_copy, watched
    try:
        basket_pagerank(df).collect()
    finally:
        graphs.stored_copy = stored
    rounds = [plan for plan in calls if "_old" in plan]
    assert 3 <= len(rounds) <= 60
    assert not any("Broadcast" in plan for plan in rounds)


def test_connected_components_smallest_name(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("x", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "d", "x": "d", "f": "f"}


def test_long_chain_is_one_component(spark, monkeypatch):
    """Also: what the planner expects of a step stays within what its files hold."""
    sizes, stored = [], graphs.stored_copy

    def watched(df, purpose):
        out = stored(df, purpose)
        sizes.append(int(str(out._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())))
        return out

    monkeypatch.setattr(graphs, "stored_copy", watched)
    n = 3000
    df = spark.range(n).selectExpr("id * 7919 % 3000 AS src", "(id + 1) % 3000 * 7919 % 3000 AS dst")
    got = connected_components(df.filter("src <> 0 OR dst <> 0")).select("component").distinct().collect()
    assert [r.component for r in got] == [0]
    assert max(sizes) < 1_000_000


def test_star_and_null_edges(spark):
    rows = [(5, i) for i in range(6, 500)] + [(None, 3), (600, 600), (601, 600)]
    df = spark.createDataFrame(rows, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 5 for i in range(5, 500)}, 600: 600, 601: 600}


def test_edges_that_differ_when_worked_out_again(spark):
    def linked(rows):
        for batch in rows:  # any tree of the same nodes, as tasks may give that read their input in another order
            nodes = random.SystemRandom().sample(range(50), 50)
            yield pa.record_batch([pa.array(nodes[1:]), pa.array([random.choice(nodes[:i]) for i in range(1, 50)])], names=["src", "dst"])

    edges = spark.range(1, numPartitions=1).mapInArrow(linked, "src long, dst long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(50)}
