"""Ranking, order state and upserts against brute-force answers."""

from __future__ import annotations

import math
import random
import tempfile

from martlake.operators.order_state import current_order_state
from martlake.operators.ranking import exact_percentiles, value_counts_below
from martlake.plans.upserts import apply_delivery, current_orders


def test_counts_below_match_brute_force(spark):
    rnd = random.Random(5)
    # a hot group and a hot value, plus NULL as a group of its own
    rows = [("hot", float(rnd.choice([1, 1, 1, 2, 3, rnd.randint(0, 500)]))) for _ in range(3000)]
    rows += [(g, float(rnd.randint(0, 50))) for g in ("a", "b", None) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): (r.cnt, r.below, r.n) for r in value_counts_below(df, ["g"], "v", 16).collect()}
    for (g, v), (cnt, below, n) in got.items():
        values = [x for gg, x in rows if gg == g]
        assert cnt == values.count(v)
        assert below == sum(1 for x in values if x < v)
        assert n == len(values)
    assert len(got) == len({(g, v) for g, v in rows})


def test_exact_percentiles(spark):
    rnd = random.Random(9)
    rows = [(g, rnd.uniform(0, 100)) for g in ("x", "y") for _ in range(rnd.randint(50, 400))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in ("x", "y"):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g].n == n
        assert got[g].p50 == vals[math.ceil(0.5 * n) - 1]
        assert got[g].p99 == vals[math.ceil(0.99 * n) - 1]


SCHEMA = ("order_id string, customer_id string, order_status string, "
          "order_purchase_timestamp timestamp, order_approved_at timestamp, "
          "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
          "order_estimated_delivery_date timestamp")


def _orders(spark, rows):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    full = [(o, "c", s, t, t, t if s != "created" else None,
             t + dt.timedelta(days=3) if s == "delivered" else None, t) for o, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_late_older_state_never_wins(spark):
    df = _orders(spark, [("o1", "delivered"), ("o1", "shipped"), ("o2", "created"),
                         ("o2", "shipped")])
    got = {r.order_id: r.order_status for r in current_order_state(df).collect()}
    assert got == {"o1": "delivered", "o2": "shipped"}


def test_upsert_versions(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    apply_delivery(spark, root, _orders(spark, [("o1", "shipped"), ("o2", "created")]))
    apply_delivery(spark, root, _orders(spark, [("o1", "delivered"), ("o3", "created")]))
    apply_delivery(spark, root, _orders(spark, [("o1", "shipped")]))  # a late, older state
    got = {r.order_id: r.order_status for r in current_orders(spark, root).collect()}
    assert got == {"o1": "delivered", "o2": "created", "o3": "created"}


def test_dense_ranks_match_brute_force(spark):
    from martlake.operators.ranking import dense_ranks

    rnd = random.Random(5)
    # one hot group, one hot value and a group without a name
    rows = [("hot", float(rnd.randint(0, 900))) for _ in range(3000)] + [("hot", 7.0)] * 2000
    rows += [(g, float(rnd.randint(0, 9))) for g in ("a", None) for _ in range(20)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted(map(tuple, dense_ranks(df, ["g"], "v").collect()), key=repr)
    order = {g: sorted({v for gg, v in rows if gg == g and v is not None}, reverse=True) for g in {g for g, _ in rows}}
    assert got == sorted(((g, v, order[g].index(v) + 1) for g, v in rows if v is not None), key=repr)


def test_consecutive_gaps_match_brute_force(spark):
    from martlake.operators.ranking import consecutive_gaps

    rnd = random.Random(12)
    rows = [("hot", float(rnd.randint(0, 10_000))) for _ in range(2000)]
    rows += [(g, float(rnd.randint(0, 100))) for g in ("a", "b") for _ in range(rnd.randint(1, 30))]
    rows += [("one", 5.0), (None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in consecutive_gaps(df, ["g"], "v", buckets=8).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        gaps = [b - a for a, b in zip(vals, vals[1:])]
        assert got[g].n == len(vals)
        assert (got[g].lo, got[g].hi) == (vals[0], vals[-1])
        assert got[g].max_gap == (max(gaps) if gaps else None)
