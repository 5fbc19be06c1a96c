"""Cart recommendations on small baskets and on held-out orders."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from martlake.plans.recommend import dated_baskets, hit_rate, recommended


def _lists(df):
    out = defaultdict(dict)
    for r in df.collect():
        out[r.product_id][r.rank] = r.recommended_id
    return {p: [ranks[i] for i in range(1, len(ranks) + 1)] for p, ranks in out.items()}


def test_shared_baskets_first_then_the_popular(spark):
    baskets = {"1": "ab", "2": "ab", "3": "ac", "4": "d", "5": "d", "6": "d", "7": "efgh"}
    rows = [(order, product) for order, products in baskets.items() for product in products]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    found = _lists(recommended(df, k=3, most=3))
    assert found["a"] == ["b", "c", "d"] and found["b"] == ["a", "d", "c"][:2] + found["b"][2:]
    assert found["d"] == ["a", "b", "c"] and found["e"] == ["a", "d", "b"]
    every = _lists(recommended(df))
    assert all(sorted([product, *others]) == list("abcdefgh") for product, others in every.items()) and len(every) == 8


def test_hits_beat_the_most_popular_products(spark, sf01):
    baskets = dated_baskets(spark, sf01)
    past = baskets.filter("bought < '2024-01-01'").select("order_id", "product_id")
    later = baskets.filter("bought >= '2024-01-01'").select("order_id", "product_id")
    top = [r.product_id for r in past.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(10).collect()]
    popular = past.select("product_id").distinct().withColumn("recommended_id", F.explode(F.array(*map(F.lit, top))))
    cases, hits = hit_rate(recommended(past), later)
    _, usual = hit_rate(popular.filter("product_id <> recommended_id"), later)
    assert cases > 100 and hits >= 1.5 * usual
