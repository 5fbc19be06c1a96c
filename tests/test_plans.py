"""Physical plans: key filters reach the scan, only needed columns are read,
no Python runs per row and nothing is joined as a Cartesian product."""

from __future__ import annotations

import pytest

from martlake.plans import conform as conform_plans
from martlake.plans import geo, sales, star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filter_is_pushed_to_the_scan(spark, sf0001):
    text = plan_text(conform_plans.conformed(spark, sf0001, "order_items"))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id)]" in text


def test_fact_orders_reads_only_needed_columns(spark, sf0001):
    text = plan_text(star.fact_orders(spark, sf0001))
    assert "review_comment_message" not in text
    assert "ReadSchema: struct<order_id:string,customer_id:string" in text


@pytest.mark.parametrize("build", [star.fact_orders, star.fact_order_items, star.dim_customer,
                                   sales.seller_scorecard,
                                   geo.seller_customer_distance])
def test_no_python_and_no_cartesian(spark, sf0001, build):
    text = plan_text(build(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_spark_sql_path_equals_dataframe_path(spark, sf001):
    from compare import same_rows

    via_sql = star.sql_over_views_fact_orders(spark, sf001)
    via_df = star.fact_orders(spark, sf001)
    assert via_sql.columns == via_df.columns
    ok, why = same_rows([tuple(r) for r in via_sql.collect()], [tuple(r) for r in via_df.collect()])
    assert ok, why


def test_broadcast_only_when_proven_small(spark):
    from martlake.operators.joins import bounded_broadcast, has_at_most

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert has_at_most(small, 10) and not has_at_most(big, 999)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_text(big.join(bounded_broadcast(small, max_rows=100), "k"))
        refused = plan_text(small.join(bounded_broadcast(big, max_rows=100), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in refused
