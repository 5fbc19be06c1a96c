"""Where orders lose time, by stage and by seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.entities import days_between, hours_between, month_start
from martlake.operators.ranking import exact_percentiles, value_counts_below
from martlake.plans.context import Marketplace

# Each stage with the times at which it begins and ends.
STAGES = {"approval": ("purchase_time", "approved"), "handling": ("approved", "carrier_time"),
          "transit": ("carrier_time", "delivered")}


def seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: orders, those delivered late, by how many days on average,
    and the seller's rank by the share of late ones, 1 for the smallest."""
    m = Marketplace(spark, raw_dir)
    orders = m.order_entities.select("order_id", "delivered", "estimated")
    late = F.col("delivered") > F.col("estimated")
    sellers = (m.items.select("seller_id", "order_id").distinct().join(orders, "order_id").groupBy("seller_id")
               .agg(F.count(F.lit(1)).alias("orders"), F.count(late).alias("delivered_orders"), F.count_if(late).alias("late_orders"),
                    F.avg(F.when(late, days_between("delivered", "estimated"))).alias("avg_days_late"))
               .withColumn("late_share", F.try_divide("late_orders", "delivered_orders")))
    ranks = (value_counts_below(sellers.select("late_share").filter("late_share IS NOT NULL"), [], "late_share")
             .select("late_share", (F.col("below") + 1).alias("delivery_rank")))
    return (sellers.join(ranks, "late_share", "left")
            .select("seller_id", "orders", "delivered_orders", "late_orders", "late_share", "avg_days_late", "delivery_rank"))


def fulfilment_stage_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month and stage: orders that went through the stage, those
    whose times are reversed, and the median and 90th percentile of the
    others' hours."""
    stages = F.array(*(F.struct(F.lit(stage).alias("stage"), hours_between(end, start).alias("hours"))
                       for stage, (start, end) in STAGES.items()))
    times = (Marketplace(spark, raw_dir).order_entities
             .select(month_start("purchase_time").alias("month"), F.inline(stages)))
    counts = times.groupBy("month", "stage").agg(F.count("hours").alias("orders"), F.count_if(F.col("hours") < 0).alias("reversed"))
    usual = exact_percentiles(times.filter("hours >= 0"), ["month", "stage"], "hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    return counts.join(usual.drop("n"), ["month", "stage"], "left")
