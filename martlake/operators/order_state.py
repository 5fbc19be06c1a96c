"""Current state of each order from rows that repeat an order in several states.

Extracts may deliver an order again in an older state (shipped, without a
delivery date) after its current row.  The current state is the row that has
progressed furthest: the highest status rank, then the latest delivery,
carrier, approval and purchase times.  Picking it is a ``max`` over a struct
per order, which Spark combines map-side and keeps as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.text import normalize_status

# Status progression, earliest first; unknown statuses rank lowest.
STATUS_ORDER = ("created", "approved", "invoiced", "processing", "shipped", "delivered",
                "unavailable", "canceled")

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date")


def status_rank(status: Column) -> Column:
    s = normalize_status(status)
    rank = F.lit(0)
    for i, name in enumerate(STATUS_ORDER, start=1):
        rank = F.when(s == name, F.lit(i)).otherwise(rank)
    return rank


def progress_key(df: DataFrame, *before_row: Column) -> Column:
    """Sort key of how far a row has progressed; larger is more current.

    Equally progressed rows are told apart by ``before_row``, then by their
    values.
    """
    return F.struct(
        status_rank(F.col("order_status")).alias("rank"),
        F.col("order_delivered_customer_date").isNotNull().alias("has_delivered"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_delivered_carrier_date").alias("carrier"),
        F.col("order_approved_at").alias("approved"),
        F.col("order_purchase_timestamp").alias("purchase"),
        *before_row,
        F.struct(*[F.col(c) for c in df.columns if c != "order_id"]).alias("row"),
    )


def current_order_state(orders: DataFrame) -> DataFrame:
    """One row per order_id: its most progressed row, with the input's columns."""
    cols = [c for c in orders.columns if c != "order_id"]
    best = orders.groupBy("order_id").agg(F.max(progress_key(orders)).alias("_best"))
    return best.select("order_id", *[F.col(f"_best.row.{c}").alias(c) for c in cols])
