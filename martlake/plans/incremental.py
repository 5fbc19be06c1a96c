"""The published order fact, kept up to date delivery by delivery.

Each numbered delivery holds any rows of orders, items, payments and reviews.
Its conformed rows are kept under its number.  Only orders that the delivery
touches are built anew, from all their rows in any delivery; all others are
taken over from the fact's last version.  A new version is written beside the
old one, and then the catalog name is pointed at it.

Every step replaces what an earlier try of the same delivery left, and rows
of a delivery count for others only once it is finished.  So a delivery that
was cut short is finished by applying it again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.quality import conform, quarantine, union_all
from martlake.operators.star import fact_orders
from martlake.plans.jobs import run_concurrently
from martlake.plans.marketplace import BY_NAME
from martlake.plans.upserts import VERSION, latest_version
from martlake.sources.storage import Lake, point_external, stored_copy, stored_schema

FACT = "fact_orders"
PARTS = ("orders", "order_items", "order_reviews", "order_payments")
DELIVERY = "delivery"


def applied_deliveries(spark: SparkSession, lake: Lake) -> set[int]:
    """Numbers of the deliveries that were finished."""
    path = lake.path("history", "applied")
    return {r[DELIVERY] for r in lake.read(spark, path).collect()} if stored_schema(spark, path, lake.fmt) else set()


def _keep(landed: DataFrame, name: str, lake: Lake, number: int) -> None:
    """Store a delivery's conformed and rejected rows of one table."""
    spec = BY_NAME[name].spec
    lake.replace(conform(landed, spec), f"{lake.path('history', name)}/{DELIVERY}={number}")
    lake.replace(quarantine(landed, spec), f"{lake.qa_path(name)}/{DELIVERY}={number}")


def apply_delivery(spark: SparkSession, lake: Lake, prefix: str, number: int, landed: Mapping[str, DataFrame]) -> DataFrame:
    """Bring ``<prefix>_fact_orders`` up to date with one delivery of landed
    rows, keyed by conform name, and return it.

    A delivery whose number was finished before changes nothing.  Rejected
    rows go to the quarantine tables, which keep the delivery's number.
    """
    name, root = f"{prefix}_{FACT}", lake.star_path(FACT)
    applied = applied_deliveries(spark, lake)
    if number in applied:
        return spark.table(name)
    run_concurrently([lambda t=t: _keep(landed[t], t, lake, number) for t in PARTS])
    # a delivery that was cut short has rows here too; they count when it is applied again
    rows = {t: lake.read(spark, lake.path("history", t)).filter(F.col(DELIVERY).isin(*applied, number)) for t in PARTS}
    touched = stored_copy(union_all([rows[t].filter(F.col(DELIVERY) == number).select("order_id") for t in PARTS]).distinct(),
                          "touched-orders")
    fact = fact_orders(*(rows[t].drop(DELIVERY).join(touched, "order_id", "left_semi") for t in PARTS))
    last, published = latest_version(spark, root)
    if published is not None:
        fact = published.join(touched, "order_id", "left_anti").unionByName(fact)
    version = f"{root}/{VERSION}={last + 1}"
    fact.write.mode("overwrite").parquet(version)
    point_external(spark, name, version)
    lake.append(spark.createDataFrame([(number,)], f"{DELIVERY} int"), lake.path("history", "applied"))
    return spark.table(name)
