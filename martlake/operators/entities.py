"""Business entities derived from conformed rows.

Conformed tables may repeat an order, a customer or a seller over several
rows.  Reports resolve them first: an order is one ``order_id`` with its
earliest purchase time, latest delivery and estimate and smallest
customer id; a customer maps to one person (the smallest
``customer_unique_id``) and one state.  Every resolution is a single
``groupBy`` with map-side partial aggregation, so repeated keys cost no
more than distinct ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.casts import utc_wall_clock
from martlake.functions.text import normalize_zip
from martlake.operators.joins import bounded_broadcast


def order_entities(orders: DataFrame) -> DataFrame:
    """One row per order with a purchase time.

    Columns: order_id, customer_id (smallest), purchase_time (earliest),
    approved (earliest), carrier_time (earliest), delivered (latest),
    estimated (latest).  Orders without any purchase time are left out.
    """
    return (orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_purchase_timestamp").alias("purchase_time"),
        F.min("order_approved_at").alias("approved"),
        F.min("order_delivered_carrier_date").alias("carrier_time"),
        F.max("order_delivered_customer_date").alias("delivered"),
        F.max("order_estimated_delivery_date").alias("estimated"),
    ).filter(F.col("purchase_time").isNotNull()))


def known_children(children: DataFrame, orders: DataFrame) -> DataFrame:
    """Child rows whose order_id names a known order (semi-join)."""
    return children.join(orders.select("order_id"), "order_id", "left_semi")


def customer_profiles(customers: DataFrame) -> DataFrame:
    """One row per customer_id: person (smallest unique id), state, city and
    normalised zip prefix, each the smallest non-NULL value over its rows."""
    return customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("person"),
        F.min("customer_state").alias("customer_state"),
        F.min("customer_city").alias("customer_city"),
        F.min(normalize_zip("customer_zip_code_prefix")).alias("zip_prefix"),
    )


def seller_profiles(sellers: DataFrame) -> DataFrame:
    """One row per seller_id: smallest non-NULL state and normalised zip."""
    return sellers.groupBy("seller_id").agg(
        F.min("seller_state").alias("seller_state"),
        F.min(normalize_zip("seller_zip_code_prefix")).alias("zip_prefix"),
    )


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order entities that map to a person, with the person attached."""
    people = customer_profiles(customers).filter(F.col("person").isNotNull())
    return order_entities(orders).join(people.select("customer_id", "person"),
                                       "customer_id", "inner")


def month_start(ts: Column | str) -> Column:
    """First day (a date) of the UTC month of a timestamp."""
    return F.trunc(F.to_date(utc_wall_clock(ts)), "month")


def utc_date(ts: Column | str) -> Column:
    return F.to_date(utc_wall_clock(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """(later − earlier) in fractional seconds."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return seconds_between(later, earlier) / F.lit(86_400.0)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    return seconds_between(later, earlier) / F.lit(3_600.0)


def category_lookup(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product_id: its report category.

    A product's category is the smallest non-NULL category name over its
    rows, shown by the smallest English name with exactly that key, else by
    the category name itself.
    """
    cats = products.groupBy("product_id").agg(
        F.min("product_category_name").alias("product_category_name"))
    english = bounded_broadcast(translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english")))
    return (cats.join(english, "product_category_name", "left")
            .select("product_id",
                    F.coalesce("english", "product_category_name").alias("category")))
