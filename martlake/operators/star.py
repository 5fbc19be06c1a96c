"""Star-schema builders: two facts and three dimensions.

All joins are left outer equi-joins on exact text keys, so unmatched rows
keep NULL attributes and repeated parent rows multiply their children, as
the published tables promise.  Only lookups (category translation, zip-prefix
coordinates, measures of products) are broadcast, and only after their size is
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.casts import product_volume
from martlake.operators.joins import bounded_broadcast
from martlake.operators.rollups import (order_item_rollup, order_payment_rollup,
                                        order_review_rollup)

ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at")
DELIVERY_TIMES = ("order_estimated_delivery_date", "order_delivered_carrier_date",
                  "order_delivered_customer_date")

FACT_ORDER_ITEMS_COLUMNS = (
    "order_id", "order_item_id", "order_status", "customer_id", "seller_id",
    "product_id", "product_weight_g", "product_volume_cm3", "price", "freight_value",
    "order_purchase_timestamp", "order_approved_at", "shipping_limit_date",
    "order_estimated_delivery_date", "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

FACT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_status", "qty_products", "qty_distinct_products",
    "qty_distinct_sellers", "ct_reviews", "avg_review_score", "ct_payment_types",
    "payment_types", "payment_installments", "order_total", "order_freight_total",
    "total_payment", "order_purchase_timestamp", "order_approved_at",
    "shipping_limit_date", "order_estimated_delivery_date",
    "order_delivered_carrier_date", "order_delivered_customer_date",
)


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item with its order's status, customer and dates; orphans stay."""
    cols = ["order_id", "order_status", "customer_id", *ORDER_TIMES, *DELIVERY_TIMES]
    return items.join(orders.select(*cols), "order_id", "left")


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item with its product's weight and volume.

    These are broadcast while products are few, so that the wide item rows
    needn't be shuffled by product.
    """
    dims = bounded_broadcast(products.select(
        "product_id", "product_weight_g",
        product_volume("product_length_cm", "product_height_cm",
                       "product_width_cm").alias("product_volume_cm3")))
    return items.join(dims, "product_id", "left")


def fact_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Item-grain fact: one row per item and matching order and product row."""
    joined = join_items_products(join_items_orders(items, orders), products)
    return joined.select(*FACT_ORDER_ITEMS_COLUMNS)


def join_orders_item_rollup(orders: DataFrame, item_rollup: DataFrame) -> DataFrame:
    return orders.join(item_rollup, "order_id", "left")


def join_orders_review_rollup(orders: DataFrame, review_rollup: DataFrame) -> DataFrame:
    return orders.join(review_rollup, "order_id", "left")


def join_orders_payment_rollup(orders: DataFrame, payment_rollup: DataFrame) -> DataFrame:
    return orders.join(payment_rollup, "order_id", "left")


def fact_orders(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                payments: DataFrame, clustered: bool = False) -> DataFrame:
    """Order-grain fact: each order row with its rolled-up children.

    Orders without children of a kind get NULL measures for that kind, counts
    included.  ``clustered`` says the inputs are bucketed on order_id.
    """
    base = orders.select("order_id", "customer_id", "order_status",
                         *ORDER_TIMES, *DELIVERY_TIMES)
    out = join_orders_item_rollup(base, order_item_rollup(items, clustered))
    out = join_orders_review_rollup(out, order_review_rollup(reviews))
    out = join_orders_payment_rollup(out, order_payment_rollup(payments))
    return out.select(*FACT_ORDERS_COLUMNS)


def _with_coordinates(left: DataFrame, zip_column: str, geolocation: DataFrame) -> DataFrame:
    geo = bounded_broadcast(geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        "geolocation_lat", "geolocation_lng"))
    return (left.join(geo, left[zip_column] == geo["_zip"], "left").drop("_zip"))


def join_customers_geo(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer once per geolocation row with the same zip text."""
    return _with_coordinates(customers, "customer_zip_code_prefix", geolocation)


def join_sellers_geo(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each seller once per geolocation row with the same zip text."""
    return _with_coordinates(sellers, "seller_zip_code_prefix", geolocation)


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    return join_customers_geo(customers, geolocation).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state", "geolocation_lat", "geolocation_lng")


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    return join_sellers_geo(sellers, geolocation).select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
        "geolocation_lat", "geolocation_lng")


def join_products_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with the English name of its category; NULL if none."""
    lookup = bounded_broadcast(translation.select(
        "product_category_name", "product_category_name_english"))
    return products.join(lookup, "product_category_name", "left")


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    return join_products_translation(products, translation).select(
        "product_id", "product_category_name", "product_category_name_english",
        "product_name_lenght", "product_description_lenght", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm")


STAR_TABLES = ("fact_order_items", "fact_orders", "dim_customer", "dim_seller",
               "dim_product")


def build_star(conformed: dict[str, DataFrame], clustered: bool = False) -> dict[str, DataFrame]:
    """The five star tables from conformed tables keyed by conform name;
    ``clustered`` says the order-keyed tables are bucketed on order_id."""
    c = conformed
    return {
        "fact_order_items": fact_order_items(c["order_items"], c["orders"], c["products"]),
        "fact_orders": fact_orders(c["orders"], c["order_items"], c["order_reviews"],
                                   c["order_payments"], clustered),
        "dim_customer": dim_customer(c["customers"], c["geolocation"]),
        "dim_seller": dim_seller(c["sellers"], c["geolocation"]),
        "dim_product": dim_product(c["products"], c["category_translation"]),
    }
