"""Star-schema jobs over a folder of raw extract tables.

The builders in ``martlake.operators.star`` take conformed frames; the
functions here feed them the conformed raw tables, and the publishing jobs
write the results as external catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import rollups, star
from martlake.operators.quality import union_all
from martlake.plans.conform import DEFAULT_PREFIX, conformed, new_lake, raw_tables
from martlake.plans.jobs import conform_job, transform_job
from martlake.sources.storage import Lake, register_external, sql_over_views
from martlake.sources.storage import catalog_query as query_catalog


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.fact_order_items(conformed(spark, raw_dir, "order_items"),
                                 conformed(spark, raw_dir, "shop_orders"),
                                 conformed(spark, raw_dir, "products"))


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.fact_orders(conformed(spark, raw_dir, "shop_orders"),
                            conformed(spark, raw_dir, "order_items"),
                            conformed(spark, raw_dir, "order_reviews"),
                            conformed(spark, raw_dir, "order_payments"))


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_customer(conformed(spark, raw_dir, "customers"),
                             conformed(spark, raw_dir, "geolocation"))


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_seller(conformed(spark, raw_dir, "sellers"),
                           conformed(spark, raw_dir, "geolocation"))


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_product(conformed(spark, raw_dir, "products"),
                            conformed(spark, raw_dir, "category_translation"))


def order_item_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.order_item_rollup(conformed(spark, raw_dir, "order_items"))


def order_review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.order_review_rollup(conformed(spark, raw_dir, "order_reviews"))


def order_payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.order_payment_rollup(conformed(spark, raw_dir, "order_payments"))


def join_items_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.join_items_orders(conformed(spark, raw_dir, "order_items"),
                                  conformed(spark, raw_dir, "shop_orders"))


def join_items_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.join_items_products(conformed(spark, raw_dir, "order_items"),
                                    conformed(spark, raw_dir, "products"))


def publish_star(spark: SparkSession, raw_dir: str, lake: Lake, prefix: str) -> DataFrame:
    """Conform the raw tables into ``lake`` and publish the star tables."""
    conform_job(spark, raw_tables(spark, raw_dir), lake)
    return transform_job(spark, lake, prefix)


def transform_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the five star tables as ``shop_<name>`` catalog tables over
    their own folders in a new lake; returns table_name, rows."""
    return publish_star(spark, raw_dir, new_lake(spark), DEFAULT_PREFIX)


def catalog_reattach(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the star tables, forget their catalog names, then register
    the folders again from a new session and count through the names."""
    lake = new_lake(spark)
    publish_star(spark, raw_dir, lake, DEFAULT_PREFIX)
    for name in star.STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{DEFAULT_PREFIX}_{name}`")
    fresh = spark.newSession()
    parts = []
    for name in star.STAR_TABLES:
        register_external(fresh, f"{DEFAULT_PREFIX}_{name}", lake.star_path(name), lake.fmt)
        parts.append(fresh.table(f"{DEFAULT_PREFIX}_{name}")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    return union_all(parts)


def join_orders_item_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    items = rollups.order_item_rollup(conformed(spark, raw_dir, "order_items"))
    return star.join_orders_item_rollup(conformed(spark, raw_dir, "shop_orders"), items)


def join_orders_review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    reviews = rollups.order_review_rollup(conformed(spark, raw_dir, "order_reviews"))
    return star.join_orders_review_rollup(conformed(spark, raw_dir, "shop_orders"), reviews)


def join_orders_payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    payments = rollups.order_payment_rollup(conformed(spark, raw_dir, "order_payments"))
    return star.join_orders_payment_rollup(conformed(spark, raw_dir, "shop_orders"), payments)


def join_customers_geo(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.join_customers_geo(conformed(spark, raw_dir, "customers"),
                                   conformed(spark, raw_dir, "geolocation"))


def join_sellers_geo(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.join_sellers_geo(conformed(spark, raw_dir, "sellers"),
                                 conformed(spark, raw_dir, "geolocation"))


def join_products_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.join_products_translation(conformed(spark, raw_dir, "products"),
                                          conformed(spark, raw_dir, "category_translation"))


# The order-grain fact in Spark SQL over temporary views of the conformed
# tables (view names carry the prefix given to ``fact_orders_sql``).
FACT_ORDERS_SPARK_SQL = """
WITH item_rollup AS (
  SELECT order_id, count(product_id) AS qty_products,
         count(DISTINCT product_id) AS qty_distinct_products,
         count(DISTINCT seller_id) AS qty_distinct_sellers,
         sum(price) AS order_total, sum(freight_value) AS order_freight_total,
         max(shipping_limit_date) AS shipping_limit_date
  FROM {p}order_items GROUP BY order_id),
review_rollup AS (
  SELECT order_id, count(1) AS ct_reviews, avg(review_score) AS avg_review_score
  FROM {p}order_reviews GROUP BY order_id),
payment_rollup AS (
  SELECT order_id, count(DISTINCT payment_type) AS ct_payment_types,
         sort_array(collect_list(payment_type)) AS payment_types,
         sum(payment_installments) AS payment_installments,
         sum(payment_value) AS total_payment
  FROM {p}order_payments GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_status,
       i.qty_products, i.qty_distinct_products, i.qty_distinct_sellers,
       r.ct_reviews, r.avg_review_score, p.ct_payment_types, p.payment_types,
       p.payment_installments, i.order_total, i.order_freight_total, p.total_payment,
       o.order_purchase_timestamp, o.order_approved_at, i.shipping_limit_date,
       o.order_estimated_delivery_date, o.order_delivered_carrier_date,
       o.order_delivered_customer_date
FROM {p}orders o
LEFT JOIN item_rollup i ON o.order_id = i.order_id
LEFT JOIN review_rollup r ON o.order_id = r.order_id
LEFT JOIN payment_rollup p ON o.order_id = p.order_id
"""


def fact_orders_sql(spark: SparkSession, conformed_tables: dict[str, DataFrame],
                    view_prefix: str = "martlake_") -> DataFrame:
    """The order-grain fact built by Spark SQL over temporary views."""
    return sql_over_views(spark, conformed_tables,
                          FACT_ORDERS_SPARK_SQL.format(p=view_prefix), view_prefix)


def sql_over_views_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """fact_orders through temporary views and Spark SQL instead of DataFrames."""
    c = {"orders": conformed(spark, raw_dir, "shop_orders"),
         "order_items": conformed(spark, raw_dir, "order_items"),
         "order_reviews": conformed(spark, raw_dir, "order_reviews"),
         "order_payments": conformed(spark, raw_dir, "order_payments")}
    return fact_orders_sql(spark, c)


def catalog_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the star tables, then read the order fact back by catalog name."""
    lake = new_lake(spark)
    publish_star(spark, raw_dir, lake, DEFAULT_PREFIX)
    return query_catalog(spark, f"{DEFAULT_PREFIX}_fact_orders")
