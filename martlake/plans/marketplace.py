"""Declarations of the nine marketplace tables.

Each source table gets a conform spec (required keys, casts, quarantine
reason), the name of its delivery file and the name under which its
conformed and quarantine tables are stored.  The reasons are the exact
texts the quarantine tables carry, spellings included.
"""

from __future__ import annotations

from dataclasses import dataclass

from martlake.operators.quality import TableSpec

TS = "timestamp"


@dataclass(frozen=True)
class SourceTable:
    """One delivered table: where it comes from and how it is conformed."""

    source: str      # name of the raw extract table
    file_stem: str   # delivery file name without prefix and suffix
    spec: TableSpec  # spec.name is the conformed / quarantine table name
    columns: tuple[str, ...]  # every column of the delivered file


CUSTOMERS = SourceTable(
    "customers", "customers",
    TableSpec("customers", ("customer_id",), "customer id null", {},
              ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
               "customer_city", "customer_state")),
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
     "customer_city", "customer_state"),
)

GEOLOCATION = SourceTable(
    "geolocation", "geolocation",
    TableSpec("geolocation", ("geolocation_zip_code_prefix",), "zip code null",
              {"geolocation_lat": "double", "geolocation_lng": "double"},
              ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")),
    ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
     "geolocation_city", "geolocation_state"),
)

ORDER_ITEMS = SourceTable(
    "order_items", "order_items",
    TableSpec("order_items", ("order_id", "product_id", "seller_id"),
              "order/cust/seller id null",
              {"order_item_id": "int", "shipping_limit_date": TS,
               "price": "float", "freight_value": "float"},
              ("order_id", "order_item_id", "product_id", "seller_id",
               "shipping_limit_date", "price", "freight_value")),
    ("order_id", "order_item_id", "product_id", "seller_id",
     "shipping_limit_date", "price", "freight_value"),
)

ORDER_PAYMENTS = SourceTable(
    "order_payments", "order_payments",
    TableSpec("order_payments", ("order_id",), "order id null",
              {"payment_sequential": "int", "payment_installments": "int",
               "payment_value": "float"},
              ("order_id", "payment_sequential", "payment_type",
               "payment_installments", "payment_value")),
    ("order_id", "payment_sequential", "payment_type", "payment_installments",
     "payment_value"),
)

ORDER_REVIEWS = SourceTable(
    "order_reviews", "order_reviews",
    TableSpec("order_reviews", ("review_id", "order_id"), "review/order id null",
              {"review_score": "int", "review_creation_date": TS,
               "review_answer_timestamp": TS},
              ("review_id", "order_id", "review_score", "review_creation_date",
               "review_answer_timestamp")),
    ("review_id", "order_id", "review_score", "review_comment_title",
     "review_comment_message", "review_creation_date", "review_answer_timestamp"),
)

ORDERS = SourceTable(
    "shop_orders", "orders",
    TableSpec("orders", ("order_id", "customer_id"), "order or customer id null",
              {"order_purchase_timestamp": TS, "order_approved_at": TS,
               "order_delivered_carrier_date": TS,
               "order_delivered_customer_date": TS,
               "order_estimated_delivery_date": TS},
              ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")),
    ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
     "order_approved_at", "order_delivered_carrier_date",
     "order_delivered_customer_date", "order_estimated_delivery_date"),
)

CATEGORY_TRANSLATION = SourceTable(
    "category_translation", "product_category_name_translation",
    TableSpec("category_translation", ("product_category_name",), "category null", {},
              ("product_category_name", "product_category_name_english")),
    ("product_category_name", "product_category_name_english"),
)

PRODUCTS = SourceTable(
    "products", "products",
    TableSpec("products", ("product_id",), "product id null",
              {"product_name_lenght": "int", "product_description_lenght": "int",
               "product_photos_qty": "int", "product_weight_g": "float",
               "product_length_cm": "float", "product_height_cm": "float",
               "product_width_cm": "float"},
              ("product_id", "product_category_name", "product_name_lenght",
               "product_description_lenght", "product_photos_qty", "product_weight_g",
               "product_length_cm", "product_height_cm", "product_width_cm")),
    ("product_id", "product_category_name", "product_name_lenght",
     "product_description_lenght", "product_photos_qty", "product_weight_g",
     "product_length_cm", "product_height_cm", "product_width_cm"),
)

SELLERS = SourceTable(
    "sellers", "sellers",
    TableSpec("sellers", ("seller_id",), "seller id null", {},
              ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)

# Conform order: the order in which reports list the nine tables.
TABLES: tuple[SourceTable, ...] = (
    CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
    ORDERS, CATEGORY_TRANSLATION, PRODUCTS, SELLERS,
)

BY_SOURCE = {t.source: t for t in TABLES}
BY_NAME = {t.spec.name: t for t in TABLES}
# Files whose stem is a table name get this suffix in a delivery folder.
DATASET_SUFFIX = "_dataset.csv"


def delivery_file_name(table: SourceTable, prefix: str) -> str:
    """The file a supplier delivers for ``table``: P_<t>_dataset.csv, except
    the category translation, which arrives without prefix or suffix."""
    if table is CATEGORY_TRANSLATION:
        return f"{table.file_stem}.csv"
    return f"{prefix}_{table.file_stem}{DATASET_SUFFIX}"


def landing_name(table: SourceTable, prefix: str) -> str:
    """Landing table name: P_ + file stem."""
    return f"{prefix}_{table.file_stem}"
