"""Access to the conformed tables of one raw extract folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import entities
from martlake.plans.conform import conformed


class Marketplace:
    """Conformed tables and resolved entities of a raw extract folder.

    Frames are lazy plans; nothing is read until a report runs an action.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def table(self, source: str) -> DataFrame:
        return conformed(self.spark, self.raw_dir, source)

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @cached_property
    def order_entities(self) -> DataFrame:
        """One row per known order (see ``entities.order_entities``)."""
        return entities.order_entities(self.orders)

    def known(self, children: DataFrame) -> DataFrame:
        """Child rows of known orders."""
        return entities.known_children(children, self.order_entities)

    @cached_property
    def orders_with_person(self) -> DataFrame:
        return entities.orders_with_person(self.orders, self.customers)
