"""Coordinates: clean zip-prefix centroids, a unique customer dimension and
seller-to-customer distances.

The raw coordinate table repeats points and holds errors; a centroid is the
mean of a prefix's distinct plausible points.  Centroids are one row per
prefix and the prefix space is fixed, so they are broadcast after a size
check wherever they are looked up.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martlake.functions.text import normalize_zip, trimmed
from martlake.operators.entities import customer_profiles, seller_profiles
from martlake.operators.joins import bounded_broadcast
from martlake.plans.context import Marketplace

# Plausible coordinates of the marketplace's country, in decimal degrees.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)
EARTH_RADIUS_KM = 6371.0


def valid_point(lat: Column, lng: Column) -> Column:
    finite = (~F.isnan(lat)) & (~F.isnan(lng))
    return (lat.isNotNull() & lng.isNotNull() & finite
            & lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE))


def centroids(geolocation: DataFrame) -> DataFrame:
    """Per normalised zip prefix: rows, distinct valid points and their mean."""
    g = geolocation.select(normalize_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                           F.col("geolocation_lat").alias("lat"),
                           F.col("geolocation_lng").alias("lng"))
    g = g.filter(F.col("zip_code_prefix").isNotNull())
    rows = g.groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("rows"))
    points = (g.filter(valid_point(F.col("lat"), F.col("lng"))).distinct()
              .groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("points"),
                                              F.avg("lat").alias("lat"),
                                              F.avg("lng").alias("lng")))
    return (rows.join(points, "zip_code_prefix", "left")
            .select("zip_code_prefix", "rows",
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    "lat", "lng"))


def geolocation_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return centroids(Marketplace(spark, raw_dir).geolocation)


def dim_customer_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per customer id with its smallest attributes and zip centroid."""
    m = Marketplace(spark, raw_dir)
    per = m.customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.min(normalize_zip("customer_zip_code_prefix")).alias("customer_zip_code_prefix"),
        F.min("customer_city").alias("customer_city"),
        F.min("customer_state").alias("customer_state"))
    cent = bounded_broadcast(centroids(m.geolocation).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng"))
    return per.join(cent, "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", "lat", "lng")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distance between the seller's and the customer's zip centroids for
    every item of a known order."""
    m = Marketplace(spark, raw_dir)
    cent = centroids(m.geolocation).select("zip_code_prefix", "lat", "lng")
    cent = bounded_broadcast(cent)
    # one row per seller: broadcast when proven small, so the busy seller's
    # many items never land in one join partition; beyond the bound the
    # adaptive skew-join split takes over
    sellers = bounded_broadcast(
        seller_profiles(m.sellers)
        .join(cent, F.col("zip_prefix") == cent["zip_code_prefix"], "left")
        .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    customers = (customer_profiles(m.customers)
                 .join(cent, F.col("zip_prefix") == cent["zip_code_prefix"], "left")
                 .select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    items = m.items.join(m.order_entities.select("order_id", "customer_id"), "order_id", "inner")
    placed = items.join(sellers, "seller_id", "left").join(customers, "customer_id", "left")
    return placed.select("order_id", "order_item_id", "seller_id", "customer_id",
                         haversine_km(F.col("s_lat"), F.col("s_lng"),
                                      F.col("c_lat"), F.col("c_lng")).alias("distance_km"))


def standard_city(text: str) -> str:
    """A city's name without what follows a '/', case, accents and extra blanks."""
    letters = unicodedata.normalize("NFD", text.split("/", 1)[0].lower())
    return " ".join("".join(c for c in letters if unicodedata.category(c) != "Mn").split())


@F.pandas_udf(StringType())
def _standard_cities(texts: pd.Series) -> pd.Series:
    return texts.map(standard_city)


def merged_cities(places: DataFrame) -> DataFrame:
    """One row per standardised city and state of ``places``, which has the
    columns spelling, state, customer_id, seller_id and zip_prefix.

    Names are standardised once per distinct spelling.  Places without a city
    ('n/a' included) are left out.
    """
    named = places.filter(F.lower(trimmed("spelling")) != "n/a").withColumn("state", F.upper(trimmed("state")))
    cities = bounded_broadcast(named.select("spelling").distinct().withColumn("city", _standard_cities("spelling")))
    distinct = {"spellings": "spelling", "customers": "customer_id", "sellers": "seller_id", "zip_prefixes": "zip_prefix"}
    return (named.join(cities, "spelling").filter("city <> ''").groupBy("city", "state")
            .agg(*(F.count_distinct(column).alias(name) for name, column in distinct.items())))


def city_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cities of customers, sellers and coordinates with their spellings merged."""
    m = Marketplace(spark, raw_dir)
    places = [table.select(F.col(f"{kind}_city").alias("spelling"), F.col(f"{kind}_state").alias("state"),
                           normalize_zip(f"{kind}_zip_code_prefix").alias("zip_prefix"),
                           *(F.col(key) for key in ("customer_id", "seller_id") if key in table.columns))
              for kind, table in (("customer", m.customers), ("seller", m.sellers), ("geolocation", m.geolocation))]
    return merged_cities(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), places))


def zip_coverage_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every zip prefix of customers or sellers: how many use it, its
    coordinate rows, and whether these give a centroid."""
    m = Marketplace(spark, raw_dir)
    used = [table.select(normalize_zip(f"{kind}_zip_code_prefix").alias("zip_code_prefix"), f"{kind}_id")
            for kind, table in (("customer", m.customers), ("seller", m.sellers))]
    users = (used[0].unionByName(used[1], allowMissingColumns=True).filter("zip_code_prefix IS NOT NULL").groupBy("zip_code_prefix")
             .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("seller_id").alias("sellers")))
    return (users.join(centroids(m.geolocation), "zip_code_prefix", "left")
            .select("zip_code_prefix", "customers", "sellers", F.coalesce("rows", F.lit(0)).cast("bigint").alias("geolocation_rows"),
                    (F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("has_centroid")))
