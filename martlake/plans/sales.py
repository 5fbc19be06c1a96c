"""Sales, delivery, payment and seller reports over conformed tables.

All reports resolve orders first (one row per order_id with a purchase
time) and attach child rows by exact order_id, dropping children of unknown
orders.  Child rows are pre-aggregated per order or per (seller, order)
before they meet other tables, so joins carry one row per key instead of
one per item, and a busy seller or order never multiplies a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.casts import utc_wall_clock
from martlake.functions.text import normalize_payment_type, normalize_status
from martlake.operators.entities import (category_lookup, customer_profiles, days_between,
                                         hours_between, month_start, seller_profiles,
                                         utc_date)
from martlake.operators.joins import bounded_broadcast
from martlake.operators.ranking import dense_ranks
from martlake.plans.context import Marketplace
from martlake.session import checkpoint_root


def _item_totals_per_order(m: Marketplace) -> DataFrame:
    """Per known order: item rows, price sum and freight sum."""
    return m.known(m.items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, items, goods revenue and freight per purchase month."""
    m = Marketplace(spark, raw_dir)
    per_order = m.order_entities.select("order_id", month_start("purchase_time").alias("month"))
    joined = per_order.join(_item_totals_per_order(m), "order_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"),
    )


def daily_sales_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, items and revenue per purchase date and customer state."""
    m = Marketplace(spark, raw_dir)
    states = customer_profiles(m.customers).select("customer_id", "customer_state")
    per_order = (m.order_entities
                 .select("order_id", "customer_id", utc_date("purchase_time").alias("purchase_date"))
                 .join(states, "customer_id", "left"))
    joined = per_order.join(_item_totals_per_order(m), "order_id", "left")
    return joined.groupBy("purchase_date", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct orders per purchase month and normalised status."""
    m = Marketplace(spark, raw_dir)
    statuses = (m.orders.select("order_id", normalize_status("order_status").alias("order_status"))
                .distinct())
    months = m.order_entities.select("order_id", month_start("purchase_time").alias("month"))
    return (statuses.join(months, "order_id", "inner")
            .groupBy("month", "order_status").agg(F.count(F.lit(1)).alias("orders")))


def weekday_hour_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders per ISO weekday (1 = Monday) and UTC hour of purchase."""
    m = Marketplace(spark, raw_dir)
    wall = utc_wall_clock("purchase_time")
    return (m.order_entities
            .select((F.weekday(wall) + 1).alias("weekday"), F.hour(wall).alias("hour"))
            .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("orders")))


def _known_payments(m: Marketplace) -> DataFrame:
    return m.known(m.payments).withColumn(
        "payment_type", normalize_payment_type("payment_type"))


def payment_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment rows, distinct orders and value per purchase month and type."""
    m = Marketplace(spark, raw_dir)
    months = m.order_entities.select("order_id", month_start("purchase_time").alias("month"))
    # combine payments per (order, type) first; one order carries few types
    per_order_type = _known_payments(m).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    return (per_order_type.join(months, "order_id", "inner")
            .groupBy("month", "payment_type").agg(
                F.sum("payments").cast("bigint").alias("payments"),
                F.count(F.lit(1)).alias("orders"),
                F.sum("value").alias("value")))


def installment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Credit-card payments by instalment count: rows, orders and value."""
    m = Marketplace(spark, raw_dir)
    cards = _known_payments(m).filter(F.col("payment_type") == "credit_card")
    return cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_value").alias("avg_value"),
    )


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments differ from items plus freight by more than 0.05."""
    m = Marketplace(spark, raw_dir)
    goods = m.known(m.items).groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0.0))
         + F.coalesce(F.sum("freight_value"), F.lit(0.0))).alias("goods"))
    paid = m.known(m.payments).groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("paid"))
    both = goods.join(paid, "order_id", "full")
    gap = F.coalesce("paid", F.lit(0.0)) - F.coalesce("goods", F.lit(0.0))
    status = (F.when(F.col("paid").isNull(), "no_payment")
              .when(F.col("goods").isNull(), "no_items")
              .when(F.abs(gap) <= 0.05, "match")
              .when(gap > 0, "over").otherwise("under"))
    return (both.select("order_id", "goods", "paid", status.alias("status"))
            .filter(F.col("status") != "match"))


def late_delivery_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every order delivered after its estimate, with whole days late."""
    m = Marketplace(spark, raw_dir)
    o = m.order_entities
    return (o.filter(F.col("delivered") > F.col("estimated"))
            .select("order_id", "customer_id", "purchase_time", "estimated", "delivered",
                    F.floor(days_between("delivered", "estimated")).cast("int").alias("days_late")))


def delivery_delay_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean delay against the estimate and late share per customer state."""
    m = Marketplace(spark, raw_dir)
    states = customer_profiles(m.customers).select("customer_id", "customer_state")
    done = (m.order_entities
            .filter(F.col("delivered").isNotNull() & F.col("estimated").isNotNull())
            .join(states, "customer_id", "left"))
    return done.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(days_between("delivered", "estimated")).alias("avg_delay_days"),
        F.count_if(F.col("delivered") > F.col("estimated")).alias("late_orders"),
    ).withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews, answered reviews and answer delay in hours per review score."""
    m = Marketplace(spark, raw_dir)
    r = m.reviews
    answered = r["review_creation_date"].isNotNull() & r["review_answer_timestamp"].isNotNull()
    hours = F.when(answered, hours_between("review_answer_timestamp", "review_creation_date"))
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def shipping_sla_breach(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: items whose order reached the carrier after the item's limit."""
    m = Marketplace(spark, raw_dir)
    carrier = m.order_entities.select("order_id", "carrier_time")
    items = m.items.join(carrier, "order_id", "inner")
    checked = F.col("shipping_limit_date").isNotNull() & F.col("carrier_time").isNotNull()
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (F.col("carrier_time") > F.col("shipping_limit_date")))
        .alias("breaches"),
    ).withColumn("breach_share",
                 F.when(F.col("checked") > 0, F.col("breaches") / F.col("checked")))


def _seller_order_totals(m: Marketplace) -> DataFrame:
    """Per (seller, known order): item rows, price and freight sums."""
    return m.known(m.items).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: items, orders, revenue, freight, reviews of its orders,
    mean review score and orders delivered after the estimate."""
    m = Marketplace(spark, raw_dir)
    reviews = m.reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"))
    late = m.order_entities.select(
        "order_id", (F.col("delivered") > F.col("estimated")).alias("late"))
    per = (_seller_order_totals(m).join(late, "order_id", "inner")
           .join(reviews, "order_id", "left"))
    return per.groupBy("seller_id").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_review_score"),
        F.count_if(F.col("late")).alias("late_orders"),
    )


def seller_revenue(m: Marketplace) -> DataFrame:
    """Per seller with items of known orders: summed non-NULL prices."""
    return _seller_order_totals(m).groupBy("seller_id").agg(F.sum("revenue").alias("revenue"))


def top_sellers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten highest-revenue sellers of each seller state."""
    m = Marketplace(spark, raw_dir)
    states = seller_profiles(m.sellers).filter(F.col("seller_state").isNotNull())
    ranked = (seller_revenue(m).filter(F.col("revenue").isNotNull())
              .join(states.select("seller_id", "seller_state"), "seller_id", "inner")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("seller_state")
                  .orderBy(F.desc("revenue"), F.asc("seller_id")))))
    return ranked.filter(F.col("rank") <= 10).select("seller_state", "rank", "seller_id", "revenue")


def seller_monthly_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly seller revenue, its dense rank within the month and the change
    against the seller's previous month with revenue.

    Revenues are checkpointed before they are ranked: sums of floating-point
    prices may differ in the last digit when computed again.
    """
    m = Marketplace(spark, raw_dir)
    months = m.order_entities.select("order_id", month_start("purchase_time").alias("month"))
    monthly = (_seller_order_totals(m).join(months, "order_id", "inner")
               .groupBy("seller_id", "month").agg(F.sum("revenue").alias("revenue"))
               .filter(F.col("revenue").isNotNull()))
    checkpoint_root(spark)
    monthly = monthly.checkpoint()
    prev = F.lag("revenue").over(Window.partitionBy("seller_id").orderBy("month"))
    return (dense_ranks(monthly.withColumn("prev_revenue", prev), ["month"], "revenue")
            .withColumn("change", F.col("revenue") - F.col("prev_revenue"))
            .select("seller_id", "month", "revenue", "rank", "prev_revenue", "change"))


def product_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product and purchase month: items, priced items, min, max, mean price."""
    m = Marketplace(spark, raw_dir)
    months = m.order_entities.select("order_id", month_start("purchase_time").alias("month"))
    return (m.items.join(months, "order_id", "inner")
            .groupBy("product_id", "month").agg(
                F.count(F.lit(1)).alias("items"),
                F.count("price").alias("priced"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                F.avg("price").alias("avg_price")))


def _items_with_category(m: Marketplace) -> DataFrame:
    cats = category_lookup(m.products, m.translation)
    return m.known(m.items).join(cats, "product_id", "left")


def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, orders, products and revenue per English product category."""
    m = Marketplace(spark, raw_dir)
    return _items_with_category(m).groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.sum("price").alias("revenue"),
    )


def category_review_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews, scored reviews, mean score and low-score share per category;
    a review counts once for every category among its order's items."""
    m = Marketplace(spark, raw_dir)
    order_cats = _items_with_category(m).select("order_id", "category").distinct()
    reviews = m.known(m.reviews).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.sum("review_score").alias("score_sum"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low"))
    per = order_cats.join(reviews, "order_id", "inner")
    return per.groupBy("category").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("scored").cast("bigint").alias("scored"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_score"),
        F.when(F.sum("scored") > 0, F.sum("low") / F.sum("scored")).alias("low_share"),
    )


# A word: letters with their combining marks, beginning with a letter.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_words_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category and word: the reviews whose message holds the word, how
    many of them score 1 or 2, and that share beside the category's own.

    Only reviews with a score and a message count, in every category of their
    order's items.
    """
    m = Marketplace(spark, raw_dir)
    order_cats = _items_with_category(m).select("order_id", "category").distinct()
    told = (m.reviews.filter(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
            .select("order_id", F.col("review_score").isin(1, 2).alias("low"), F.lower("review_comment_message").alias("message")))
    words = F.array_distinct(F.regexp_extract_all("message", F.lit(WORD), F.lit(0)))
    per_word = (told.join(order_cats, "order_id").select("category", "low", F.explode(words).alias("word"))
                .groupBy("category", "word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")))
    shares = bounded_broadcast(told.select("order_id", "low").join(order_cats, "order_id").groupBy(F.col("category").alias("_category"))
                               .agg(F.avg(F.col("low").cast("int")).alias("category_low_share")))
    return (per_word.join(shares, F.col("category").eqNullSafe(F.col("_category")))
            .select("category", "word", "reviews", "low_reviews", (F.col("low_reviews") / F.col("reviews")).alias("low_share"),
                    "category_low_share"))


def freight_ratio_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, price, freight and freight/price per seller-state to
    customer-state route."""
    m = Marketplace(spark, raw_dir)
    order_customer = m.order_entities.select("order_id", "customer_id")
    per_pair = (m.items.join(order_customer, "order_id", "inner")
                .groupBy("seller_id", "customer_id").agg(
                    F.count(F.lit(1)).alias("items"),
                    F.sum("price").alias("price"),
                    F.sum("freight_value").alias("freight")))
    cust = customer_profiles(m.customers).select("customer_id", "customer_state")
    sell = bounded_broadcast(seller_profiles(m.sellers).select("seller_id", "seller_state"))
    routed = (per_pair.join(cust, "customer_id", "inner").join(sell, "seller_id", "inner")
              .filter(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()))
    return routed.groupBy("seller_state", "customer_state").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("price").alias("price"),
        F.sum("freight").alias("freight"),
    ).withColumn("freight_ratio",
                 F.when(F.col("price") != 0, F.col("freight") / F.col("price")))


SAMPLE_FRACTION = 0.01
_HASH_BUCKETS = 1_000_000


def order_sample_by_status(spark: SparkSession, raw_dir: str, seed: int = 42,
                           fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A reproducible sample of orders within each status for manual audit.

    Each order is drawn independently with probability ``fraction`` by a
    seeded hash of its id, so the same seed always draws the same orders and
    no shuffle or per-group sort is needed.  An order's status is the
    earliest-sorting normalised status among its rows.
    """
    m = Marketplace(spark, raw_dir)
    statuses = m.orders.groupBy("order_id").agg(
        F.min(normalize_status("order_status")).alias("order_status"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(_HASH_BUCKETS))
    return (m.order_entities.join(statuses, "order_id", "inner")
            .filter(draw < F.lit(int(fraction * _HASH_BUCKETS)))
            .select("order_id", "order_status", "purchase_time"))
