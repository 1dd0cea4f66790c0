"""Reports over the clean customer events: visits, funnels, bots, attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.clock import MICROS_PER_MINUTE, truncate_micros
from lakeshelf.operators.pairs import pairs_within
from lakeshelf.operators.sessions import gap_sessions, micros, timestamp_of
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize
from lakeshelf.sources import feeds

SESSION_GAP_MINUTES = 30
BOT_EVENTS_PER_MINUTE = 20
COVIEW_MIN_SESSIONS = 5
ATTRIBUTION_DAYS = 7


def event_kind() -> Column:
    """event_type trimmed and lower-cased."""
    return F.lower(F.trim(F.col("event_type")))


def local_visits(clean_events: DataFrame) -> DataFrame:
    """Local visit summaries of known customers with their visit number: event
    count, cart and purchase flags and the set of viewed products."""
    kind = event_kind()
    aggregates = [
        F.count(F.lit(1)).alias("_events"),
        F.max(F.coalesce(kind == "add_to_cart", F.lit(False))).alias("_cart"),
        F.max(F.coalesce(kind == "purchase", F.lit(False))).alias("_purchase"),
        F.collect_set(F.when(kind == "view", F.col("product_id"))).alias("_viewed"),
    ]
    return gap_sessions(clean_events, "customer_id", "event_timestamp", aggregates,
                        SESSION_GAP_MINUTES)


def customer_sessions(clean_events: DataFrame) -> DataFrame:
    """One row per visit: bounds, events, distinct products viewed, cart and
    purchase flags."""
    visits = local_visits(clean_events)
    # One row per viewed product; the event count stays on the first of them.
    visits = visits.select("*", F.posexplode_outer("_viewed").alias("_at", "_product"))
    first = F.coalesce(F.col("_at"), F.lit(0)) == 0
    return (visits.groupBy("customer_id", "session_number")
            .agg(timestamp_of(F.min("session_start_us")).alias("session_start"),
                 timestamp_of(F.max("session_end_us")).alias("session_end"),
                 F.sum(F.when(first, F.col("_events")).otherwise(0)).alias("events"),
                 F.countDistinct("_product").alias("products_viewed"),
                 F.max("_cart").alias("has_cart"),
                 F.max("_purchase").alias("has_purchase")))


def cart_abandonment_daily(clean_events: DataFrame) -> DataFrame:
    """Per visit start date: visits, visits with a cart, and the share of
    cart visits without a purchase."""
    sessions = customer_sessions(clean_events).withColumn("session_date",
                                                          F.to_date("session_start"))
    out = (sessions.groupBy("session_date")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.count_if("has_cart").alias("cart_sessions"),
                F.count_if(F.col("has_cart") & F.col("has_purchase")).alias("purchase_sessions")))
    rate = F.when(F.col("cart_sessions") != 0,
                  F.lit(1.0) - F.col("purchase_sessions") / F.col("cart_sessions"))
    return out.withColumn("abandonment_rate", rate)


def product_coview_pairs(clean_events: DataFrame,
                         min_sessions: int = COVIEW_MIN_SESSIONS) -> DataFrame:
    """Product pairs viewed in the same visit in at least ``min_sessions`` visits.

    A pair can only qualify when both products do, so products seen in fewer
    visits are dropped before pairing (exact pruning).  A qualifying pair also
    occurs outside the ``min_sessions - 1`` largest visits.  So those visits,
    such as a crawler's walk through the whole catalogue, are never expanded
    into pairs: the pairs found elsewhere are looked up in them.
    """
    views = materialize(
        local_visits(clean_events)
        .select("customer_id", "session_number", F.explode("_viewed").alias("product_id"))
        .distinct())
    frequent = (views.groupBy("product_id").agg(F.count(F.lit(1)).alias("_visits"))
                .where(F.col("_visits") >= min_sessions).select("product_id"))
    views = materialize(views.join(frequent, "product_id", "left_semi"))
    visit = ["customer_id", "session_number"]
    largest = F.broadcast(materialize(
        views.groupBy(*visit).agg(F.count(F.lit(1)).alias("_products"))
        .orderBy(F.col("_products").desc(), *visit).limit(min_sessions - 1).select(*visit)))
    # Per product, which of the largest visits hold it.
    held = views.join(largest, visit, "left_semi").groupBy("product_id").agg(
        F.collect_set(F.struct(*visit)).alias("_held"))

    others = views.join(largest, visit, "left_anti")
    in_large = F.array_intersect(F.col("_held_a"), F.col("_held_b"))
    large_customers = F.array_distinct(F.transform("_large", lambda x: x["customer_id"]))
    customers = F.broadcast(largest.select(F.col("customer_id").alias("_c")).distinct())
    pairs = (pairs_within(others, visit, "product_id", "product_a", "product_b")
             .join(customers, F.col("customer_id") == F.col("_c"), "left")
             .groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("_sessions"),
                  F.countDistinct("customer_id").alias("_customers"),
                  F.collect_set("_c").alias("_counted")))
    return (pairs
            .join(held.select(F.col("product_id").alias("product_a"),
                              F.col("_held").alias("_held_a")), "product_a", "left")
            .join(held.select(F.col("product_id").alias("product_b"),
                              F.col("_held").alias("_held_b")), "product_b", "left")
            .withColumn("_large", F.coalesce(in_large, F.array().cast(
                "array<struct<customer_id:bigint,session_number:int>>")))
            .select("product_a", "product_b",
                    (F.col("_sessions") + F.size("_large")).alias("sessions"),
                    (F.col("_customers") + F.size(F.array_except(large_customers, "_counted")))
                    .alias("customers"))
            .where(F.col("sessions") >= min_sessions))


def customer_activity_daily(clean_events: DataFrame) -> DataFrame:
    """Per event date: events, active customers and key event counts."""
    rows = (clean_events.where(F.col("event_timestamp").isNotNull())
            .withColumns({"kind": event_kind(), "event_date": F.to_date("event_timestamp")}))
    kind = F.col("kind")
    return (rows.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer_id").alias("active_customers"),
                 F.count_if(kind == "view").alias("views"),
                 F.count_if(kind == "add_to_cart").alias("carts"),
                 F.count_if(kind == "purchase").alias("purchases"),
                 F.count_if(kind.isNull() | ~kind.isin(*feeds.KNOWN_EVENT_TYPES))
                 .alias("unknown_events")))


def bot_customer_detection(clean_events: DataFrame,
                           limit: int = BOT_EVENTS_PER_MINUTE) -> DataFrame:
    """Customers with more than ``limit`` events in some minute."""
    rows = clean_events.where(F.col("customer_id").isNotNull()
                              & F.col("event_timestamp").isNotNull())
    minute = truncate_micros("event_timestamp", MICROS_PER_MINUTE)
    minutes = (rows.groupBy("customer_id", minute.alias("minute"))
               .agg(F.count(F.lit(1)).alias("_n")))
    per_customer = (minutes.groupBy("customer_id")
                    .agg(F.sum("_n").alias("total_events"),
                         F.max("_n").alias("max_events_per_minute"),
                         F.count_if(F.col("_n") > limit).alias("busy_minutes"),
                         F.min(F.when(F.col("_n") > limit, F.col("minute")))
                         .alias("first_busy_minute")))
    return (per_customer.where(F.col("busy_minutes") > 0)
            .select("customer_id", "max_events_per_minute", "busy_minutes",
                    "first_busy_minute", "total_events"))


def product_funnel_conversion(clean_events: DataFrame) -> DataFrame:
    """Distinct viewers, carters and buyers per product, with step rates."""
    steps = ["view", "add_to_cart", "purchase"]
    rows = (clean_events.where(F.col("customer_id").isNotNull()
                               & F.col("product_id").isNotNull())
            .withColumn("kind", event_kind()).where(F.col("kind").isin(*steps))
            .select("product_id", "kind", "customer_id").distinct())
    kind = F.col("kind")
    funnel = (rows.groupBy("product_id")
              .agg(F.count_if(kind == "view").alias("viewers"),
                   F.count_if(kind == "add_to_cart").alias("carters"),
                   F.count_if(kind == "purchase").alias("buyers")))
    return funnel.withColumns({
        "view_to_cart": F.when(F.col("viewers") != 0, F.col("carters") / F.col("viewers")),
        "cart_to_purchase": F.when(F.col("carters") != 0, F.col("buyers") / F.col("carters"))})


def views_to_store_purchase_attribution(clean_sales: DataFrame, clean_events: DataFrame,
                                        days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """For each known customer's store sale, the online views of the same
    product in the ``days`` before it (inclusive on both ends).

    Sales and views are merged into one time line per (customer, product,
    period) and a RANGE window counts the views in the trailing interval, so
    no sale is paired with every view.  Periods are ``days`` long and each
    view is also copied into the next period, which holds every view a sale
    of that period can reach while splitting a busy pair's history over many
    tasks.
    """
    span = days * 86_400_000_000
    sales = (clean_sales.where(F.col("transaction_id").isNotNull()
                               & F.col("customer_id").isNotNull()
                               & F.col("timestamp").isNotNull())
             .select("transaction_id", "customer_id", "product_id", "timestamp",
                     micros("timestamp").alias("_t"), F.lit(0).alias("_view")))
    views = (clean_events.where(F.col("customer_id").isNotNull()
                                & F.col("product_id").isNotNull()
                                & F.col("event_timestamp").isNotNull()
                                & (event_kind() == "view"))
             .select(F.lit(None).cast("string").alias("transaction_id"), "customer_id",
                     "product_id", F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                     micros("event_timestamp").alias("_t"), F.lit(1).alias("_view")))
    period = F.floor(F.col("_t") / span)
    sales = sales.withColumn("_period", period)
    views = views.withColumn("_period", F.explode(F.array(period, period + 1)))
    line = sales.unionByName(views)
    trailing = (Window.partitionBy("customer_id", "product_id", "_period")
                .orderBy("_t").rangeBetween(-span, 0))
    scored = line.withColumns({
        "matched_views": F.sum("_view").over(trailing).cast("bigint"),
        "_last": F.max(F.when(F.col("_view") == 1, F.col("_t"))).over(trailing)})
    return (scored.where(F.col("_view") == 0)
            .select("transaction_id", "customer_id", "product_id", "timestamp",
                    "matched_views", timestamp_of("_last").alias("last_view_at"),
                    (F.col("matched_views") > 0).alias("attributed")))


def _over_events(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(silver.silver_events(spark, data_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__.splitlines()[0]} (over the landed event feed)"
    return job


customer_sessions_job = _over_events(customer_sessions)
cart_abandonment_daily_job = _over_events(cart_abandonment_daily)
product_coview_pairs_job = _over_events(product_coview_pairs)
customer_activity_daily_job = _over_events(customer_activity_daily)
bot_customer_detection_job = _over_events(bot_customer_detection)
product_funnel_conversion_job = _over_events(product_funnel_conversion)


def views_to_store_purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online views before each known customer's store sale."""
    return views_to_store_purchase_attribution(silver.silver_sales(spark, data_dir),
                                               silver.silver_events(spark, data_dir))
