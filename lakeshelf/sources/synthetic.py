"""Seeded, distributed generators of synthetic feeds.

Each value is a *draw*: a 64-bit hash of the seed, table, column and row
number, so a generated table is the same whatever the partition count and
can be produced at any size by ``spark.range``.  Useful for load tests and
for rehearsing a pipeline on data shaped like the real feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.sources import feeds

# Payment types a till reports.
PAYMENT_TYPES = ["CARD", "CASH", "MOBILE", "VOUCHER", "GIFT_CARD"]
# Event types the web and app send.
EVENT_TYPES = feeds.KNOWN_EVENT_TYPES


def draw(seed: int, table: str, column: str, row: Column) -> Column:
    """A deterministic 64-bit draw for one cell."""
    return F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), row)


def uniform_int(seed: int, table: str, column: str, row: Column, low: int, high: int) -> Column:
    """An integer between ``low`` and ``high``, both included."""
    return (F.lit(low) + F.pmod(draw(seed, table, column, row), F.lit(high - low + 1)))


def uniform_fixed(seed: int, table: str, column: str, row: Column, low: float, high: float,
                  decimals: int) -> Column:
    """A number between ``low`` and ``high`` with ``decimals`` decimals."""
    scale = 10 ** decimals
    steps = uniform_int(seed, table, column, row, round(low * scale), round(high * scale))
    return (steps / F.lit(scale)).cast("double")


def choice(seed: int, table: str, column: str, row: Column, values: list[str]) -> Column:
    """One of ``values``, each equally likely."""
    index = F.pmod(draw(seed, table, column, row), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def _before(as_of: dt.datetime, seconds: Column) -> Column:
    start = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", -seconds, start)


def generate_sales(spark: SparkSession, rows: int, stores: int, customers: int, products: int,
                   seed: int, as_of: dt.datetime, days: int = 180,
                   categories: list[str] | None = None, regions: list[str] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Till lines with sequential ids, independent uniform attributes and the
    till's cent-rounded revenue; sale times fall in the ``days`` before
    ``as_of`` and arrive when they happen."""
    table = "sales"
    row = F.col("id")
    base = spark.range(0, rows, 1, partitions)
    quantity = uniform_int(seed, table, "quantity", row, 1, 10).cast("int")
    price = uniform_fixed(seed, table, "price", row, 20, 500, 2)
    discount = uniform_fixed(seed, table, "discount", row, 0, 0.25, 2)
    amount = (quantity.cast("decimal(10,0)") * price.cast("decimal(18,6)")
              * (F.lit(1) - discount.cast("decimal(18,6)")))
    sold = _before(as_of, uniform_int(seed, table, "timestamp", row, 0, days * 86_400 - 1))
    return base.select(
        F.concat(F.lit("T"), (row + 1).cast("string")).alias("transaction_id"),
        uniform_int(seed, table, "store_id", row, 1, stores).cast("bigint").alias("store_id"),
        uniform_int(seed, table, "customer_id", row, 1, customers).cast("bigint")
        .alias("customer_id"),
        uniform_int(seed, table, "product_id", row, 1, products).cast("bigint")
        .alias("product_id"),
        choice(seed, table, "category", row, categories or feeds.KNOWN_CATEGORIES)
        .alias("category"),
        quantity.alias("quantity"), price.alias("price"), discount.alias("discount"),
        F.round(amount, 2).cast("double").alias("revenue"),
        choice(seed, table, "payment_type", row, PAYMENT_TYPES).alias("payment_type"),
        choice(seed, table, "region", row, regions or feeds.KNOWN_REGIONS).alias("region"),
        sold.alias("timestamp"), sold.alias("received_at"))


def generate_inventory(spark: SparkSession, products: int, seed: int, as_of: dt.date,
                       warehouses: int = 10, suppliers: int = 50,
                       partitions: int | None = None) -> DataFrame:
    """Exactly one stock row per product, as of ``as_of``."""
    table = "inventory"
    row = F.col("id")
    snapshot = F.lit(as_of.isoformat()).cast("date")
    return spark.range(1, products + 1, 1, partitions).select(
        row.alias("product_id"),
        uniform_int(seed, table, "warehouse_id", row, 1, warehouses).cast("bigint")
        .alias("warehouse_id"),
        uniform_int(seed, table, "stock_level", row, 50, 5000).cast("int").alias("stock_level"),
        uniform_int(seed, table, "reorder_point", row, 100, 500).cast("int")
        .alias("reorder_point"),
        uniform_int(seed, table, "supplier_id", row, 1, suppliers).cast("bigint")
        .alias("supplier_id"),
        F.date_sub(snapshot, uniform_int(seed, table, "last_restock_date", row, 0, 60)
                   .cast("int")).alias("last_restock_date"),
        snapshot.alias("snapshot_date"))


def generate_customer_events(spark: SparkSession, rows: int, customers: int, products: int,
                             seed: int, as_of: dt.datetime, days: int = 180,
                             partitions: int | None = None) -> DataFrame:
    """Independent events with sequential ids and no funnel order."""
    table = "customer_events"
    row = F.col("id")
    happened = _before(as_of, uniform_int(seed, table, "event_timestamp", row, 0,
                                          days * 86_400 - 1))
    return spark.range(0, rows, 1, partitions).select(
        F.concat(F.lit("E"), (row + 1).cast("string")).alias("event_id"),
        uniform_int(seed, table, "customer_id", row, 1, customers).cast("bigint")
        .alias("customer_id"),
        uniform_int(seed, table, "product_id", row, 1, products).cast("bigint")
        .alias("product_id"),
        choice(seed, table, "event_type", row, EVENT_TYPES).alias("event_type"),
        happened.alias("event_timestamp"), happened.alias("received_at"))


def generate_external_signals(spark: SparkSession, days: int, seed: int, as_of: dt.date,
                              partitions: int | None = None) -> DataFrame:
    """A gap-free run of ``days`` dates ending at ``as_of`` with three signals."""
    table = "external_signals"
    row = F.col("id")
    end = F.lit(as_of.isoformat()).cast("date")
    return spark.range(0, days, 1, partitions).select(
        F.date_sub(end, row.cast("int")).alias("date"),
        uniform_int(seed, table, "holiday_flag", row, 0, 1).cast("int").alias("holiday_flag"),
        uniform_fixed(seed, table, "temperature", row, 18, 42, 1).alias("temperature"),
        uniform_fixed(seed, table, "promotion_intensity", row, 0, 1, 2)
        .alias("promotion_intensity"))
