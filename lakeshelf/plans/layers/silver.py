"""Silver: deduplicate, validate and derive.

Sales are deduplicated *before* they are validated: the survivor of a
transaction id is chosen among all its rows, and if it fails a rule the id is
lost even when another of its rows would pass.  This is the documented
behaviour of the platform and the incremental and streaming loads reproduce
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import inventory_status, validated_revenue
from lakeshelf.operators.dedup import ascending_nulls_last, keep_first
from lakeshelf.session import materialize
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

SALES_KEY = "transaction_id"
EVENT_KEY = "event_id"
# Survivor order of a repeated event id.
EVENT_SURVIVOR_ORDER = ["customer_id", "product_id", "event_type", "event_timestamp",
                        "received_at"]
SIGNAL_DEFAULTS = {"holiday_flag": 0, "promotion_intensity": 0.0}


def sales_survivor_order() -> list:
    """Survivor order of a repeated transaction id: the other twelve sales
    columns in table order, ascending, nulls last (NaN above numbers)."""
    return ascending_nulls_last([c for c in feeds.SALES_COLUMNS if c != SALES_KEY])


def sales_survivors(sales: DataFrame) -> DataFrame:
    """One row per transaction_id (null ids are one id)."""
    return keep_first(sales.select(*feeds.SALES_COLUMNS), [SALES_KEY], sales_survivor_order())


def valid_sale() -> F.Column:
    """Quantity and price above 0; null fails, NaN price passes."""
    return (F.col("quantity") > 0) & (F.col("price") > 0)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate, drop invalid survivors, derive ``validated_revenue``."""
    return valid_survivors(sales_survivors(sales))


def valid_survivors(survivors: DataFrame) -> DataFrame:
    """The clean table from one row per transaction_id."""
    return (survivors.where(F.coalesce(valid_sale(), F.lit(False)))
            .withColumn("validated_revenue", validated_revenue()))


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Drop negative and missing stock (zero stays); classify the rest."""
    return (inventory.select(*feeds.INVENTORY_COLUMNS)
            .where(F.col("stock_level") >= 0)
            .withColumn("inventory_status", inventory_status()))


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event_id; event types are kept as sent."""
    return keep_first(events.select(*feeds.EVENT_COLUMNS), [EVENT_KEY],
                      ascending_nulls_last(EVENT_SURVIVOR_ORDER))


def clean_signals(signals: DataFrame) -> DataFrame:
    """Default a missing holiday flag to 0 and a missing or NaN promotion
    level to 0.0; no row is added or removed."""
    return signals.select(*feeds.SIGNAL_COLUMNS).fillna(SIGNAL_DEFAULTS)


def silver_sales(spark: SparkSession, data_dir: str | Lake) -> DataFrame:
    """Clean sales as a lazy plan over the landed feed, or as a lake stores them."""
    if isinstance(data_dir, Lake):
        return data_dir.read("silver", "sales")
    return clean_sales(feeds.sales(spark, data_dir))


def silver_events(spark: SparkSession, data_dir: str | Lake) -> DataFrame:
    """Clean customer events as a lazy plan over the landed feed, or as a lake stores them."""
    if isinstance(data_dir, Lake):
        return data_dir.read("silver", "customer_events")
    return clean_events(feeds.events(spark, data_dir))


def silver_inventory(spark: SparkSession, data_dir: str | Lake) -> DataFrame:
    """Clean inventory snapshots as a lazy plan over the landed feed, or as a lake stores them."""
    if isinstance(data_dir, Lake):
        return data_dir.read("silver", "inventory")
    return clean_inventory(feeds.inventory(spark, data_dir))


def silver_signals(spark: SparkSession, data_dir: str | Lake) -> DataFrame:
    """Clean daily signals as a lazy plan over the landed feed, or as a lake stores them."""
    if isinstance(data_dir, Lake):
        return data_dir.read("silver", "external_signals")
    return clean_signals(feeds.signals(spark, data_dir))


def silver_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver ``sales`` table and return it."""
    return Lake.of(spark, data_dir).write(clean_sales(feeds.sales(spark, data_dir)), "silver", "sales")


def silver_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver ``inventory`` table and return it."""
    return Lake.of(spark, data_dir).write(clean_inventory(feeds.inventory(spark, data_dir)),
                                             "silver", "inventory")


def silver_customer_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver ``customer_events`` table and return it."""
    return Lake.of(spark, data_dir).write(clean_events(feeds.events(spark, data_dir)),
                                             "silver", "customer_events")


def silver_external_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver ``external_signals`` table and return it."""
    return Lake.of(spark, data_dir).write(clean_signals(feeds.signals(spark, data_dir)),
                                             "silver", "external_signals")


def rejected_sales(sales: DataFrame, survivors: DataFrame | None = None) -> DataFrame:
    """Every input row the sales cleaning drops, with the reason.

    'duplicate' rows are the input minus the survivors as a multiset (of
    exact repeats one copy survives); surviving rows that fail validation are
    'bad_quantity' or, failing only the price rule, 'bad_price'.  The
    multiset difference aggregates on all columns with map-side combining,
    so heavily repeated rows do not gather in one task.
    """
    rows = sales.select(*feeds.SALES_COLUMNS)
    survivors = sales_survivors(rows) if survivors is None else survivors
    duplicates = rows.exceptAll(survivors).withColumn("reason", F.lit("duplicate"))
    quantity_ok = F.coalesce(F.col("quantity") > 0, F.lit(False))
    price_ok = F.coalesce(F.col("price") > 0, F.lit(False))
    failed = (survivors.where(~(quantity_ok & price_ok))
              .withColumn("reason", F.when(~quantity_ok, F.lit("bad_quantity"))
                          .otherwise(F.lit("bad_price"))))
    return duplicates.unionByName(failed)


def quarantine_rejected_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver sales and, beside them, the rows that cleaning dropped;
    return the latter."""
    lake = Lake.of(spark, data_dir)
    sales = feeds.sales(spark, data_dir)
    survivors = materialize(sales_survivors(sales))  # both tables derive from it
    lake.write(valid_survivors(survivors), "silver", "sales")
    return lake.write(rejected_sales(sales, survivors), "quarantine", "sales")
