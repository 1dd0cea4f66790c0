"""The raw retail feeds: names, declared schemas, keys and source tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.sources.files import csv_scan
from lakeshelf.sources.lake import Lake

POS_TRANSACTIONS = "pos_transactions"
CUSTOMER_EVENTS = "customer_events"
INVENTORY_SNAPSHOTS = "inventory_snapshots"
EXTERNAL_SIGNALS = "external_signals"
POS_FEED_LINES = "pos_feed_lines"
RECEIPT_LINES = "receipt_lines"
STOCK_CHANGES = "stock_changes"

# Columns of each feed in table order, with their Spark SQL types.
SALES_FIELDS = [
    ("transaction_id", "string"), ("store_id", "bigint"), ("customer_id", "bigint"),
    ("product_id", "bigint"), ("category", "string"), ("quantity", "int"),
    ("price", "double"), ("discount", "double"), ("revenue", "double"),
    ("payment_type", "string"), ("region", "string"), ("timestamp", "timestamp_ntz"),
    ("received_at", "timestamp_ntz"),
]
EVENT_FIELDS = [
    ("event_id", "string"), ("customer_id", "bigint"), ("product_id", "bigint"),
    ("event_type", "string"), ("event_timestamp", "timestamp_ntz"),
    ("received_at", "timestamp_ntz"),
]
INVENTORY_FIELDS = [
    ("product_id", "bigint"), ("warehouse_id", "bigint"), ("stock_level", "int"),
    ("reorder_point", "int"), ("supplier_id", "bigint"), ("last_restock_date", "date"),
    ("snapshot_date", "date"),
]
SIGNAL_FIELDS = [
    ("date", "date"), ("holiday_flag", "int"), ("temperature", "double"),
    ("promotion_intensity", "double"),
]
FEED_LINE_FIELDS = [
    ("file_name", "string"), ("line_no", "bigint"), ("line", "string"),
    ("received_at", "timestamp_ntz"),
]

SALES_COLUMNS = [name for name, _ in SALES_FIELDS]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
INVENTORY_COLUMNS = [name for name, _ in INVENTORY_FIELDS]
SIGNAL_COLUMNS = [name for name, _ in SIGNAL_FIELDS]

# The twelve sales columns a till or store upload declares (all but received_at).
DECLARED_SALES_FIELDS = SALES_FIELDS[:12]

# Source tags stamped on bronze rows, one per feed.
SOURCE_TAGS = {
    POS_TRANSACTIONS: "POS_SYSTEM",
    INVENTORY_SNAPSHOTS: "ERP_SYSTEM",
    CUSTOMER_EVENTS: "DIGITAL_EVENTS",
    EXTERNAL_SIGNALS: "EXTERNAL_SIGNALS",
}

# Bronze (and silver) table of each feed.
LAYER_TABLES = {
    POS_TRANSACTIONS: "sales",
    INVENTORY_SNAPSHOTS: "inventory",
    CUSTOMER_EVENTS: "customer_events",
    EXTERNAL_SIGNALS: "external_signals",
}
DECLARED_FIELDS = {
    POS_TRANSACTIONS: SALES_FIELDS,
    INVENTORY_SNAPSHOTS: INVENTORY_FIELDS,
    CUSTOMER_EVENTS: EVENT_FIELDS,
    EXTERNAL_SIGNALS: SIGNAL_FIELDS,
}

# Values the feeds are expected to use, exactly as spelled.
KNOWN_REGIONS = ["Metro", "Harbor", "Lakeside", "Upland", "Valley", "Prairie"]
KNOWN_CATEGORIES = ["Bakery", "Frozen", "Fresh Produce", "Pantry", "Drinks", "Home Care",
                    "Baby Care", "Pet Care", "Crème & Dairy", "Deli"]
KNOWN_EVENT_TYPES = ["view", "search", "add_to_cart", "remove_from_cart", "checkout",
                     "purchase", "wishlist_add"]


def ddl(fields: list[tuple[str, str]]) -> str:
    """Spark DDL string for a field list, quoting every name."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def read_csv_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed landed as ``<data_dir>/<name>.csv`` under its declared
    schema; a malformed value or a header out of order fails the load."""
    return csv_scan(spark, f"{data_dir.rstrip('/')}/{name}.csv", ddl(DECLARED_FIELDS[name]),
                    strict=True, line_breaks=True)


def read_table(spark: SparkSession, data_dir: str | Lake, name: str) -> DataFrame:
    """Read one landed feed table ``<data_dir>/<name>.parquet``, or the raw
    rows that a lake keeps of it in its bronze layer.

    Nothing is selected here: Catalyst prunes the columns and pushes the
    filters of whatever plan is built on top into the Parquet scan.
    """
    if isinstance(data_dir, Lake):
        return data_dir.read("bronze", LAYER_TABLES.get(name, name)).drop(
            "ingestion_timestamp", "source_system")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POS_TRANSACTIONS)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_EVENTS)


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVENTORY_SNAPSHOTS)


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTERNAL_SIGNALS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POS_FEED_LINES)
