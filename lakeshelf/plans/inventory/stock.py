"""Stock reports over the monthly inventory snapshots.

A product-warehouse pair has one row per month-end snapshot, so every
per-pair window below spans at most one row per snapshot date: bounded by
the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.measures import LOW_STOCK
from lakeshelf.operators.dedup import ascending_nulls_last, keep_first
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

PAIR = ["product_id", "warehouse_id"]
# Tie-break among several rows of one pair on one snapshot date.
ROW_ORDER = ["stock_level", "reorder_point", "supplier_id", "last_restock_date"]
STATE_COLUMNS = feeds.INVENTORY_COLUMNS + ["inventory_status"]
VELOCITY_DAYS = 28
VERSION_SCHEMA = ("product_id bigint, warehouse_id bigint, valid_from date, valid_to date, "
                  "reorder_point int, inventory_status string, snapshots bigint, "
                  "is_current boolean, last_snapshot date")


def pair_snapshots(clean_inventory: DataFrame) -> DataFrame:
    """One row per pair and snapshot date (rows without a warehouse dropped)."""
    rows = clean_inventory.where(F.col("warehouse_id").isNotNull())
    return keep_first(rows, PAIR + ["snapshot_date"], ascending_nulls_last(ROW_ORDER))


def merge_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one snapshot's clean rows into the current-state table.

    The later snapshot date wins per pair; on the same date the row order
    decides, so re-applying a snapshot changes nothing.
    """
    return _latest_per_pair(current.select(*STATE_COLUMNS).unionByName(
        snapshot.where(F.col("warehouse_id").isNotNull()).select(*STATE_COLUMNS)))


def _latest_per_pair(rows: DataFrame) -> DataFrame:
    order = [F.col("snapshot_date").desc()] + ascending_nulls_last(ROW_ORDER)
    return keep_first(rows, PAIR, order)


def current_inventory_state(clean_inventory: DataFrame) -> DataFrame:
    """Latest row per pair: the result of merging every snapshot in order."""
    return _latest_per_pair(clean_inventory.where(F.col("warehouse_id").isNotNull())
                            .select(*STATE_COLUMNS))


def apply_snapshots(lake: Lake, clean_inventory: DataFrame, dates: list) -> DataFrame:
    """Merge the given snapshot dates one at a time into ``state/inventory``
    of ``lake``, in date order, and return the final table."""
    if lake.exists("state", "inventory"):
        current = lake.read("state", "inventory")
    else:
        current = clean_inventory.select(*STATE_COLUMNS).limit(0)
    for day in sorted(dates):
        merged = merge_snapshot(current, clean_inventory.where(F.col("snapshot_date") == day))
        current = lake.write(merged, "state", "inventory")
    return current


def inventory_history_scd2(clean_inventory: DataFrame) -> DataFrame:
    """Versioned history of each pair's reorder point and stock status."""
    rows = pair_snapshots(clean_inventory)
    by_pair = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    changed = (~F.lag("reorder_point").over(by_pair).eqNullSafe(F.col("reorder_point"))
               | ~F.lag("inventory_status").over(by_pair).eqNullSafe(F.col("inventory_status"))
               | F.lag("snapshot_date").over(by_pair).isNull())
    rows = rows.withColumn("_new", F.when(changed, 1).otherwise(0))
    rows = rows.withColumn("_version", F.sum("_new").over(
        by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = (rows.groupBy(*PAIR, "_version")
                .agg(F.min("snapshot_date").alias("valid_from"),
                     F.first("reorder_point", ignorenulls=False).alias("reorder_point"),
                     F.first("inventory_status").alias("inventory_status"),
                     F.count(F.lit(1)).alias("snapshots")))
    by_version = Window.partitionBy(*PAIR).orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(by_version))
    return versions.select(*PAIR, "valid_from", "valid_to", "reorder_point", "inventory_status",
                           "snapshots", F.col("valid_to").isNull().alias("is_current"))


def merge_versions(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one snapshot's clean rows into a version table.

    A pair whose values changed gets its open version closed and a new one
    opened; an unchanged pair's open version counts one more snapshot.
    ``last_snapshot`` tells which snapshots a version has seen, so reapplying
    one changes nothing.
    """
    values = ["reorder_point", "inventory_status"]
    opened = history.where("is_current").select(
        *PAIR, F.struct("valid_from", *values, "snapshots", "last_snapshot").alias("open"))
    arrived = pair_snapshots(snapshot).select(*PAIR, F.struct("snapshot_date", *values).alias("new"))
    both = (opened.unionByName(arrived, allowMissingColumns=True).groupBy(*PAIR)
            .agg(F.max("open").alias("open"), F.max("new").alias("new")))

    def version(source: str, start, end, snapshots, last):
        return F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"),
                        *[F.col(f"{source}.{v}").alias(v) for v in values],
                        snapshots.cast("bigint").alias("snapshots"),
                        end.isNull().alias("is_current"), last.alias("last_snapshot"))

    day, start = F.col("new.snapshot_date"), F.col("open.valid_from")
    count, last, no_end = F.col("open.snapshots"), F.col("open.last_snapshot"), F.lit(None)
    started = version("new", day, no_end, F.lit(1), day)
    seen = F.col("new").isNull() | F.coalesce(day <= last, F.lit(False))
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"open.{v}").eqNullSafe(F.col(f"new.{v}"))
    versions = (F.when(seen, F.array(version("open", start, no_end, count, last)))
                .when(F.col("open").isNull(), F.array(started))
                .when(same, F.array(version("open", start, no_end, count + 1, day)))
                .otherwise(F.array(version("open", start, day, count, last), started)))
    merged = both.select(*PAIR, F.inline(versions))
    return history.where("not is_current").unionByName(merged)


def apply_versions(lake: Lake, clean_inventory: DataFrame, dates: list) -> DataFrame:
    """Merge the given snapshot dates one at a time into
    ``state/inventory_versions`` of ``lake``, in date order."""
    if lake.exists("state", "inventory_versions"):
        history = lake.read("state", "inventory_versions")
    else:
        history = clean_inventory.sparkSession.createDataFrame([], VERSION_SCHEMA)
    for day in sorted(dates):
        merged = merge_versions(history, clean_inventory.where(F.col("snapshot_date") == day))
        history = lake.write(merged, "state", "inventory_versions")
    return history


def snapshot_dates(clean_inventory: DataFrame) -> list:
    """The dates that have a snapshot (a few per month, whatever the data)."""
    dates = clean_inventory.where(F.col("snapshot_date").isNotNull()).select("snapshot_date")
    return [row[0] for row in dates.distinct().collect()]


def stock_status_transitions(clean_inventory: DataFrame) -> DataFrame:
    """Pairs moving from one status to another between consecutive snapshots."""
    rows = pair_snapshots(clean_inventory)
    by_pair = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    moves = rows.select("snapshot_date", F.lag("inventory_status").over(by_pair)
                        .alias("from_status"), F.col("inventory_status").alias("to_status"),
                        F.lag("snapshot_date").over(by_pair).alias("_prev"))
    return (moves.where(F.col("_prev").isNotNull())
            .groupBy("snapshot_date", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("pairs")))


def reorder_recommendations(clean_inventory: DataFrame, clean_sales: DataFrame,
                            days: int = VELOCITY_DAYS) -> DataFrame:
    """Low-stock pairs with the product's recent daily sales and stock cover."""
    low = current_inventory_state(clean_inventory).where(F.col("inventory_status") == LOW_STOCK)
    daily = materialize(clean_sales.where(F.col("timestamp").isNotNull())
                        .groupBy("product_id", F.to_date("timestamp").alias("sale_date"))
                        .agg(F.sum("quantity").alias("_units")))
    as_of = daily.agg(F.max("sale_date")).first()[0]
    recent = (daily.where((F.col("sale_date") > F.date_sub(F.lit(as_of), days))
                          & (F.col("sale_date") <= F.lit(as_of)))
              .groupBy("product_id").agg((F.sum("_units") / days).alias("_daily")))
    out = low.join(recent, "product_id", "left").withColumn(
        "daily_units", F.coalesce("_daily", F.lit(0.0)))
    cover = F.when(F.col("daily_units") != 0, F.col("stock_level") / F.col("daily_units"))
    return out.select("product_id", "warehouse_id", "stock_level", "reorder_point",
                      "supplier_id", "daily_units", cover.alias("days_of_cover"))


def warehouse_stock_summary(clean_inventory: DataFrame) -> DataFrame:
    """Per warehouse and snapshot: products, units, low-stock products and
    mean restock age (exact repeated rows counted once)."""
    rows = clean_inventory.where(F.col("warehouse_id").isNotNull()).distinct()
    low_product = F.when(F.col("inventory_status") == LOW_STOCK, F.col("product_id"))
    age = F.datediff("snapshot_date", "last_restock_date")
    return (rows.groupBy("warehouse_id", "snapshot_date")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.sum("stock_level").alias("units"),
                 F.countDistinct(low_product).alias("low_stock_products"),
                 F.avg(age).alias("avg_restock_age_days")))


def supplier_low_stock(inventory: DataFrame) -> DataFrame:
    """Per supplier, its pairs below reorder point in the latest snapshot."""
    latest = inventory.agg(F.max("snapshot_date").alias("_latest"))
    rows = (silver.clean_inventory(inventory).join(F.broadcast(latest),
                                                   F.col("snapshot_date") == F.col("_latest"))
            .where(F.col("supplier_id").isNotNull()).drop("_latest").distinct())
    low = F.col("inventory_status") == LOW_STOCK
    out = (rows.groupBy("supplier_id")
           .agg(F.countDistinct("product_id", "warehouse_id").alias("pairs"),
                F.countDistinct(F.when(low, F.col("product_id")),
                                F.when(low, F.col("warehouse_id")))
                .alias("low_stock_pairs")))
    share = F.when(F.col("pairs") != 0, F.col("low_stock_pairs") / F.col("pairs"))
    return out.withColumn("low_stock_share", share)


def _over_inventory(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(silver.silver_inventory(spark, data_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__.splitlines()[0]} (over the landed snapshots)"
    return job


def stored_snapshots(lake: Lake, clean_inventory: DataFrame) -> DataFrame:
    """The clean rows, partitioned by date, so that each merge reads one snapshot only."""
    return lake.write(clean_inventory, "state", "clean_snapshots", ["snapshot_date"])


def current_inventory_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed snapshots, in date order, into one current row per pair."""
    lake = Lake.fresh(spark, "stock")
    clean = stored_snapshots(lake, silver.silver_inventory(spark, data_dir))
    return apply_snapshots(lake, clean, snapshot_dates(clean))


def inventory_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed snapshots, in date order, into versions per pair."""
    lake = Lake.fresh(spark, "stock")
    clean = stored_snapshots(lake, silver.silver_inventory(spark, data_dir))
    return apply_versions(lake, clean, snapshot_dates(clean)).drop("last_snapshot")


stock_status_transitions_job = _over_inventory(stock_status_transitions)
warehouse_stock_summary_job = _over_inventory(warehouse_stock_summary)


def supplier_low_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier low-stock shares in the latest landed snapshot."""
    return supplier_low_stock(feeds.inventory(spark, data_dir))


def reorder_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-stock pairs with sales velocity from the landed feeds."""
    return reorder_recommendations(silver.silver_inventory(spark, data_dir),
                                   silver.silver_sales(spark, data_dir))
