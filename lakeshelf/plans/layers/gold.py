"""Gold KPI tables and the marts that publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.layers import silver
from lakeshelf.sources.lake import Lake


def sales_kpis(clean_sales: DataFrame) -> DataFrame:
    """Revenue and transaction count per (region, category) as spelled.

    The sum is Spark's plain double sum (null when all values are null, NaN
    when any is NaN); the count skips the null transaction id.  A few dozen
    groups, so the partial aggregate leaves almost nothing to shuffle.
    """
    return (clean_sales.groupBy("region", "category")
            .agg(F.sum("validated_revenue").alias("total_revenue"),
                 F.count("transaction_id").alias("transaction_count")))


def inventory_kpis(clean_inventory: DataFrame) -> DataFrame:
    """Clean inventory rows per stock status (rows, not units)."""
    return clean_inventory.groupBy("inventory_status").agg(F.count(F.lit(1)).alias("count"))


def customer_kpis(clean_events: DataFrame) -> DataFrame:
    """Clean events per event type exactly as spelled (events, not customers)."""
    return clean_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def publish(lake: Lake, gold_table: str, mart_table: str) -> DataFrame:
    """Copy a gold table unchanged into the marts layer."""
    return lake.write(lake.read("gold", gold_table), "marts", mart_table)


def sales_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.of(spark, data_dir)
    return lake.write(sales_kpis(silver.silver_sales(spark, data_dir)), "gold", "sales_kpis")


def inventory_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.of(spark, data_dir)
    return lake.write(inventory_kpis(silver.silver_inventory(spark, data_dir)),
                      "gold", "inventory_kpis")


def customer_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.of(spark, data_dir)
    return lake.write(customer_kpis(silver.silver_events(spark, data_dir)),
                      "gold", "customer_kpis")


def sales_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold sales KPIs, then publish them as ``sales_mart``."""
    lake = Lake.of(spark, data_dir)
    lake.write(sales_kpis(silver.silver_sales(spark, data_dir)), "gold", "sales_kpis")
    return publish(lake, "sales_kpis", "sales_mart")


def inventory_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.of(spark, data_dir)
    lake.write(inventory_kpis(silver.silver_inventory(spark, data_dir)), "gold",
               "inventory_kpis")
    return publish(lake, "inventory_kpis", "inventory_mart")


def customer_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.of(spark, data_dir)
    lake.write(customer_kpis(silver.silver_events(spark, data_dir)), "gold", "customer_kpis")
    return publish(lake, "customer_kpis", "customer_mart")
