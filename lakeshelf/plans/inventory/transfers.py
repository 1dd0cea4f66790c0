"""Units to move between warehouses before anything is ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.plans.inventory.stock import current_inventory_state
from lakeshelf.plans.layers import silver


def warehouse_transfer_plan(current_stock: DataFrame) -> DataFrame:
    """Fill each product's low warehouses from those above their reorder point.

    Laid end to end, the largest first, the units to give and the units needed
    form two lines.  Where a giver's stretch overlaps a taker's, those units move.
    A product has one row per warehouse, so its lines are short.
    """
    spare = F.col("stock_level").cast("bigint") - F.col("reorder_point")
    stock = current_stock.select("product_id", "warehouse_id", spare.alias("spare")).where("spare <> 0")
    side = Window.partitionBy("product_id", F.col("spare") > 0).orderBy(F.abs("spare").desc(), "warehouse_id")
    lines = stock.withColumn("until", F.sum(F.abs("spare")).over(side.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("since", F.col("until") - F.abs("spare"))

    def stretches(condition: str, role: str) -> DataFrame:
        return lines.where(condition).select(
            "product_id", F.col("warehouse_id").alias(f"{role}_warehouse_id"),
            F.col("since").alias(f"{role}_since"), F.col("until").alias(f"{role}_until"))

    shared = F.least("from_until", "to_until") - F.greatest("from_since", "to_since")
    return (stretches("spare > 0", "from").join(stretches("spare < 0", "to"), "product_id")
            .select("product_id", "from_warehouse_id", "to_warehouse_id", shared.alias("units"))
            .where("units > 0"))


def warehouse_transfer_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers for the latest landed stock of every warehouse."""
    return warehouse_transfer_plan(current_inventory_state(silver.silver_inventory(spark, data_dir)))
