"""Low-stock alerts from the stream of stock changes.

An alert is raised when a product's stock in a warehouse falls below its reorder
point.  Whether it fell is a question of the change before, so each batch of the
stream hands on one row per product and warehouse: the stock after the latest
moment with changes and after the one before that.  These rows grow with the pairs,
not with the changes.  Batches compare whole tables, because a call of Python for
every pair takes far longer than the comparison.

Changes arrive in the order of ``changed_at``.  Of changes at the same moment the
lowest stock counts, also when they are read by different triggers: the alert
is then written again, and readers take the lowest stock.  So repeated rows,
stops and restarts don't change the alerts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.sources.lake import Lake
from lakeshelf.streaming.arrivals import arrival_stream

PAIR = ["product_id", "warehouse_id"]
CHANGE_SCHEMA = ("product_id bigint, warehouse_id bigint, changed_at timestamp_ntz, reason string, "
                 "stock_after int")
ALERT_SCHEMA = ("product_id bigint, warehouse_id bigint, changed_at timestamp_ntz, stock_after int, "
                "reorder_point int, supplier_id bigint")
LAST_SCHEMA = ("product_id bigint, warehouse_id bigint, last_at timestamp_ntz, last_stock int, "
               "stock_before int")


def stock_steps(changes: DataFrame, last: DataFrame) -> DataFrame:
    """Per pair and moment the lowest stock and the stock before that moment.

    ``last`` holds what earlier batches left of each pair.  Repeated rows, and those
    that don't lower the stock of the pair's last moment, are no steps.
    """
    moments = changes.groupBy(*PAIR, "changed_at").agg(F.min("stock_after").alias("stock_after"))
    later = F.col("last_at").isNull() | (F.col("changed_at") > F.col("last_at"))
    lower = (F.col("changed_at") == F.col("last_at")) & (F.col("stock_after") < F.col("last_stock"))
    in_order = Window.partitionBy(*PAIR).orderBy("changed_at")
    carried = F.when(later, F.col("last_stock")).otherwise(F.col("stock_before"))
    return (moments.join(last, PAIR, "left").where(later | lower)
            .select(*PAIR, "changed_at", "stock_after",
                    F.coalesce(F.lag("stock_after").over(in_order), carried).alias("stock_before")))


def last_steps(last: DataFrame, steps: DataFrame) -> DataFrame:
    """What the next batch has to know of each pair."""
    latest = steps.select(*PAIR, F.col("changed_at").alias("last_at"),
                          F.col("stock_after").alias("last_stock"), "stock_before")
    newest = F.max_by(F.struct("last_at", "last_stock", "stock_before"),
                      F.struct("last_at", -F.col("last_stock")))
    return last.unionByName(latest).groupBy(*PAIR).agg(newest.alias("newest")).select(*PAIR, "newest.*")


class StockAlerts:
    """Alerts below one lake; each run reads what has landed since the last."""

    def __init__(self, lake: Lake, inventory_state: DataFrame):
        self.lake = lake
        self.base = f"{lake.root.rstrip('/')}/stream/stock-alerts"
        self.limits = inventory_state.where(F.col("reorder_point").isNotNull()).select(
            *PAIR, "reorder_point", "supplier_id")

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def run(self, landing_dir: str) -> None:
        """Write the alerts of all changes not read yet."""
        counted = arrival_stream(self.spark, landing_dir, CHANGE_SCHEMA).where(
            "warehouse_id is not null and changed_at is not null and stock_after >= 0")
        (counted.writeStream.foreachBatch(self._add_batch)
         .option("checkpointLocation", f"{self.base}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def _add_batch(self, changes: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a stop replaces its own folders.
        last = self._last(batch_id - 1)
        steps = stock_steps(changes, last).join(self.limits, PAIR).persist()
        try:
            fell = (F.col("stock_after") < F.col("reorder_point")) & F.coalesce(
                F.col("stock_before") >= F.col("reorder_point"), F.lit(True))
            (steps.where(fell).select(*PAIR, "changed_at", "stock_after", "reorder_point", "supplier_id")
             .write.mode("overwrite").parquet(f"{self.base}/alerts/batch_id={batch_id}"))
            last_steps(last, steps).write.mode("overwrite").parquet(f"{self.base}/last/batch_id={batch_id}")
        finally:
            steps.unpersist()

    def _last(self, batch_id: int) -> DataFrame:
        """The last stock of each pair after a batch; none before the first."""
        if batch_id < 0:
            return self.spark.createDataFrame([], LAST_SCHEMA)
        return self.spark.read.schema(LAST_SCHEMA).parquet(f"{self.base}/last/batch_id={batch_id}")

    def alerts(self) -> DataFrame:
        """All alerts so far."""
        try:
            written = self.spark.read.schema(ALERT_SCHEMA).parquet(f"{self.base}/alerts")
        except AnalysisException:  # nothing has landed yet
            written = self.spark.createDataFrame([], ALERT_SCHEMA)
        return (written.groupBy(*PAIR, "changed_at", "reorder_point", "supplier_id")
                .agg(F.min("stock_after").alias("stock_after"))
                .select(*PAIR, "changed_at", "stock_after", "reorder_point", "supplier_id"))
