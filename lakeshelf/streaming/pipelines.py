"""Streaming event and sales pipelines.

Each pipeline first merges newly landed files into a first-arrival table
(:mod:`lakeshelf.streaming.arrivals`).  A second streaming query then reads that
table's new files and adds what they contribute:

* too-late rows go to a side table;
* counts, revenue and active customers are sums, so each batch appends its own
  share to a log and readers add the shares up.  The stream holds no totals;
* visits can go on in the next batch.  Open ones are handed from batch to batch;
  a visit is closed, and written for good, once no row on time can reach it.

A batch writes folders of its own, ``batch_id=<n>``, and rewrites them when it is
repeated after a restart.  All queries use ``trigger(availableNow=True)``: a run
consumes what has landed and stops; the next run resumes from the checkpoints.
Lateness is a row rule (arrival more than 48 hours after the event), applied as a
filter so that it does not depend on how files are batched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.clock import truncate_micros
from lakeshelf.functions.measures import finite_sum, validated_revenue
from lakeshelf.plans.layers.silver import EVENT_SURVIVOR_ORDER, valid_sale
from lakeshelf.session import materialize
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake
from lakeshelf.streaming.arrivals import (
    LATE_HOURS,
    arrival_stream,
    is_late,
    kept_rows,
    run_first_arrival,
)

EVENT_SCHEMA = feeds.ddl(feeds.EVENT_FIELDS)
SALES_SCHEMA = feeds.ddl(feeds.SALES_FIELDS)
VISIT_SCHEMA = ("customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                "events bigint")


def _truncate(column: str, micros: int) -> Column:
    """Timestamp truncated to a multiple of ``micros`` since the epoch."""
    return truncate_micros(column, micros)


def _kind() -> Column:
    return F.lower(F.trim(F.col("event_type")))


def joined_visits(visits: DataFrame) -> DataFrame:
    """Visits of a customer that overlap, joined to one; ``session_end`` is exclusive."""
    in_order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") >= reached, F.lit(True)).cast("int")
    return (visits.withColumn("_apart", apart).withColumn("_visit", F.sum("_apart").over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("customer_id", "_visit")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"), F.sum("events").alias("events"))
            .drop("_visit"))


class _Pipeline:
    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.base = f"{lake.root.rstrip('/')}/stream/{name}"

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def path(self, part: str) -> str:
        return f"{self.base}/{part}"

    def _derive(self, schema: str, add_batch) -> None:
        """Call ``add_batch(rows, batch_id)`` for the kept rows not yet added."""
        (arrival_stream(self.spark, self.path("kept"), schema)
         .writeStream.foreachBatch(add_batch)
         .option("checkpointLocation", self.path("checkpoints/derived"))
         .trigger(availableNow=True).start().awaitTermination())

    def _append(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.path(f"log/{table}/batch_id={batch_id}"))

    def _appended(self, table: str, schema: str, batch_id: int) -> DataFrame:
        """What one batch has appended to a log."""
        return self.spark.read.schema(schema).parquet(self.path(f"log/{table}/batch_id={batch_id}"))

    def _log(self, table: str, schema: str) -> DataFrame:
        """All that batches have appended to a log."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(f"log/{table}")).drop("batch_id")
        except AnalysisException:  # nothing has landed yet
            return self.spark.createDataFrame([], schema)


class EventStreams(_Pipeline):
    """Customer events: first arrivals, 5-minute counts, sliding active
    customers and session windows."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "events")

    def run(self, landing_dir: str) -> None:
        run_first_arrival(self.spark, landing_dir, EVENT_SCHEMA, self.path("kept"),
                          self.path("checkpoints/dedup"), "event_id",
                          EVENT_SURVIVOR_ORDER[:-1])
        self._derive(EVENT_SCHEMA, self._add_batch)

    def _add_batch(self, rows: DataFrame, batch_id: int) -> None:
        late = is_late("event_timestamp")
        self._append(rows.where(late), "late", batch_id)
        on_time = rows.where(~late)
        self._append(on_time.groupBy(_truncate("event_timestamp", 300_000_000).alias("window_start"),
                                     _kind().alias("event_type"))
                     .agg(F.count(F.lit(1)).alias("events"), F.max("received_at").alias("received_at")),
                     "event_counts_5min", batch_id)
        known = on_time.where(F.col("customer_id").isNotNull())
        self._append(known.groupBy(_truncate("event_timestamp", 900_000_000).alias("bucket"),
                                   "customer_id")
                     .agg(F.count(F.lit(1)).alias("events"), F.min("event_timestamp").alias("first_at"),
                          F.max("event_timestamp").alias("last_at")),
                     "active_buckets", batch_id)
        self._add_visits(self._last_arrival(batch_id), batch_id)

    def _last_arrival(self, batch_id: int) -> dt.datetime | None:
        """Latest arrival in a batch.  Its late rows and its 5-minute counts cover all of them."""
        arrivals = [self._appended(table, "received_at timestamp_ntz", batch_id)
                    for table in ("late", "event_counts_5min")]
        return arrivals[0].union(arrivals[1]).agg(F.max("received_at")).first()[0]

    def _add_visits(self, arrived: dt.datetime | None, batch_id: int) -> None:
        """Continue the open visits with a batch's events and close those that
        ended :data:`LATE_HOURS` before ``arrived``: later rows that are on time
        happened after them."""
        # A customer's events within 15 minutes are always one visit, so the buckets just
        # logged stand for them.  F.session_window would also join events exactly 30 minutes apart.
        visits = (self._appended("active_buckets", "customer_id bigint, first_at timestamp_ntz, "
                                                   "last_at timestamp_ntz, events bigint", batch_id)
                  .select("customer_id", F.col("first_at").alias("session_start"),
                          (F.col("last_at") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
                          "events"))
        if batch_id > 0:
            visits = visits.unionByName(self.spark.read.schema(VISIT_SCHEMA).parquet(
                self.path(f"open_visits/batch_id={batch_id - 1}")))
        folder = self.path(f"open_visits/batch_id={batch_id}")
        closed = F.lit(False) if arrived is None else (
            F.col("session_end") <= F.lit(arrived - dt.timedelta(hours=LATE_HOURS)))
        merged = materialize(joined_visits(visits))
        self._append(merged.where(closed), "session_windows", batch_id)
        merged.where(~closed).write.mode("overwrite").parquet(folder)
        self.lake.write(self.spark.read.schema(VISIT_SCHEMA).parquet(folder), "stream", "open_visits")

    def kept(self) -> DataFrame:
        return kept_rows(self.spark, self.path("kept"), EVENT_SCHEMA)

    def event_counts_5min(self) -> DataFrame:
        return (self._log("event_counts_5min",
                          "window_start timestamp_ntz, event_type string, events bigint")
                .groupBy("window_start", "event_type").agg(F.sum("events").alias("events")))

    def active_customers_sliding(self) -> DataFrame:
        """Distinct customers per one-hour window sliding by 15 minutes.

        Each 15-minute bucket of the log lies in four windows.  A customer counts
        once per window, with the first bucket there: the one whose predecessor
        lies before the window.  So only sums per window are left to shuffle.
        Predecessors are looked up day by day, which cuts busy customers into
        short pieces; a day includes the buckets that its last windows reach.
        """
        in_order = Window.partitionBy("customer_id", "day").orderBy("bucket")
        buckets = (self._log("active_buckets",
                             "bucket timestamp_ntz, customer_id bigint, events bigint")
                   .withColumn("day", F.explode(F.array_distinct(F.array(
                       F.to_date("bucket"), F.to_date(F.expr("bucket - INTERVAL 45 MINUTES"))))))
                   .withColumn("previous", F.lag("bucket").over(in_order)))
        windows = buckets.withColumn("window_start", F.explode(F.array(
            *[F.col("bucket") - F.expr(f"INTERVAL {m} MINUTES") for m in (0, 15, 30, 45)])))
        first = F.col("previous").isNull() | (F.col("previous") < F.col("window_start"))
        return (windows.where(F.to_date("window_start") == F.col("day")).groupBy("window_start")
                .agg(F.count_if(first).alias("active_customers"), F.sum("events").alias("events"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                        .alias("window_end"), "active_customers", "events"))

    def session_windows(self) -> DataFrame:
        """Closed visits and, as they stand, the open ones."""
        closed = self._log("session_windows", VISIT_SCHEMA)
        if not self.lake.exists("stream", "open_visits"):
            return closed
        return closed.unionByName(self.lake.read("stream", "open_visits"))


class SalesStreams(_Pipeline):
    """Till lines: first arrivals, live region and category KPIs, hourly
    store revenue."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "sales")

    def run(self, landing_dir: str) -> None:
        order = [c for c in feeds.SALES_COLUMNS if c not in ("transaction_id", "received_at")]
        run_first_arrival(self.spark, landing_dir, SALES_SCHEMA, self.path("kept"),
                          self.path("checkpoints/dedup"), "transaction_id", order)
        self._derive(SALES_SCHEMA, self._add_batch)

    def _add_batch(self, rows: DataFrame, batch_id: int) -> None:
        valid = (rows.where(F.coalesce(valid_sale(), F.lit(False)))
                 .withColumn("validated_revenue", validated_revenue()))
        self._append(valid.groupBy("region", "category")
                     .agg(F.sum("validated_revenue").alias("total_revenue"),
                          F.count("transaction_id").alias("transaction_count")),
                     "sales_kpis", batch_id)
        late = is_late("timestamp")
        self._append(valid.where(late), "late", batch_id)
        self._append(valid.where(~late)
                     .groupBy("store_id", _truncate("timestamp", 3_600_000_000).alias("hour_start"))
                     .agg(F.count(F.lit(1)).alias("transactions"),
                          finite_sum("validated_revenue").alias("revenue")),
                     "store_revenue_hourly", batch_id)

    def kept(self) -> DataFrame:
        return kept_rows(self.spark, self.path("kept"), SALES_SCHEMA)

    def sales_kpis(self) -> DataFrame:
        return (self._log("sales_kpis", "region string, category string, "
                                        "total_revenue double, transaction_count bigint")
                .groupBy("region", "category")
                .agg(F.sum("total_revenue").alias("total_revenue"),
                     F.sum("transaction_count").alias("transaction_count")))

    def store_revenue_hourly(self) -> DataFrame:
        return (self._log("store_revenue_hourly", "store_id bigint, hour_start timestamp_ntz, "
                                                  "transactions bigint, revenue double")
                .groupBy("store_id", "hour_start")
                .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue")))
