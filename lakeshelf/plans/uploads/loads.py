"""Loads into the clean sales table: store uploads, corrections, increments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import validated_revenue
from lakeshelf.operators.dedup import keep_first
from lakeshelf.plans.layers import silver
from lakeshelf.plans.layers.bronze import with_lineage
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake
from lakeshelf.sources.uploads import DECLARED_NAMES, file_headers, parse_upload_lines

UPLOAD_COLUMNS = DECLARED_NAMES + ["file_name", "line_no", "received_at"]
CLEAN_COLUMNS = feeds.SALES_COLUMNS + ["validated_revenue"]


def ingest_pos_feed_files(lines: DataFrame, lake: Lake,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Write bronze ``uploads`` (valid lines, tagged POS_SYSTEM) and the
    upload quarantine; return the bronze table.

    Lines are parsed once into ``state/upload_lines``; both outputs filter
    that table.  (Filtering the parse directly would let the optimizer copy
    the whole field-splitting expression into every column it feeds.)
    """
    parsed = lake.write(parse_upload_lines(lines).drop("_fields", "_text"), "state",
                        "upload_lines")
    rejected = parsed.where(~F.col("valid")).select("file_name", "line_no", "line", "reason")
    rows = with_lineage(parsed.where("valid").select(*UPLOAD_COLUMNS),
                        feeds.SOURCE_TAGS[feeds.POS_TRANSACTIONS], as_of)
    with ThreadPoolExecutor(max_workers=2) as pool:
        quarantined = pool.submit(lake.write, rejected, "quarantine", "uploads")
        landed = pool.submit(lake.write, rows, "bronze", "uploads")
        quarantined.result()
        return landed.result()


def feed_upload_audit(lines: DataFrame) -> DataFrame:
    """Per uploaded file: header check and loaded or quarantined line counts."""
    parsed = parse_upload_lines(lines)
    counts = (parsed.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count_if("valid").alias("valid_lines")))
    files = (lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
             .join(file_headers(lines).select("file_name", "header_ok"), "file_name", "left"))
    out = files.join(counts, "file_name", "left").fillna(0, ["data_lines", "valid_lines"])
    return out.select(
        "file_name",
        F.regexp_extract("file_name", r"store_([0-9]+)", 1).try_cast("bigint").alias("store_id"),
        "received_at", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("valid_lines").cast("bigint").alias("valid_lines"),
        (F.col("data_lines") - F.col("valid_lines")).cast("bigint").alias("quarantined_lines"))


def latest_corrections(uploads: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Per transaction id the upload line arriving last (ties: larger file
    name, then larger line number), within each value of the ``batch`` columns."""
    rows = uploads.where(F.col("transaction_id").isNotNull())
    order = [F.col("received_at").desc(), F.col("file_name").desc(), F.col("line_no").desc()]
    return keep_first(rows, [*batch, "transaction_id"], order)


def upsert_corrections(clean_sales: DataFrame, uploads: DataFrame) -> DataFrame:
    """Clean sales with upload corrections applied by transaction_id.

    Ids present in the uploads take the latest upload's values (or are
    inserted); such rows are validated again and dropped when quantity or
    price is not above 0.  Other rows are unchanged, so applying the same
    uploads twice gives the same table.
    """
    latest = latest_corrections(uploads).select(*feeds.SALES_COLUMNS)
    ids = latest.select("transaction_id")
    kept = clean_sales.join(ids, "transaction_id", "left_anti")
    changed = (latest.where(F.coalesce(silver.valid_sale(), F.lit(False)))
               .withColumn("validated_revenue", validated_revenue()))
    return kept.select(*CLEAN_COLUMNS).unionByName(changed.select(*CLEAN_COLUMNS))


def merge_corrections_into(lake: Lake, uploads: DataFrame) -> DataFrame:
    """Merge uploads into ``silver/sales`` of ``lake`` and return the table.

    The merge is written as a new version of the table, so readers of the
    previous version are undisturbed and a failed merge changes nothing.
    """
    merged = upsert_corrections(lake.read("silver", "sales"), uploads)
    return lake.write(merged, "silver", "sales")


def merge_by_key(survivors: DataFrame, batch: DataFrame) -> DataFrame:
    """Survivors after a batch: only ids that occur in the batch are
    re-decided (null ids are one id); all other rows pass through.

    Adaptive execution broadcasts a small batch's ids, so the semi and anti
    joins then read the survivors table without shuffling it.
    """
    ids = batch.select(F.col("transaction_id").alias("_id")).distinct()
    same_id = F.col("transaction_id").eqNullSafe(F.col("_id"))
    untouched = survivors.join(ids, same_id, "left_anti")
    touched = survivors.join(ids, same_id, "left_semi")
    return untouched.unionByName(silver.sales_survivors(touched.unionByName(batch)))


class IncrementalSalesLoad:
    """Arrival-day batches merged into the clean sales table, resumable.

    ``state/sales_survivors`` keeps the chosen row per transaction id among
    all rows seen so far *before* validation, so that a later row sorting
    first can still replace (or remove) a kept sale exactly as a one-shot
    clean would.  ``state/sales_progress`` records the last committed
    arrival day and is written last: a run that stops earlier leaves the
    previous commit in force, and the next run redoes the uncommitted days.
    """

    def __init__(self, lake: Lake):
        self.lake = lake

    def last_committed_day(self) -> dt.date | None:
        if not self.lake.exists("state", "sales_progress"):
            return None
        row = self.lake.read("state", "sales_progress").agg(F.max("last_day")).first()
        return row[0]

    def run(self, sales: DataFrame, until: dt.date | None = None) -> DataFrame:
        """Take every arrival day after the last committed one (up to
        ``until``), merge it, commit, and return the clean table."""
        last = self.last_committed_day()
        day = F.to_date("received_at")
        batch = sales.select(*feeds.SALES_COLUMNS)
        if last is not None:
            batch = batch.where(day > F.lit(last))
        if until is not None:
            batch = batch.where(day <= F.lit(until))
        newest = batch.agg(F.max(day)).first()[0]
        if newest is None:
            return self.lake.read("silver", "sales")
        if last is None:
            merged = silver.sales_survivors(batch)
        else:
            merged = merge_by_key(self.lake.read("state", "sales_survivors"), batch)
        survivors = self.lake.write(merged, "state", "sales_survivors")
        clean = (survivors.where(F.coalesce(silver.valid_sale(), F.lit(False)))
                 .withColumn("validated_revenue", validated_revenue()))
        table = self.lake.write(clean, "silver", "sales")
        progress = self.lake.spark.createDataFrame([(newest,)], "last_day date")
        self.lake.write(progress, "state", "sales_progress")
        return table


def ingest_pos_feed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed store uploads into bronze and quarantine tables."""
    return ingest_pos_feed_files(feeds.feed_lines(spark, data_dir), Lake.of(spark, data_dir))


def feed_upload_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check and line counts per landed upload file."""
    return feed_upload_audit(feeds.feed_lines(spark, data_dir))


def upsert_sales_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed sales, then merge the landed uploads into them."""
    lake = Lake.fresh(spark, "upsert")
    lake.write(silver.silver_sales(spark, data_dir), "silver", "sales")
    uploads = ingest_pos_feed_files(feeds.feed_lines(spark, data_dir), lake)
    return merge_corrections_into(lake, uploads)


def incremental_sales_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed in two runs, stopping halfway through the arrival
    days and resuming, and return the clean table."""
    sales = feeds.sales(spark, data_dir)
    span = sales.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    load = IncrementalSalesLoad(Lake.fresh(spark, "incremental"))
    if span[0] is not None:
        load.run(sales, until=span[0] + (span[1] - span[0]) / 2)
    return load.run(sales)


def late_correction_impact(clean_sales: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per store and sale day, revenue and transactions before and after the
    upload corrections are merged; only days that change are listed.

    Revenue sums validated_revenue skipping null and NaN; a day missing on
    one side counts 0 there.
    """
    def daily(rows: DataFrame, suffix: str) -> DataFrame:
        revenue = F.when(~F.isnan("validated_revenue"), F.col("validated_revenue"))
        return (rows.where(F.col("timestamp").isNotNull())
                .groupBy("store_id", F.to_date("timestamp").alias("sale_date"))
                .agg(F.coalesce(F.sum(revenue), F.lit(0.0)).alias(f"revenue_{suffix}"),
                     F.count(F.lit(1)).alias(f"transactions_{suffix}")))

    before = daily(clean_sales, "before")
    after = daily(upsert_corrections(clean_sales, uploads), "after")
    both = before.join(after, ["store_id", "sale_date"], "full_outer").fillna(
        0, ["revenue_before", "revenue_after", "transactions_before", "transactions_after"])
    both = both.withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
    changed = ((F.abs("revenue_change") > 1e-9)
               | (F.col("transactions_after") != F.col("transactions_before")))
    return both.where(changed).select("store_id", "sale_date", "revenue_before",
                                      "revenue_after", "revenue_change",
                                      "transactions_before", "transactions_after")


def late_correction_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store revenue changes caused by the landed store uploads."""
    uploads = ingest_pos_feed_files(feeds.feed_lines(spark, data_dir),
                                    Lake.of(spark, data_dir))
    return late_correction_impact(silver.silver_sales(spark, data_dir), uploads)
