"""Gold sales KPIs kept right while store uploads correct the sales.

Each arrival day of the uploads is one batch.  A batch takes the values that its
corrections replace back from the KPIs of their groups and adds the new ones, so
its cost follows the corrections and not the groups' size.

What all waiting days change is worked out in one pass: per id the row that each
correction replaces, and per group the running sums.  Each day then needs a KPI table
and a commit of its own.  Those of all days are written together, and the days are
merged by publishing them in order.

Revenue is kept as an exact decimal sum next to counts of missing, NaN and
infinite values.  Subtracting therefore never leaves a rounding rest, and a group
gets its number back when its last NaN is corrected.

Corrections are appended to a list of change tables that overlay the clean
table, and folded into it from time to time.  A commit names all files that belong
together and up to which day they count, and is written last.  A run that stops
earlier changes nothing, and the next one resumes after the last merged day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.measures import validated_revenue
from lakeshelf.operators.dedup import keep_first
from lakeshelf.plans.layers import silver
from lakeshelf.plans.uploads.loads import CLEAN_COLUMNS, ingest_pos_feed_files, latest_corrections
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

GROUP = ["region", "category"]
COUNTS = ["sales", "transactions", "revenues", "nans", "gains", "losses"]
# Revenues from here on count as infinite; smaller ones have an exact decimal sum.
INFINITE = 1e25
# Change tables that may overlay the clean table before they are folded into it.
FOLD_AFTER = 30


def group_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Additive parts of the KPIs per batch and group as spelled; ``sign`` -1 takes rows back."""
    revenue = F.col("validated_revenue")
    number = revenue.isNotNull() & ~F.isnan(revenue)
    counted = {"sales": F.lit(True), "transactions": F.col("transaction_id").isNotNull(),
               "revenues": revenue.isNotNull(), "nans": F.isnan(revenue),
               "gains": number & (revenue >= INFINITE), "losses": number & (revenue <= -INFINITE)}
    amount = F.when(number & (F.abs(revenue) < INFINITE), (sign * revenue).cast("decimal(38,8)"))
    return rows.groupBy("batch_date", *GROUP).agg(
        *[(sign * F.count_if(counted[c])).alias(c) for c in COUNTS],
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,8)").alias("amount"))


def running_sums(before: DataFrame, *parts: DataFrame) -> DataFrame:
    """Sums of each group after every batch that touches it, from its sums ``before`` them."""
    rows = before.withColumn("touched", F.lit(False))
    for part in parts:
        rows = rows.unionByName(part.withColumn("touched", F.lit(True)))
    sums = [*COUNTS, "amount"]
    batches = rows.groupBy("touched", "batch_date", *GROUP).agg(*[F.sum(c).alias(c) for c in sums])
    # At most one row per day and group.
    so_far = (Window.partitionBy(*GROUP).orderBy("touched", "batch_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = batches.select("touched", "batch_date", *GROUP, *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
                            F.sum("amount").over(so_far).cast("decimal(38,8)").alias("amount"))
    return totals.where("touched").drop("touched")


def total_revenue() -> Column:
    """What summing the revenues as doubles gives: null without any, NaN with one."""
    return (F.when(F.col("revenues") == 0, F.lit(None))
            .when((F.col("nans") > 0) | ((F.col("gains") > 0) & (F.col("losses") > 0)), F.lit(float("nan")))
            .when(F.col("gains") > 0, F.lit(float("inf")))
            .when(F.col("losses") > 0, F.lit(float("-inf")))
            .otherwise(F.col("amount").cast("double")))


class SalesKpiUpkeep:
    """Clean sales and gold sales KPIs of a lake, corrected day by day."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def start(self, clean_sales: DataFrame) -> None:
        """Store the clean sales and their KPIs, from which corrections go on."""
        stored = self.lake.write(clean_sales.select(*CLEAN_COLUMNS), "silver", "sales")
        first = self._write_history(group_sums(stored.withColumn("batch_date", F.lit(None).cast("date"))))
        self.lake.write(kpis(first), "gold", "sales_kpis")
        self._commit(Row(last_day=None, sales=self.lake.path("silver", "sales"),
                         history=self.lake.path("state", "sales_kpi_history"), changes=[]))

    def run(self, uploads: DataFrame, until: dt.date | None = None) -> DataFrame:
        """Merge every arrival day after the last merged one, up to ``until``;
        return all changes of the KPIs so far.  ``uploads`` holds valid upload lines."""
        commit = self._committed()
        if "batch_date" not in uploads.columns:
            uploads = uploads.withColumn("batch_date", F.to_date("received_at"))
        waiting = uploads.where("batch_date is not null")
        if commit.last_day is not None:
            waiting = waiting.where(F.col("batch_date") > F.lit(commit.last_day))
        if until is not None:
            waiting = waiting.where(F.col("batch_date") <= F.lit(until))
        days = sorted(day for (day,) in waiting.select("batch_date").distinct().collect())  # bounded by the calendar
        if days:
            arrived = self._arrived(waiting)
            history = self._write_history(self._history(commit).unionByName(self._after(commit, arrived)))
            self._merge(commit, history, days)
            if len(commit.changes) + 1 >= FOLD_AFTER:
                self.fold()
        return self.changes()

    def sales(self) -> DataFrame:
        """The clean table with all merged corrections."""
        return self._sales(self._committed())

    def _sales(self, commit: Row, ids: DataFrame | None = None) -> DataFrame:
        """The clean table as of a commit, or only its rows of ``ids``."""
        read = self.lake.spark.read
        base = read.parquet(commit.sales)
        changes = None
        for table in commit.changes:
            merged = read.parquet(table.folder).where(F.col("batch_date") <= F.lit(table.until))
            changes = merged if changes is None else changes.unionByName(merged)
        if ids is not None:
            base = base.join(ids, "transaction_id", "left_semi")
            changes = changes and changes.join(ids, "transaction_id", "left_semi")
        if changes is None:
            return base.select(*CLEAN_COLUMNS)
        newest = keep_first(changes, ["transaction_id"], [F.col("batch_date").desc()])
        kept = base.join(newest.select("transaction_id"), "transaction_id", "left_anti")
        return kept.select(*CLEAN_COLUMNS).unionByName(newest.where("valid").select(*CLEAN_COLUMNS))

    def changes(self) -> DataFrame:
        """Per merged day and group it touched: the group's KPIs after that day."""
        return self._history(self._committed()).where("batch_date is not null").select(
            "batch_date", *GROUP, total_revenue().alias("total_revenue"),
            F.col("transactions").alias("transaction_count"))

    def fold(self) -> None:
        """Write the clean table anew with its corrections merged in."""
        commit = self._committed()
        self.lake.write(self._sales(commit), "silver", "sales")
        self._commit(Row(last_day=commit.last_day, sales=self.lake.path("silver", "sales"),
                         history=commit.history, changes=[]))

    def _arrived(self, lines: DataFrame) -> DataFrame:
        """Store the correction that counts per day and id, with the days on which the
        same id was corrected before and is corrected next."""
        by_id = Window.partitionBy("transaction_id").orderBy("batch_date")
        arrived = (latest_corrections(lines, ["batch_date"]).select("batch_date", *feeds.SALES_COLUMNS)
                   .withColumn("validated_revenue", validated_revenue())
                   .withColumn("valid", F.coalesce(silver.valid_sale(), F.lit(False)))
                   .withColumn("day_before", F.lag("batch_date").over(by_id))
                   .withColumn("day_after", F.lead("batch_date").over(by_id)))
        return self.lake.write(arrived, "state", "sales_changes")

    def _after(self, commit: Row, arrived: DataFrame) -> DataFrame:
        """Each group's sums after every day of ``arrived`` that touches it."""
        first = arrived.where("day_before is null").select("transaction_id", "batch_date")
        stored = self._sales(commit, first.select("transaction_id")).join(first, "transaction_id")
        valid = arrived.where("valid")
        corrected = valid.where("day_after is not null").withColumn("batch_date", F.col("day_after"))
        return running_sums(_latest(self._history(commit)), group_sums(stored, -1), group_sums(corrected, -1), group_sums(valid))

    def _history(self, commit: Row) -> DataFrame:
        """Sums per merged day and group it touched; those from the start have no day."""
        history = self.lake.spark.read.parquet(commit.history).drop("next_date")
        merged = F.col("batch_date").isNull()
        if commit.last_day is not None:
            merged = merged | (F.col("batch_date") <= F.lit(commit.last_day))
        return history.where(merged)

    def _write_history(self, history: DataFrame) -> DataFrame:
        """Store the sums with the day on which each row's group changes next."""
        by_group = Window.partitionBy(*GROUP).orderBy("batch_date")
        return self.lake.write(history.withColumn("next_date", F.lead("batch_date").over(by_group)),
                               "state", "sales_kpi_history")

    def _merge(self, commit: Row, history: DataFrame, days: list[dt.date]) -> None:
        """Merge day after day: publish the KPIs after it, then the commit that counts it."""
        tables = kpis_by_day(history, days)
        saved = self.lake.save(tables, "gold", "sales_kpis", ["day"])
        filled = {day for (day,) in tables.select("day").distinct().collect()}
        changes = Row(folder=self.lake.path("state", "sales_changes"), until=F.col("day"))
        after = Row(last_day=F.col("day"), sales=commit.sales, changes=[*commit.changes, changes],
                    history=self.lake.path("state", "sales_kpi_history"))
        commits = self.lake.save(self._commit_table(after, days), "state", "sales_kpi_commit", ["day"])
        for day in days:
            # A day that leaves no sales has no folder.
            table = f"{saved}/day={day}" if day in filled else self.lake.save(
                kpis(history).limit(0), "gold", "sales_kpis")
            self.lake.publish("gold", "sales_kpis", table)
            self.lake.publish("state", "sales_kpi_commit", f"{commits}/day={day}")

    def _committed(self) -> Row:
        return self.lake.read("state", "sales_kpi_commit").first()

    def _commit(self, values: Row) -> None:
        self.lake.write(self._commit_table(values, [None]).drop("day"), "state", "sales_kpi_commit")

    def _commit_table(self, values: Row, days: list[dt.date | None]) -> DataFrame:
        """A commit for each ``day``, to which ``values`` may refer."""
        tables = [F.struct(F.lit(c.folder).alias("folder"), F.lit(c.until).alias("until")) for c in values.changes]
        by_day = self.lake.spark.range(1, numPartitions=1).select(
            F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("day"))
        return by_day.select(
            "day", F.lit(values.last_day).cast("date").alias("last_day"), F.lit(values.sales).alias("sales"),
            F.lit(values.history).alias("history"),
            F.array(*tables).cast("array<struct<folder:string,until:date>>").alias("changes"))


def kpis(sums: DataFrame, *more: str) -> DataFrame:
    """The KPIs of all groups that have sales."""
    return sums.where("sales > 0").select(
        *more, *GROUP, total_revenue().alias("total_revenue"), F.col("transactions").alias("transaction_count"))


def kpis_by_day(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """The KPIs of all groups as they stand after each ``day``."""
    def stands(day: Column) -> Column:
        return (F.coalesce(F.col("batch_date") <= day, F.lit(True))
                & F.coalesce(F.col("next_date") > day, F.lit(True)))

    after = history.withColumn("day", F.explode(F.filter(F.array(*map(F.lit, days)), stands)))
    return kpis(after, "day").repartition("day")


def _latest(history: DataFrame) -> DataFrame:
    """Each group's newest sums."""
    sums = F.struct(*COUNTS, "amount")
    return (history.groupBy(*GROUP).agg(F.max(F.struct("batch_date", sums.alias("sums"))).alias("newest"))
            .select(F.lit(None).cast("date").alias("batch_date"), *GROUP, "newest.sums.*"))


def incremental_gold_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the KPIs of the landed sales by the landed uploads, day by day."""
    lake = Lake.fresh(spark, "kpi-upkeep")
    upkeep = SalesKpiUpkeep(lake)
    upkeep.start(silver.silver_sales(spark, data_dir))
    uploads = ingest_pos_feed_files(feeds.feed_lines(spark, data_dir), lake)
    changes = upkeep.run(uploads)
    upkeep.fold()
    return changes
