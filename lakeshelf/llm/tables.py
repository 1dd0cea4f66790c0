"""Reading the corpus tables, storing intermediates and numbering rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.session import run_folder

# Leading bits of a hash that cut a group into slices (4096 of them).
_SLICE_BITS = 12


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


_noted: ContextVar[list[str] | None] = ContextVar("noted_folders", default=None)


@contextmanager
def noting_folders(folders: list[str]) -> Iterator[None]:
    """Add the folders that :func:`new_folder` hands out meanwhile to ``folders``."""
    token = _noted.set(folders)
    try:
        yield
    finally:
        _noted.reset(token)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for an intermediate, below the shared folder."""
    folder = run_folder(spark, purpose)
    if (noted := _noted.get()) is not None:
        noted.append(folder)
    return folder


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders noted earlier in this run, whose readers are done, and clear the list."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while folders:
        path = jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(conf).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    The readers of the result never repeat the work behind it, also when an
    executor is lost, and rows keep the values they were written with.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_running_sum(df: DataFrame, group: list[str], order: list[str], value: str,
                     name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` starts with a column of well-spread longs (a hash), whose top
    bits cut every group into slices.  Slices are summed first; a row then
    needs only its own slice's rows and the sum of the slices before it.
    A group of any size spreads over many tasks.  Column names starting with
    an underscore are reserved.
    """
    keys = [F.col(c) for c in group]
    sliced = df.withColumn("_slice", F.shiftrightunsigned(F.col(order[0]), 64 - _SLICE_BITS))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_in_slice"))
    before = (Window.partitionBy(*keys).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select(
        *[F.col(c).alias(f"_start_{c}") for c in group], F.col("_slice").alias("_start_slice"),
        F.coalesce(F.sum("_in_slice").over(before), F.lit(0)).alias("_slice_start"))
    within = (Window.partitionBy(*keys, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = F.col("_slice") == F.col("_start_slice")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_start_{c}"))
    return (local.join(starts, same, "left")
            .withColumn(name, F.col("_slice_start") + F.col("_local"))
            .select(*df.columns, name))


def as_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; null becomes empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))
