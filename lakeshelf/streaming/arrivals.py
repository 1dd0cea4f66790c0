"""First-arrival deduplication of a feed delivered as a stream.

The feed lands as Parquet files and a file-stream query reads all that has
landed since the last trigger as one micro-batch.  So the order and number of
the files that land together make no difference; rows that land later must not
have arrived earlier.  Two queries share the work:

* the first reduces each micro-batch to one row per id, its first arrival, and
  writes these candidates to ``batch=<n>``;
* the second reads one such folder at a time and lets through the ids it has not
  seen yet.  Its state holds ids alone, not rows, and holds them for good,
  because an id can come again weeks later.

A restart repeats the batch that was under way.  Finished candidates are then
left as they are and a kept batch rewrites its own folder, so no id is lost or
repeated.  Per-batch work grows with the batch, not with the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.clock import lag_micros
from lakeshelf.operators.dedup import ascending_nulls_last, keep_first

LATE_HOURS = 48


def arrival_stream(spark: SparkSession, landing_dir: str, schema: str) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``; a trigger takes all new ones."""
    return (spark.readStream.schema(schema).option("recursiveFileLookup", True)
            .parquet(landing_dir))


def kept_rows(spark: SparkSession, kept_dir: str, schema: str) -> DataFrame:
    """Everything kept so far (an empty frame before the first batch)."""
    try:
        return spark.read.parquet(kept_dir).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def is_late(event_time: str, hours: int = LATE_HOURS) -> Column:
    """True when the event time is missing or the row arrived more than
    ``hours`` after it."""
    lag = lag_micros("received_at", event_time)
    return F.col(event_time).isNull() | (lag > hours * 3_600_000_000)


def _finished(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` has been committed."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def _run_available(stream: DataFrame, sink, checkpoint: str) -> None:
    (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_first_arrival(spark: SparkSession, landing_dir: str, schema: str, kept_dir: str,
                      checkpoint: str, key: str, order: list[str]) -> None:
    """Consume every landed file not yet read and append the new first
    arrivals to the kept table; returns when the available files are done.

    Of an id's rows in a batch the one with the least ``received_at`` is first,
    then the one sorting first by ``order``, nulls last.
    """
    candidates = f"{checkpoint.rstrip('/')}/candidates"
    stream = arrival_stream(spark, landing_dir, schema)
    rest = [c for c in stream.columns if c not in (key, "received_at", *order)]
    sorting = [F.col("received_at"), *ascending_nulls_last(order + rest)]

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{kept_dir.rstrip('/')}/batch_id={batch_id}")

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{candidates}/batch={batch_id}"
        if not _finished(spark, folder):
            keep_first(batch, [key], sorting).write.mode("overwrite").parquet(folder)
        # Before the next batch is reduced, so that ids are unique in what is read.
        _run_available(arrival_stream(spark, candidates, schema).dropDuplicates([key]),
                       keep_new, f"{checkpoint.rstrip('/')}/ids")

    _run_available(stream, reduce_batch, f"{checkpoint.rstrip('/')}/batches")
