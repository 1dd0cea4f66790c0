"""Gap sessions: split each key's events into visits at idle gaps.

A plain ``Window.partitionBy(key)`` would send all events of one key to one
task; a crawler or a shared loyalty card can own a large share of all rows.
Instead the work runs in two steps, in a single pass over the events:

1. Events are sessionized *locally* inside (key, hour) slices, each a window
   partition of bounded size (an hour of one key's activity), and every
   local session is reduced to its bounds plus the caller's aggregates.
2. The local sessions are merged per key across slice boundaries.  A key
   has at most one local session per active hour plus one per real visit,
   so this step is bounded by the time span, not by the number of events.

Callers then combine the local aggregates per merged session; no step joins
back to the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.functions.clock import epoch_micros, from_epoch_micros

MICROS_PER_MINUTE = 60_000_000
SLICE_MICROS = 3_600_000_000


def micros(column: str) -> Column:
    """A zone-less timestamp as microseconds since the epoch."""
    return epoch_micros(column)


def gap_sessions(events: DataFrame, key: str, time: str, aggregates: list[Column],
                 gap_minutes: int = 30, split_at_gap: bool = False) -> DataFrame:
    """One row per local session: ``key``, ``session_number`` (1, 2, ... per
    key in time order), ``session_start_us``/``session_end_us`` of the merged
    session, ``local_start_us``/``local_end_us`` and ``aggregates`` computed
    over the local session's events.

    A new session starts when the gap to the key's previous event exceeds
    ``gap_minutes``; with ``split_at_gap`` a gap of exactly ``gap_minutes``
    also starts one.  Rows with a null key or time are ignored.
    """
    gap = gap_minutes * MICROS_PER_MINUTE

    def breaks(delta: Column) -> Column:
        return delta >= gap if split_at_gap else delta > gap

    rows = (events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumn("_t", micros(time))
            .withColumn("_slice", F.floor(F.col("_t") / SLICE_MICROS)))
    in_slice = Window.partitionBy(key, "_slice").orderBy("_t")
    prev = F.lag("_t").over(in_slice)
    rows = rows.withColumn("_new", F.when(prev.isNull() | breaks(F.col("_t") - prev), 1)
                           .otherwise(0))
    rows = rows.withColumn("_local", F.sum("_new").over(
        in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = (rows.groupBy(key, "_slice", "_local")
             .agg(F.min("_t").alias("local_start_us"), F.max("_t").alias("local_end_us"),
                  *aggregates))
    by_key = Window.partitionBy(key).orderBy("local_start_us")
    prev_end = F.lag("local_end_us").over(by_key)
    local = local.withColumn("_merge", F.when(prev_end.isNull() | breaks(
        F.col("local_start_us") - prev_end), 1).otherwise(0))
    local = local.withColumn("session_number", F.sum("_merge").over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    bounds = Window.partitionBy(key, "session_number")
    return (local.withColumns({"session_start_us": F.min("local_start_us").over(bounds),
                               "session_end_us": F.max("local_end_us").over(bounds)})
            .drop("_slice", "_local", "_merge"))


def timestamp_of(micros_column: str | Column) -> Column:
    """Microseconds since the epoch back to a zone-less timestamp."""
    return from_epoch_micros(micros_column)
