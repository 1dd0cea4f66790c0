"""Zone-free arithmetic on the feeds' zone-less timestamps.

Casting a ``timestamp_ntz`` to a session-zone timestamp (and even
``timestamp_diff`` on two of them) goes through the session time zone:
durations bend across daylight-saving changes and wall-clock times that do
not exist in that zone move by an hour.  Subtracting one zone-less timestamp from
another and adding an interval to one involve no zone.  These helpers use nothing
else, so results are the same in every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _micros(span: Column) -> Column:
    """Microseconds in the interval between two zone-less timestamps.

    An interval can only be cast to whole seconds, so what is left of the last
    second is stretched to seconds too.  Fractions as decimals cost far more.
    """
    second = F.expr("INTERVAL '1' SECOND")
    seconds = span.cast("interval second").cast("long")
    rest = (span - seconds * second) * MICROS_PER_SECOND
    return seconds * MICROS_PER_SECOND + rest.cast("interval second").cast("long")


def _span(micros: Column) -> Column:
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(column: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return _micros(_col(column) - _epoch())


def from_epoch_micros(column: str | Column) -> Column:
    """The zone-less timestamp ``column`` microseconds after 1970-01-01 00:00."""
    return _epoch() + _span(_col(column).cast("long"))


def truncate_micros(column: str | Column, step: int) -> Column:
    """A zone-less timestamp truncated to a multiple of ``step`` microseconds."""
    return _col(column) - _span(F.pmod(epoch_micros(column), F.lit(step)))


def lag_micros(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in microseconds of wall-clock time."""
    return _micros(_col(later) - _col(earlier))
