"""Column expressions shared by the cleaning jobs and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_STOCK = "LOW_STOCK"
SUFFICIENT = "SUFFICIENT"


def validated_revenue() -> Column:
    """quantity * price * (1 - discount), left to right, unrounded.

    Null when any factor is null; negative when the discount exceeds 1.
    """
    return F.col("quantity") * F.col("price") * (F.lit(1) - F.col("discount"))


def inventory_status() -> Column:
    """LOW_STOCK below the reorder point; equality and a null reorder point
    are SUFFICIENT."""
    return (F.when(F.col("stock_level") < F.col("reorder_point"), F.lit(LOW_STOCK))
            .otherwise(F.lit(SUFFICIENT)))


def finite_sum(column: str | Column) -> Column:
    """Sum skipping nulls and NaN; 0 when nothing is left."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(F.when(~F.isnan(col), col)), F.lit(0.0))


def non_nan(column: str | Column) -> Column:
    """The value, or null when it is NaN."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(~F.isnan(col), col)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0
    or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def cents(value: Column) -> Column:
    """A double as an exact decimal, for money arithmetic; NaN becomes null."""
    return F.when(~F.isnan(value), value.cast("decimal(24,8)"))


def date_of(column: str) -> Column:
    """Date part of a zone-less timestamp."""
    return F.to_date(F.col(column))
