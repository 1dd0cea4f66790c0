"""Store CSV uploads: parse landed lines into typed sales rows.

Uploads arrive as one row per physical line (file name, line number, text).
Parsing stays inside Spark's SQL functions: lines are split on commas
outside double quotes, quotes are removed and
doubled quotes collapsed, and each value is checked with ``try_cast`` /
``try_to_timestamp``.  The header of each file maps the declared sales
columns to field positions; it joins back to the data lines on the file
name (adaptive execution splits an oversized file's partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.sources.feeds import DECLARED_SALES_FIELDS

# Marks the commas that separate fields; CSV text doesn't hold this character.
SEPARATOR = "\x1f"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
INTEGER = "^[+-]?[0-9]+$"

DECLARED_NAMES = [name for name, _ in DECLARED_SALES_FIELDS]


def cleaned_line() -> Column:
    """Line text without a leading byte-order mark or trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(F.col("line"), "^\\x{FEFF}", ""), "\\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line, each passed through :func:`unquote_expr`.

    Cutting at quotes puts text outside of them at even places; only commas
    there separate fields.  The time is linear in the length of the line.
    """
    parts = F.transform(F.split(text, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(SEPARATOR))).otherwise(part))
    return F.transform(F.split(F.array_join(parts, '"'), SEPARATOR, -1), unquote_expr)


def unquote_expr(field: Column) -> Column:
    """Outer quotes removed, doubled quotes collapsed, empty field null."""
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1_000_000_000), '"$', "")
    inner = F.regexp_replace(inner, '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def typed(field: Column, kind: str) -> Column:
    """A field parsed as its declared type, null when it does not parse."""
    if kind in ("bigint", "int"):
        return F.when(field.rlike(INTEGER), field.try_cast(kind))
    if kind == "double":
        return F.when(field.rlike(NUMBER), field.try_cast("double"))
    if kind == "timestamp_ntz":
        return F.try_to_timestamp(field, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    return field


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: field count of its header and the 1-based position of each
    declared column (0 when absent); ``header_ok`` when all are present."""
    header = (lines.where(F.col("line_no") == 1)
              .select("file_name", F.transform(split_fields(cleaned_line()), F.lower)
                      .alias("_names")))
    positions = {f"_pos_{n}": F.array_position("_names", n).cast("int") for n in DECLARED_NAMES}
    header = header.withColumns(positions)
    ok = F.lit(True)
    for n in DECLARED_NAMES:
        ok = ok & (F.col(f"_pos_{n}") > 0)
    return header.withColumns({"_width": F.size("_names"), "header_ok": ok}).drop("_names")


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Every data line (after line 1, not blank) with its parsed columns,
    ``valid`` and a ``reason`` for invalid lines."""
    headers = file_headers(lines)
    data = (lines.where(F.col("line_no") > 1)
            .withColumn("_text", cleaned_line())
            .where(F.col("_text") != ""))
    rows = data.join(headers, "file_name", "left")
    rows = rows.withColumn("_fields", split_fields(F.col("_text")))
    values, bad = {}, F.lit(False)
    for name, kind in DECLARED_SALES_FIELDS:
        field = F.try_element_at("_fields", F.greatest(F.col(f"_pos_{name}"), F.lit(1)))
        value = typed(field, kind)
        values[name] = value
        bad = bad | (field.isNotNull() & value.isNull())
    rows = rows.withColumns(values)
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    width_ok = F.size("_fields") == F.col("_width")
    reason = (F.when(~header_ok, "header_missing_column")
              .when(~width_ok, "field_count")
              .when(bad, "bad_value"))
    return rows.withColumns({"reason": reason, "valid": reason.isNull()})
