"""CSV and Parquet readers and writers used by the layer jobs."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Zone-less timestamps in CSV feeds written and read by this package.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stands for a quoted empty text while a file is read; Spark would make it null.
_EMPTY = "\x01empty\x01"


def csv_scan(spark: SparkSession, path: str | list[str], schema: str | StructType | None = None,
             strict: bool = False, line_breaks: bool = False) -> DataFrame:
    """Read a CSV file or folder whose first line is a header.

    Without a schema the column names come from the header and the types are
    inferred from the values (one extra pass over the data).  With a schema
    the header is checked against it (``enforceSchema=False``) so swapped
    columns are caught instead of silently bound by position; ``strict``
    turns malformed values into a failed load instead of nulls, and keeps a
    quoted empty text apart from a missing one.  With
    ``line_breaks`` quoted values may hold line breaks; each file is then read
    by one task.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", line_breaks).option("timestampNTZFormat", TIMESTAMP_FORMAT)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
        if strict:
            scan = reader.option("mode", "FAILFAST").option("emptyValue", _EMPTY).csv(path)
            return scan.replace(_EMPTY, "", [f.name for f in scan.schema.fields
                                             if f.dataType == StringType()])
    return reader.csv(path)


def csv_scan_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files whose headers may differ, with inferred types.

    Files with the same header line are read together, and the results are
    united by lower-cased column name, so every value lands under its own name
    whatever the order of a file's columns.  A column that one header lacks is
    null there.  Where the inferred types differ, numbers become double and
    anything else stays as spelled.  Costs one read per distinct header.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(folder)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.struct(F.col("_metadata.file_block_start"),
                              F.monotonically_increasing_id()).alias("at")))
    layouts = (lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files"))
               .orderBy("header").collect())
    scans, kinds = [], {}
    for layout in layouts:
        # Spark takes paths as patterns, so special characters are escaped.
        files = [re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(f)) for f in layout.files]
        fields = csv_scan(spark, files).schema.fields
        scans.append((files, fields))
        for f in fields:
            kinds.setdefault(_column_name(f), set()).add(f.dataType.simpleString())

    def common(field: StructField) -> StructField:
        found = kinds[_column_name(field)]
        if len(found) == 1:
            return field
        numbers = found <= {"int", "bigint", "double"}
        return StructField(field.name, DoubleType() if numbers else StringType())

    parts = [csv_scan(spark, files, StructType([common(f) for f in fields]))
             .toDF(*map(_column_name, fields)) for files, fields in scans]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _column_name(field: StructField) -> str:
    """A header's column name without byte-order mark, in lower case."""
    return field.name.lstrip("\ufeff").lower()


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet table."""
    return spark.read.parquet(path)


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      replace: bool = False) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    An existing table is only replaced with ``replace=True``, which callers
    use for folders they created themselves in the same run; otherwise the
    write refuses to touch existing data.  Layer tables get whole-table
    replacement without deleting anything through versioned folders
    (:class:`lakeshelf.sources.lake.Lake`).
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as a headed CSV feed folder.

    Quotes inside fields are doubled and padding is kept, so that the feed
    reads back unchanged with :func:`csv_scan`.  An existing folder is only
    replaced with ``replace=True`` (for folders the caller created in the
    same run).
    """
    (df.write.mode("overwrite" if replace else "errorifexists")
     .option("header", True).option("escape", '"')
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
