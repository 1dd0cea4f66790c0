"""Label normalization agrees with Python's NFC, whatever the number of spellings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from lakeshelf.functions import text

# Made-up spellings of one label: composed, decomposed, padded, upper case.
LABELS = ["Cr\u00e8me & Dairy", "Cre\u0300me & Dairy", "  CR\u00c8ME & DAIRY ",
          "\tCr\u00e8me & Dairy\u00a0", "bakery", "\tBakery\n", None, "Pet Care"]


def test_spellings_of_one_label_agree(spark):
    df = spark.createDataFrame([(v,) for v in LABELS], "category string")
    got = [r.category for r in text.with_normalized(df, "category").collect()]
    assert got == [None if v is None else unicodedata.normalize("NFC", v).strip().lower()
                   for v in LABELS]
    assert len(set(got[:4])) == 1 and got[4] == got[5]


def test_many_spellings_in_one_column_keep_the_other_exact(spark):
    # Made-up labels: 100,000 spellings in one column, ten in the other.
    number = F.col("id").cast("string")
    df = spark.range(100_000).select(
        F.concat(F.lit(" CR\u00c8ME "), number).alias("category"),
        F.concat(F.lit("\u00c9t\u00e9 "), F.col("id") % 10).alias("region"))
    rows = text.with_normalized(df, "category", "region")
    assert rows.select("category").distinct().count() == 100_000
    counts = {r.region: r["count"] for r in rows.groupBy("region").count().collect()}
    assert counts == {f"\u00e9t\u00e9 {i}": 10_000 for i in range(10)}
