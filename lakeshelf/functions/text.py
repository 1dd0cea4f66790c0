"""Label normalization: Unicode NFC, no white space around, lower case.

Till and web feeds spell the same label in several ways (case, padding,
decomposed accents).  Reports that merge the variants compare labels after
:func:`with_normalized`.  Plain ASCII labels stay inside Spark; only labels
with other characters need Python's ``unicodedata``, in a vectorized function
that sees nothing but those.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_NON_ASCII = "[^\\x00-\\x7F]"
# ASCII characters that Python's ``str.strip`` removes.
_WHITE_SPACE = " \t\n\x0b\f\r\x1c\x1d\x1e\x1f"


def normalize_text(value: str | None) -> str | None:
    """NFC, then strip white space from both ends, then lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def normalized(raw: Column) -> Column:
    """A label column in its normalized form; null stays null."""
    other = raw.rlike(_NON_ASCII)
    return F.when(other, _normalize_series(F.when(other, raw))) \
        .otherwise(F.lower(F.btrim(raw, F.lit(_WHITE_SPACE))))


def with_normalized(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each named column by its normalized form."""
    return df.withColumns({c: normalized(F.col(c)) for c in columns})
