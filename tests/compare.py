"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.conftest import duck_for


def _plain(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, (float, np.floating)):
        return "NaN" if math.isnan(value) else float(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        return pd.Timestamp(value).isoformat()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_plain(v) for v in r) for r in records), key=_sort_key)


def same(a, b, rel: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str, rel: float = 1e-9,
                       columns: list[str] | None = None) -> None:
    """Fail unless ``result`` and ``sql`` over ``data_dir`` hold equal rows."""
    columns = columns or result.columns
    got = rows_of(tuple(r) for r in result.select(*columns).collect())
    cursor = duck_for(data_dir).execute(sql)
    names = [d[0] for d in cursor.description]
    index = [names.index(c) for c in columns]
    want = rows_of(tuple(r[i] for i in index) for r in cursor.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(same(x, y, rel) for x, y in zip(g, w)), f"\n got  {g}\n want {w}"
