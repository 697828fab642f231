"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, Decimal)) or hasattr(v, "item"):
        try:
            f = float(v)
        except (TypeError, ValueError):
            return v
        return ("n", f)
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v[0] == "n":
            f = v[1]
            out.append((1, "inf" if math.isinf(f) else f"{f:.6g}"))
        else:
            out.append((2, str(v[1])))
    return out


def _rows(df: pd.DataFrame, columns):
    df = df[list(columns)].astype(object)
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, label: str = "") -> None:
    """Same multiset of rows over the Spark result's columns, floats within 1e-9."""
    left = spark_df.toPandas()
    columns = list(left.columns)
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"{label}: reference lacks columns {missing}"
    a = sorted(_rows(left, columns), key=_key)
    b = sorted(_rows(duck_df, columns), key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)} reference rows"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            diff = {c: (p, q) for c, p, q in zip(columns, x, y) if not _close(p, q)}
            raise AssertionError(f"{label}: row {i} differs: {diff}")
