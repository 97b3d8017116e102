"""Order-insensitive comparison of a Spark result with a pandas frame."""
from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=1e-6)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_pandas(pdf, columns):
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def assert_same_rows(left, right, columns):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), f"rows differ:\n  spark  {x}\n  oracle {y}\n  columns {columns}"
