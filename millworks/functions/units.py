"""Carpet unit conversions and guarded arithmetic.

LF = linear feet of 12-foot-wide carpet, SY = square yards, face weight = ounces per SY.
One LF of 12-foot carpet is 12/9 SY, so LF = SY * 9/12 and lbs = LF * 12/9 * oz/16.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def sy_to_lf(sy) -> Column:
    return _col(sy) * 9 / 12


def lf_to_sy(lf) -> Column:
    return _col(lf) * 12 / 9


def lf_to_lbs(lf, oz_sy, waste_pct: float | None = None) -> Column:
    """Pounds of yarn (or carpet weight) in ``lf`` feet at ``oz_sy`` ounces per SY."""
    lbs = _col(lf) * 12 / 9 * _col(oz_sy) / 16
    return lbs * (1 + waste_pct / 100) if waste_pct else lbs


def safe_div(a, b, default=None) -> Column:
    """a / b, or ``default`` (null when not given) when b is 0 or null."""
    q = F.try_divide(_col(a), _col(b))
    return q if default is None else F.coalesce(F.when(_col(b) != 0, q), F.lit(default))
