"""Mill date conventions.

* Day numbers count days after an epoch. The database convention is 1900-12-31 + n
  (``EPOCH_M``); an older script used 1901-01-01 + n (``EPOCH_PY``).
* Weeks run Sunday to Saturday. ``weeks_out`` and ``plan_week`` bucket dates into planning
  weeks relative to the Sunday of the as-of date's week.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_M = dt.date(1900, 12, 31)
EPOCH_PY = dt.date(1901, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def from_day_number(n: str | Column, epoch: dt.date = EPOCH_M) -> Column:
    """Date of day number ``n`` (null stays null)."""
    return F.date_add(F.lit(epoch), _col(n))


def day_number(d: str | Column, epoch: dt.date = EPOCH_M) -> Column:
    """Inverse of :func:`from_day_number`."""
    return F.datediff(_col(d), F.lit(epoch))


def week_start(d: str | Column | dt.date) -> Column:
    """Sunday on or before the date (the date itself on a Sunday)."""
    c = _date(d) if not isinstance(d, str) else F.col(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def week_ending_saturday(d: str | Column) -> Column:
    """Saturday on or after the date."""
    c = _col(d)
    return F.date_add(c, 7 - F.dayofweek(c))


def week_to_date(as_of: dt.date | str, week: str | Column) -> Column:
    """Sunday of plan week ``week`` (week 1 is the as-of date's week)."""
    return F.date_add(week_start(_date(as_of)), (_col(week) - 1) * 7)


def weeks_out(d: str | Column, as_of: dt.date | str) -> Column:
    """max(1, floor(days since the as-of week's Sunday / 7)); null gives 1; no upper cap.

    This week and next week both map to 1.
    """
    days = F.datediff(_col(d), week_start(_date(as_of)))
    return F.coalesce(F.greatest(F.lit(1), F.floor(days / 7).cast("int")), F.lit(1))


def plan_week(d: str | Column, as_of: dt.date | str, horizon: int = 20) -> Column:
    """floor(days since the as-of week's Sunday / 7) + 1, clamped to 1..horizon; null gives 1."""
    days = F.datediff(_col(d), week_start(_date(as_of)))
    w = F.floor(days / 7).cast("int") + 1
    return F.coalesce(F.least(F.lit(horizon), F.greatest(F.lit(1), w)), F.lit(1))


def position_to_week(cover: str | Column, horizon: int = 20) -> Column:
    """Truncate weeks of cover and clamp to 1..horizon; null gives 1."""
    w = F.floor(_col(cover)).cast("int")
    return F.coalesce(F.least(F.lit(horizon), F.greatest(F.lit(1), w)), F.lit(1))


def parse_mmddyy(c: str | Column, pivot: int = 30) -> Column:
    """MMDDYY number or text of up to six digits; years below ``pivot`` are 20xx, else 19xx. Other text gives null."""
    digits = F.regexp_replace(F.trim(_col(c).cast("string")), r"\.0$", "")
    s = F.when(digits.rlike("^[0-9]{1,6}$"), F.lpad(digits, 6, "0"))
    yy = F.substring(s, 5, 2).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    return F.try_to_date(
        F.format_string("%04d-%s-%s", year, F.substring(s, 1, 2), F.substring(s, 3, 2)), "yyyy-MM-dd"
    )


def parse_yyyymmdd(c: str | Column) -> Column:
    """Compact YYYYMMDD text or number to a date; bad text gives null."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Minutes from one local timestamp to another by the clock, whatever the session's time zone."""
    gap = _col(later) - _col(earlier)
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return days * 1440 + hours * 60 + minutes + seconds.cast("double") / 60


def from_hhmmss(d: str | Column, hhmmss: str | Column) -> Column:
    """Local timestamp of a date plus an HHMMSS clock integer."""
    n = _col(hhmmss)
    secs = F.floor(n / 10000) * 3600 + F.floor((n % 10000) / 100) * 60 + (n % 100)
    return F.to_timestamp_ntz(_col(d).cast("timestamp_ntz")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)")
    )


def week_of_year(d: str | Column) -> Column:
    """Non-ISO week: week 1 holds 1 January and weeks start on Sunday."""
    c = _col(d)
    jan1 = F.make_date(F.year(c), F.lit(1), F.lit(1))
    return (F.datediff(week_start(c), week_start(jan1)) / 7).cast("int") + 1


def next_workday(d: str | Column) -> Column:
    """Next Monday-to-Friday date after ``d``."""
    c = _col(d)
    dow = F.dayofweek(c)  # 1 = Sunday
    return F.when(dow == 6, F.date_add(c, 3)).when(dow == 7, F.date_add(c, 2)).otherwise(F.date_add(c, 1))
