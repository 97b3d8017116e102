"""The 5-4-4 fiscal calendar and relative-period flags.

Weeks run Sunday to Saturday. The fiscal year is the year of the week's Saturday, week 1 is
the week holding 1 January, and months end at fixed week numbers (5-4-4 per quarter, with
December taking the rest including a 53rd week).
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millworks.functions.dates import from_day_number

DEFAULT_START = dt.date(2016, 1, 1)
DEFAULT_END = dt.date(2041, 12, 31)
# Last fiscal week of months 1..11; month 12 takes every later week.
MONTH_END_WEEKS = [5, 9, 13, 18, 22, 26, 31, 35, 39, 44, 48]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def fiscal_columns(d: Column) -> dict[str, Column]:
    """Fiscal attributes of a date column, usable on any fact table."""
    ws = F.date_sub(d, F.dayofweek(d) - 1)
    we = F.date_add(ws, 6)
    fy = F.year(we)
    w1 = F.make_date(fy, F.lit(1), F.lit(1))
    w1s = F.date_sub(w1, F.dayofweek(w1) - 1)
    fw = (F.datediff(ws, w1s) / 7).cast("int") + 1
    ends = F.array(*[F.lit(x) for x in MONTH_END_WEEKS])
    fm = F.size(F.filter(ends, lambda e: e < fw)) + 1
    return {
        "fiscal_year": fy.cast("int"), "fiscal_week": fw, "fiscal_month": fm.cast("int"),
        "fiscal_quarter": F.ceil(fm / 3).cast("int"), "week_start": ws, "week_end": we,
        "day_of_week": (F.dayofweek(d) - 1).cast("int"),
        "week_key": F.format_string("%dW%02d", fy, fw), "month_key": (fy * 100 + fm).cast("int"),
    }


def calendar_bounds(order_lines: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row (lo, hi): the default range widened to every promise and invoice day of the order lines."""
    days = order_lines.select(F.explode(F.array("promise_day", "invoice_day")).alias("d")).where(F.col("d").isNotNull())
    b = days.agg(F.min("d").alias("a"), F.max("d").alias("b"))
    return b.select(F.least(F.lit(start), F.coalesce(from_day_number("a"), F.lit(start))).alias("lo"),
                    F.greatest(F.lit(end), F.coalesce(from_day_number("b"), F.lit(end))).alias("hi"))


def fiscal_calendar(bounds: DataFrame) -> DataFrame:
    """One row per date in the bounds with fiscal week, month, quarter, year, bounds and keys.

    The date range (a few thousand rows per decade) is generated from one bounds row.
    """
    dates = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    cols = fiscal_columns(F.col("date"))
    return dates.select("date", *[v.alias(k) for k, v in cols.items()])


def relative_period_flags(calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Signed week/month/year offsets from ``as_of`` and true-or-null period flags."""
    a = fiscal_columns(F.lit(as_of))
    wo = (F.datediff("week_start", a["week_start"]) / 7).cast("int")
    mo = (F.col("fiscal_year") * 12 + F.col("fiscal_month")) - (a["fiscal_year"] * 12 + a["fiscal_month"])
    yo = F.col("fiscal_year") - a["fiscal_year"]
    def t(c):
        return F.when(c, F.lit(True))

    c = calendar.select("date", "fiscal_year", "fiscal_week", "day_of_week", wo.alias("week_offset"),
                        mo.cast("int").alias("month_offset"), yo.cast("int").alias("year_offset"))
    return c.select(
        "date", "week_offset", "month_offset", "year_offset",
        t(F.col("week_offset") == 0).alias("is_current_week"), t(F.col("week_offset") == -1).alias("is_prior_week"),
        t(F.col("month_offset") == 0).alias("is_current_month"), t(F.col("year_offset") == 0).alias("is_current_year"),
        t((F.col("year_offset") == 0) & (F.col("date") <= F.lit(as_of))).alias("is_ytd"),
        t(F.col("week_offset").between(-52, -1)).alias("is_rolling_52_weeks"),
        t((F.col("year_offset") == -1) & (F.col("fiscal_week") <= a["fiscal_week"])).alias("is_prior_ytd"),
        t(F.col("day_of_week").isin(0, 6)).alias("is_weekend"))
