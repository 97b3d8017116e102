"""Net sales by fiscal week, month and quarter, each beside the same period of the year before."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millworks.functions.dates import week_start
from millworks.plans.calendar import MONTH_END_WEEKS, MONTH_NAMES, fiscal_columns
from millworks.plans.planning import AS_OF

#: Last fiscal week of each month and quarter but the last, which runs to the end of the year.
LAST_WEEKS = {"MONTH": MONTH_END_WEEKS, "QUARTER": MONTH_END_WEEKS[2::3]}


def period_bounds(level: str, year: Column, period: Column) -> tuple[Column, Column]:
    """First Sunday and last Saturday of a fiscal period."""
    def first_sunday(y: Column) -> Column:
        return week_start(F.make_date(y, F.lit(1), F.lit(1)))

    if level == "WEEK":
        start = F.date_add(first_sunday(year), (period - 1) * 7)
        return start, F.date_add(start, 6)
    ends = F.array(*[F.lit(w) for w in [0, *LAST_WEEKS[level]]])
    start = F.date_add(first_sunday(year), F.element_at(ends, period) * 7)
    end = F.when(period <= len(LAST_WEEKS[level]), F.date_add(first_sunday(year), F.try_element_at(ends, period + 1) * 7 - 1))
    return start, F.coalesce(end, F.date_sub(first_sunday(year + 1), 1))


def levels(year: Column, week: Column, month: Column, quarter: Column) -> Column:
    """The week, month and quarter as an array of structs with their labels, keys and bounds."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    shown = {"WEEK": (week, F.format_string("%d Week %d", year, week), F.format_string("%dW%02d", year, week)),
             "MONTH": (month, F.format_string("%s %d", F.element_at(names, month), year), F.format_string("%d%02d", year, month)),
             "QUARTER": (quarter, F.format_string("%d Q%d", year, quarter), F.format_string("%dQ%02d", year, quarter))}
    rows = []
    for level, (period, label, key) in shown.items():
        start, end = period_bounds(level, year, period)
        rows.append(F.struct(F.lit(level).alias("level"), period.alias("period"), label.alias("label"), key.alias("period_key"),
                             start.alias("period_start"), end.alias("period_end")))
    return F.array(*rows)


def fiscal_sales_comparison(daily_sales: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per fiscal week, month and quarter with sales, with those of the same period one year before.

    All levels add up to the same total, as months and quarters consist of whole weeks. A week 53 mostly has no
    counterpart. Flags are true or null: the period that holds ``as_of``, the one just before it, and the same one a year ago.
    """
    named = ["fiscal_year", "fiscal_week", "fiscal_month", "fiscal_quarter"]
    parts = fiscal_columns(F.col("invoice_date"))
    weeks = daily_sales.groupBy(*[parts[c].alias(c) for c in named]).agg(F.sum("net_sales").alias("net_sales"))
    rows = weeks.select("fiscal_year", "net_sales", F.inline(levels(*[F.col(c) for c in named])))
    keys = ["level", "fiscal_year", "period"]
    sums = rows.groupBy(*keys, "label", "period_key", "period_start", "period_end").agg(F.sum("net_sales").alias("net_sales"))
    before = sums.select("level", (F.col("fiscal_year") + 1).alias("fiscal_year"), "period", F.col("net_sales").alias("prior_year_sales"))
    now = fiscal_columns(F.lit(as_of))
    current = F.element_at(F.filter(levels(*[now[c] for c in named]), lambda x: x["level"] == F.col("level")), 1)

    def flag(condition: Column) -> Column:
        return F.when(condition, F.lit(True))

    return sums.join(before, keys, "left").select(
        *keys, "label", "period_key", "period_start", "period_end", "net_sales", "prior_year_sales",
        flag(F.lit(as_of).between(F.col("period_start"), F.col("period_end"))).alias("is_current"),
        flag(F.date_add("period_end", 1) == current["period_start"]).alias("is_last_complete"),
        flag((F.col("fiscal_year") == now["fiscal_year"] - 1) & (F.col("period") == current["period"])).alias("is_prior_year_same"))
