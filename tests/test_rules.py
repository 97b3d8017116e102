"""Worked examples of yarn, payroll, calendar and date rules."""
import datetime as dt

from pyspark.sql import functions as F

from millworks.functions.dates import weeks_out
from millworks.functions.keys import normalize_key
from millworks.plans import calendar, yarn


def test_normalize_key(spark):
    df = spark.createDataFrame([(" 00310 ",), ("123.0",), (None,), ("08",), ("1.05",)], "k string")
    assert [r[0] for r in df.select(normalize_key("k")).collect()] == ["00310", "123", "", "08", "1.05"]


def test_weeks_out_this_and_next_week_are_one(spark):
    as_of = dt.date(2026, 1, 23)  # a Friday; its week starts Sunday 2026-01-18
    days = [dt.date(2026, 1, 10), dt.date(2026, 1, 18), dt.date(2026, 1, 25), dt.date(2026, 2, 1), None, dt.date(2026, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(weeks_out("d", as_of)).collect()] == [1, 1, 1, 2, 1, 49]


def test_fiscal_calendar_examples(spark):
    b = spark.createDataFrame([(dt.date(2022, 12, 25), dt.date(2026, 5, 1))], "lo date, hi date")
    cal = {r["date"]: r for r in calendar.fiscal_calendar(b).collect()}
    assert (cal[dt.date(2025, 12, 28)]["fiscal_year"], cal[dt.date(2025, 12, 28)]["fiscal_week"]) == (2026, 1)
    r = cal[dt.date(2026, 4, 26)]
    assert (r["fiscal_year"], r["fiscal_week"], r["fiscal_month"]) == (2026, 18, 4)
    r = cal[dt.date(2022, 12, 31)]
    assert (r["fiscal_year"], r["fiscal_week"], r["fiscal_month"], r["week_key"]) == (2022, 53, 12, "2022W53")


def test_order_fold_example(spark):
    # balance 500 - 100 * week: orders of -400 in weeks 6, 10 and 14, else 0
    df = spark.createDataFrame([("G", [500.0 - 100 * w for w in range(1, 21)])], "planning_group string, balance array<double>")
    got = {r["week"]: r["order_lbs"] for r in yarn.yarn_order_recommendations(df).collect()}
    assert sorted(got) == list(range(5, 18))
    assert {w: v for w, v in got.items() if v != 0} == {6: -400.0, 10: -400.0, 14: -400.0}


def test_issue_adjustment_examples(spark):
    rows = [(1, "ISSUE", "T", "C", "L", 80.0, 90.0, 100.0, 0.0), (2, "ISSUE", "T", "C", "L", 120.0, 90.0, 100.0, 5.0),
            (3, "ISSUE", "T", "C", "L", 120.0, 90.0, 100.0, 30.0), (4, "ISSUE", "T", "C", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "entry_id long, source string, yarn_type string, yarn_color string, lot string, lbs double, "
                                     "lbs_done double, lbs_scheduled double, lbs_returned double").withColumn("order_no", F.lit("W1"))
    got = {r["entry_id"]: r["adjustment"] for r in yarn.yarn_issue_adjustments(df).collect()}
    assert got == {1: -20.0, 2: 15.0, 3: 0.0, 4: 0.0}


def test_blend_component_example(spark):
    demand = spark.createDataFrame([("B", "1", 3, 800.0)], "yarn_type string, yarn_color string, week int, lbs double")
    edges = spark.createDataFrame([("B", "1", "C", "2", 50.0)], "yarn_type string, yarn_color string, comp_type string, comp_color string, pct double")
    assert yarn.blend_component_demand(demand, edges).collect()[0]["blend_lbs"] == 400.0
