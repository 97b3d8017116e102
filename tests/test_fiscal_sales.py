import datetime as dt
from collections import defaultdict

from pytest import approx

from millworks import catalog
from millworks.plans.fiscal_sales import fiscal_sales_comparison

D = dt.date


def compare(spark, sales, as_of):
    df = spark.createDataFrame(sales, "invoice_date date, net_sales double")
    return {(r.level, r.fiscal_year, r.period): r for r in fiscal_sales_comparison(df, as_of).collect()}


def test_periods_labels_and_flags_across_the_end_of_a_year(spark):
    rows = compare(spark, [(D(2025, 12, 27), 5.0), (D(2025, 12, 28), 7.0), (D(2026, 1, 3), 1.0), (D(2024, 12, 30), 2.0)], D(2025, 12, 30))
    week = rows["WEEK", 2026, 1]
    assert tuple(week) == ("WEEK", 2026, 1, "2026 Week 1", "2026W01", D(2025, 12, 28), D(2026, 1, 3), 8.0, 2.0, True, None, None)
    assert tuple(rows["MONTH", 2026, 1])[3:7] == ("Jan 2026", "202601", D(2025, 12, 28), D(2026, 1, 31))
    assert tuple(rows["QUARTER", 2025, 4])[3:] == ("2025 Q4", "2025Q04", D(2025, 9, 28), D(2025, 12, 27), 5.0, None, None, True, None)
    assert rows["WEEK", 2025, 52].is_last_complete and rows["MONTH", 2025, 12].is_last_complete
    assert all(rows[k, 2025, 1].is_prior_year_same and not rows[k, 2025, 1].is_current for k in ("WEEK", "MONTH", "QUARTER"))


def test_week_53_has_no_year_before(spark):
    rows = compare(spark, [(D(2022, 12, 31), 4.0), (D(2021, 12, 25), 3.0)], D(2026, 1, 23))
    assert rows["WEEK", 2022, 53].prior_year_sales is None and rows["MONTH", 2022, 12].prior_year_sales == 3.0
    assert rows["MONTH", 2022, 12].period_end == rows["WEEK", 2022, 53].period_end == D(2022, 12, 31)


def test_each_level_adds_up_to_all_sales(spark, data_dir):
    totals = defaultdict(float)
    for r in catalog.fiscal_sales_comparison(spark, f"{data_dir}/sf0.001").collect():
        totals[r.level] += r.net_sales
        assert r.period_start.isoweekday() == 7 and r.period_end.isoweekday() == 6 and r.period_start < r.period_end
    sold = catalog.daily_sales(spark, f"{data_dir}/sf0.001").selectExpr("sum(net_sales)").first()[0]
    assert totals == {k: approx(sold) for k in ("WEEK", "MONTH", "QUARTER")}
