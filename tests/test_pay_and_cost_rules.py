"""Worked examples of pay filing, waste costs, stock cover, the planner's sheet, budgets and the forecast workbook."""
import datetime as dt

import pytest
from pytest import approx

from millworks.functions.dates import next_workday, parse_yyyymmdd, week_of_year
from millworks.plans import planning, sales, waste
from millworks.sources.files import WEEK_COLUMNS, ingest_forecast

D = dt.date
SKU = "style string, color string, size string, back string"
PAY = ("line_id long, employee_id long, check_date date, line_type string, company string, unit int, state string, job int, pay_freq string, "
       "employment_status string, sex string, ethnicity int, name string, worked_weeks int, hours_paid double, gross double")


def pay(line, employee, day, gross, hours=80.0, unit=1, state="GA", job=10, freq="B", sex="F ", weeks=5):
    return line, employee, day, "E", "C", unit, state, job, freq, "A", sex, 1, "N", weeks, hours, gross


def places(spark):
    return spark.createDataFrame([("Plant", 1, "GA"), ("Office", None, "GA")], "name string, unit int, state string")


MACHINES = "machine_id string, machine_type string, description string, cost_per_lb double"


def test_baled_waste_is_spread_by_pounds(spark):
    day = (D(2026, 1, 5) - D(1900, 12, 31)).days
    orders = spark.createDataFrame([("CABLE", "A", "1", "K1", 300.0, day), ("TWIST", "B", "1", "K2", 100.0, day), ("CABLE", "A", "1", "K1", 400.0, day + 1), ("TUFT", None, None, "K1", 9.0, day)],
                                   "process string, yarn_type string, yarn_color string, machine_id string, qty_done double, order_day int")
    machines = spark.createDataFrame([("K1 ", "CABLER", "x", 2.0), ("K2", "TWISTER", "x", None), ("K3", "TUFTER", "x", 1.0)], MACHINES)
    log = spark.createDataFrame([(1, "K1", dt.datetime(2026, 1, 5, 9), 8.0), (1, "K1", dt.datetime(2026, 1, 5, 9), 8.0), (2, "K3", dt.datetime(2026, 1, 5), 50.0)],
                                "entry_id long, machine_id string, ts timestamp_ntz, lbs double")
    rows = waste.waste_cost_allocation(orders, None, machines, log).collect()
    assert {(r.day.day, r.yarn_type): (r.lbs, r.standard_cost, r.waste_lbs, r.waste_cost, r.earned_waste_lbs) for r in rows} == {
        (5, "A"): (300.0, 600.0, 6.0, 12.0, approx(3.0)), (5, "B"): (100.0, 0.0, 2.0, 0.0, approx(1.0)), (6, "A"): (400.0, 800.0, 0.0, 0.0, approx(4.0))}


def test_cost_columns_fold_into_categories(spark):
    names = {"A": "Cabler 4", "B": "Heatset HS1 old", "C": "HEATSET HS2 x", "D": "Heatset HS12", "E": "Tufter"}
    machines = spark.createDataFrame([(k, "", v, 2.0) for k, v in names.items()], MACHINES)
    log = spark.createDataFrame([(i, f"{k} ", dt.datetime(2026, 1, 10), 1.0 + i) for i, k in enumerate(names)] + [(9, "A", dt.datetime(2026, 1, 11), None)],
                                "entry_id long, machine_id string, ts timestamp_ntz, lbs double")
    got = {(r.week_ending.day, r.category): r.cost for r in waste.waste_cost_categories(log, machines).collect()}
    assert got == {(10, "CABLING"): 2.0, (10, "HEATSET_HS1"): 4.0, (10, "HEATSET_HS2"): 6.0, (10, "HEATSET_OTHER"): 8.0, (10, "OTHER"): 10.0, (17, "CABLING"): 0.0}


def test_planner_sheet_has_subtotals(spark):
    k = ["c", "z", "b"]
    position = spark.createDataFrame([("S", *k, "G", "red", 100.0, 12.0, 16.0), ("T", *k, "G", "red", 50.0, 0.0, 16.0), ("U", *k, "G", None, -9.0, 6.0, None)],
                                     f"{SKU}, planning_group string, color_group string, available_lbs double, avg_forecast_lf double, face_wt double")
    recs = spark.createDataFrame([("S", *k, 30.0)], f"{SKU}, rec_lbs double")
    runs = spark.createDataFrame([("G", "red", "creel", 16700.0), ("G", None, "beam", 7000.0)], "planning_group string, color_group string, tier string, run_lbs double")
    rows = {(r.row_type, r.style, r.color_group): (r.available_lbs, r.weekly_lbs, r.rec_lbs, r.cover, r.tier) for r in planning.planner_report(position, recs, runs).collect()}
    assert rows == {("SKU", "S", "red"): (100.0, 16.0, 30.0, 6.25, None), ("SKU", "T", "red"): (50.0, 0.0, 0.0, None, None), ("SKU", "U", None): (-9.0, 0.0, 0.0, None, None),
                    ("GROUP", None, "red"): (150.0, 16.0, 30.0, 9.375, "creel"), ("GROUP", None, None): (-9.0, 0.0, 0.0, None, "beam"), ("TOTAL", None, None): (141.0, 16.0, 30.0, 8.8125, None)}


def test_budget_rows_are_named_by_month(spark):
    day = (D(2026, 2, 1) - D(1900, 12, 31)).days
    lines = spark.createDataFrame([("SI", day, "01 ", 2.0, 5.0), ("CR", day, "01", -1.0, 5.0), ("SO", day, "01", 9.0, 9.0), ("SI", None, "01", 9.0, 9.0), ("SI", day, "02", 3.0, None)],
                                  "doc_type string, invoice_day int, warehouse string, qty double, price double")
    assert sorted((r.territory, r.fiscal_year, r.month_name, float(r.net_amount), r.units) for r in sales.monthly_budget(lines).collect()) == [
        ("01", 2026, "February", 5.0, 1.0), ("02", 2026, "February", 0.0, 3.0)]


def test_forecast_rows_of_unknown_products_are_set_aside(spark):
    def row(style, *weeks):
        return [style, "c", "z", "b", *weeks, *[None] * (20 - len(weeks))]

    schema = f"{SKU}, {', '.join(f'{w} double' for w in WEEK_COLUMNS)}"
    forecast = spark.createDataFrame([row(" 0310.0", 5.0, -1.0), row("0310", 2.0, None), row("310", 9.0)], schema)
    products = spark.createDataFrame([("0310 ", "c", "z", "b")], SKU)
    rows, unknown = ingest_forecast(forecast, products)
    assert [(r.week, r.forecast_sy) for r in rows.orderBy("week").collect()][:3] == [(1, 7.0), (2, -1.0), (3, None)] and rows.count() == 20
    assert [(r.raw_style, r.fc_w01) for r in unknown.collect()] == [("310", 9.0)]
    with pytest.raises(ValueError, match="fc_w20"):
        ingest_forecast(forecast.drop("fc_w20"), products)


def test_date_functions(spark):
    days = spark.createDataFrame([("20260101",), ("20260103",), ("20260104",), ("20251231",), ("2026-1",)], "d string").select(parse_yyyymmdd("d").alias("d"))
    got = [tuple(r) for r in days.select("d", week_of_year("d"), next_workday("d")).collect()]
    assert got == [(D(2026, 1, 1), 1, D(2026, 1, 2)), (D(2026, 1, 3), 1, D(2026, 1, 5)), (D(2026, 1, 4), 2, D(2026, 1, 5)), (D(2025, 12, 31), 53, D(2026, 1, 1)), (None, None, None)]


def test_budget_and_sales_run_through_the_year(spark):
    sold = spark.createDataFrame([(1, 2025, 3, 50.0), (1, 2025, 5, 10.0), (None, 2024, 1, 4.0)], "territory int, year int, month int, net_sales double")
    budget = spark.createDataFrame([(1, 2025, 2, 40.0), (2, 2026, 12, 7.0)], "territory int, year int, month int, budget double")
    rows = {(r.territory, r.year, r.month): tuple(r)[3:] for r in sales.sales_against_budget(sold, budget).collect()}
    assert len(rows) == 36 and rows[1, 2025, 1] == (0.0, 0.0, 0.0, 0.0, None) and rows[1, 2025, 3] == (0.0, 50.0, 40.0, 50.0, 1.25)
    assert rows[1, 2025, 12] == (0.0, 0.0, 40.0, 60.0, 1.5) and rows[None, 2024, 12] == (0.0, 0.0, 0.0, 4.0, None) and rows[2, 2026, 12][3:] == (0.0, 0.0)
