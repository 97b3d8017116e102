"""Worked examples of yarn demand and balance."""
import datetime as dt

from pytest import approx

from millworks.plans import yarn

SKU = "style string, color string, size string, back string"
YARN = "yarn_type string, yarn_color string"
K = ("S", "C", "Z", "B")
BOM = f"{SKU}, {YARN}, seq int, bom_color string, oz_sy double"


def test_an_order_needs_each_yarn_once(spark):
    bom = spark.createDataFrame([(*K, "A", "1", 2, "C", 99.0), (*K, "A", "1", 1, "", 50.0), (*K, "A", "1", 1, "C", 12.0), (*K, "B", "1", 1, "C", None)], BOM)
    made = spark.createDataFrame([("W1", *K, 45679, 90.0), ("W2", *K, 45679, 0.0)], f"wo_no string, {SKU}, due_day int, remaining double")
    planned = spark.createDataFrame([(*K, 3, 30.0)], f"{SKU}, week int, order_lf double")
    rows = yarn.tufting_yarn_demand(made, planned, bom).collect()
    assert sorted((r.order_ref, r.yarn_type, r.order_date, r.feet, r.lbs) for r in rows) == [
        ("PROJ", "A", dt.date(2026, 2, 1), 30.0, 30.0), ("PROJ", "B", dt.date(2026, 2, 1), 30.0, 0.0),
        ("W1", "A", dt.date(2026, 1, 23), 90.0, 90.0), ("W1", "B", dt.date(2026, 1, 23), 90.0, 0.0)]


def test_weekly_demand_has_waste_and_the_average_has_none(spark):
    bom = spark.createDataFrame([(*K, "A", "1", 1, "C", 12.0), (*K, "A", "1", 2, "C", 12.0)], BOM)
    orders = spark.createDataFrame([(*K, 2, 100.0), (*K, 2, 50.0), (*K, 9, 10.0)], f"{SKU}, week int, order_lf double")
    position = spark.createDataFrame([(*K, 7.0)], f"{SKU}, avg_forecast_lf double")
    got = {r.week: (r.lbs, r.avg_weekly_lbs) for r in yarn.yarn_demand(orders, position, bom).collect()}
    assert got == {2: (approx(309.0), approx(14.0)), 9: (approx(20.6), approx(14.0))}


def test_top_components_break_ties_by_name(spark):
    blend = spark.createDataFrame([("A", "1", 1, 5.0), ("A", "1", 2, 5.0), ("B", "2", 1, 10.0), ("B", "1", 1, 10.0), ("C", "1", 1, 3.0)], f"{YARN}, week int, blend_lbs double")
    assert [(r.rank, r.yarn_type, r.yarn_color, r.blend_lbs) for r in yarn.top_blend_demands(blend, 3).collect()] == [(1, "A", "1", 10.0), (2, "B", "1", 10.0), (3, "B", "2", 10.0)]


def test_balance_counts_large_lots_and_what_is_on_order(spark):
    specs = spark.createDataFrame([("A", "1", "G")], f"{YARN}, planning_group string")
    ledger = spark.createDataFrame([
        (1, "FIN", "A ", "1", "L1", 600.0, None, 45600), (2, "FIN", "A", "1", "L2", 400.0, None, 45600),  # the second lot is too small
        (3, "WIP", "A", "1", None, 50.0, None, 45600), (4, "PO", "A", "1", "L3", 300.0, 100.0, 45688), (5, "PO", "A", "1", None, 70.0, None, 45000)],
        f"entry_id long, source string, {YARN}, lot string, lbs double, lbs_done double, day_number int").selectExpr(
        "*", "1 as status", "1 as quality", "'01' as warehouse", "'A1' as location", "cast(1 as bigint) as cones", "'P' as order_no")
    demand = spark.createDataFrame([("A", "1", 1, 20.0), ("X", "1", 2, 5.0)], f"{YARN}, week int, lbs double")
    blend = spark.createDataFrame([("A", "1", 3, 1000.0)], f"{YARN}, week int, blend_lbs double")
    rows = yarn.yarn_weekly_balance(specs, ledger, demand, blend).collect()
    balance = {(r.planning_group, r.yarn_type, r.week): r.balance for r in rows}
    # 650 in stock, 70 overdue in week 1 and 200 due in week 3
    assert [balance["G", "A", w] for w in (1, 2, 3, 20)] == [700.0, 700.0, -100.0, -100.0]
    assert [balance["Unlisted", "X", w] for w in (1, 2)] == [0.0, -5.0] and len(rows) == 40
