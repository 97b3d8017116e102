from collections import defaultdict

from pytest import approx

from millworks import catalog
from millworks.plans.yarn import yarn_planner_report

YARN = "yarn_type string, yarn_color string"


def test_groups_and_total_add_up_their_yarns(spark):
    specs = spark.createDataFrame([(2, "A ", "1", "G1"), (1, "A", "1", "G2"), (3, "B", "1", "G1"), (4, "C", "1", "G1"), (5, "D", "1", None)],
                                  f"spec_id long, {YARN}, planning_group string")
    bom = spark.createDataFrame([("A", "1", s, b) for s in ("S", "T") for b in ("x", "x")] + [("B", "1", "S", "x")],
                                f"{YARN}, style string, back string").selectExpr("*", "'c' as color", "'z' as size")
    stock = spark.createDataFrame([("FIN", "A", "1", 5.0), ("FIN", "A", "1", 6.0), ("WIP", "B", "1", 2.0), ("FIN", "D", "1", 99.0)], f"kind string, {YARN}, lbs double")
    pending = spark.createDataFrame([("B", "1", 4.0), ("B", "1", 4.0)], f"{YARN}, pending double")
    demand = spark.createDataFrame([("A", "1", 3, 7.0), ("A", "1", 9, 1.0)], f"{YARN}, week int, lbs double")
    # yarn A has two specs, so its balance stands in two groups
    balance = spark.createDataFrame([(g, y, "1", w, v * w) for g, y, v in (("G1", "A", 1.0), ("G2", "A", 1.0), ("G1", "B", -10.0)) for w in range(1, 21)],
                                    f"planning_group string, {YARN}, week int, balance double")
    orders = spark.createDataFrame([("G1", 5, -30.0), ("G2", 5, 0.0), ("G1", 6, -9.0), ("G9", 5, -500.0)], "planning_group string, week int, order_lbs double")
    rows = {(r.row_type, r.planning_group, r.yarn_type): r for r in yarn_planner_report(specs, bom, stock, pending, demand, balance, orders).collect()}
    values = {k: (*r[4:10], r.balances[1]) for k, r in rows.items()}
    assert values == {
        ("YARN", "G2", "A"): (2, 11.0, 0.0, 0.0, 8.0, None, 2.0), ("YARN", "G1", "B"): (1, 0.0, 2.0, 8.0, 0.0, None, -20.0),
        ("YARN", "G1", "C"): (0, 0.0, 0.0, 0.0, 0.0, None, 0.0), ("GROUP", "G1", None): (1, 0.0, 2.0, 8.0, 0.0, -30.0, -20.0),
        ("GROUP", "G2", None): (2, 11.0, 0.0, 0.0, 8.0, 0.0, 2.0), ("TOTAL", None, None): (3, 11.0, 2.0, 8.0, 8.0, -30.0, -18.0)}


def test_report_over_the_extracts_adds_up(spark, data_dir):
    rows = catalog.yarn_planner_report(spark, f"{data_dir}/sf0.001").collect()
    sums = defaultdict(lambda: [0.0] * 25)
    for r in rows:
        if r.row_type == "YARN":
            for key in (("GROUP", r.planning_group), ("TOTAL", None)):
                sums[key] = [a + b for a, b in zip(sums[key], [*r[4:9], *r.balances], strict=True)]
    assert {(r.row_type, r.planning_group): approx([*r[4:9], *r.balances], abs=1e-3) for r in rows if r.row_type != "YARN"} == sums and len(sums) > 3
