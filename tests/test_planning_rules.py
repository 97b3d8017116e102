"""Worked examples and a brute-force check of the roll recommendation and replenishment rules."""
import math
import random

import pytest
from pyspark.sql import functions as F

from millworks.plans import planning as fg

POS_SCHEMA = ("style string, color string, size string, back string, planning_group string, color_group string, "
              "roll_size double, face_wt double, largest_roll double, largest_backorder double, avg_forecast_lf double, "
              "available_lf double, cover double")


def _position(spark, rows):
    full = []
    for i, (group, roll, avail, fc) in enumerate(rows):
        cover = 0.0 if fc == 0 else avail / fc
        full.append((f"S{i:03d}", "001", "1200", "A", "PG", group, roll, 40.0, 0.0, 0.0, fc, avail, cover))
    return spark.createDataFrame(full, POS_SCHEMA)


def test_recommend_rolls_examples(spark):
    # roll 60: (available, forecast) = (150, 100) -> 11 rolls, (500, 100) -> 5, (900, 100) -> 0; same group triggers via the first
    pos = _position(spark, [("G1", 60.0, 150.0, 100.0), ("G1", 60.0, 500.0, 100.0), ("G1", 60.0, 900.0, 100.0)])
    got = {r["style"]: r["rolls"] for r in fg.recommend_rolls(pos).collect()}
    assert got == {"S000": 11, "S001": 5, "S002": 0}


def test_untriggered_group_gets_no_rows(spark):
    pos = _position(spark, [("G2", 60.0, 900.0, 100.0), ("G2", 0.0, 50.0, 0.0)])
    assert fg.recommend_rolls(pos).count() == 0


def _balances(spark, rows, weeks=20):
    data = [(f"S{i:03d}", "001", "1200", "A", "PG", g, roll, fc, [avail - fc * (w + 1) for w in range(weeks)])
            for i, (g, roll, avail, fc) in enumerate(rows)]
    return spark.createDataFrame(data, "style string, color string, size string, back string, planning_group string, "
                                       "color_group string, roll_size double, avg_forecast_lf double, balance array<double>")


def _no_schedule(spark):
    return spark.createDataFrame([], "style string, color string, size string, back string, planning_group string, "
                                     "color_group string, order_type string, order_week int, order_lf double")


def test_replenishment_example(spark):
    # available 250, forecast 100 a week, roll 60, no scheduled order: 780 in week 2, 780 in week 10, 840 in week 18
    bal = _balances(spark, [("G1", 60.0, 250.0, 100.0)])
    got = sorted((r["week"], r["order_lf"]) for r in fg.replenishment_plan(None, bal, _no_schedule(spark), checkpoint=False).collect())
    assert got == [(2, 780.0), (10, 780.0), (18, 840.0)]


def brute_force(groups, minimum=2.0, target=8.0, horizon=20, lead=1, taken_init=None):
    """Week-by-week loop over each group, written directly from the rule."""
    out = []
    for g, skus in groups.items():
        bal = {s: list(b) for s, (_, _, b) in skus.items()}
        taken = set(taken_init.get(g, [])) if taken_init else set()
        for w in range(1, horizon + 1):
            if all(bal[s][w - 1] / fc >= minimum for s, (roll, fc, _) in skus.items() if fc > 0):
                continue
            if not any(fc > 0 for (_, fc, _) in skus.values()):
                continue
            arrival = min(w + lead, horizon)
            if arrival in taken:
                continue
            taken.add(arrival)
            for s, (roll, fc, _) in skus.items():
                if fc > 0 and roll > 0:
                    rolls = max(0, math.ceil(round((target * fc - bal[s][arrival - 1]) / roll, 9)))
                    if rolls > 0:
                        for k in range(arrival - 1, horizon):
                            bal[s][k] += rolls * roll
                        out.append((s, arrival, rolls * roll))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replenishment_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows, groups = [], {}
    for gi in range(6):
        g = f"G{gi}"
        for _ in range(rnd.randint(1, 5)):
            # includes SKUs without a roll size, zero-forecast SKUs and negative stock
            roll = rnd.choice([None, 0.0, 60.0, 100.0, 150.0])
            fc = rnd.choice([0.0, 20.0, 55.0, 100.0, 240.0])
            avail = rnd.uniform(-500, 3000)
            rows.append((g, roll, avail, fc))
    bal = _balances(spark, rows)
    for i, (g, roll, avail, fc) in enumerate(rows):
        groups.setdefault(g, {})[f"S{i:03d}"] = (roll or 0.0, fc, [avail - fc * (w + 1) for w in range(20)])
    got = sorted((r["style"], r["week"], r["order_lf"]) for r in
                 fg.replenishment_plan(None, bal, _no_schedule(spark), checkpoint=False).collect())
    want = brute_force(groups)
    assert [(s, w) for s, w, _ in got] == [(s, w) for s, w, _ in want]
    assert all(math.isclose(a[2], b[2]) for a, b in zip(got, want))


def test_scheduled_week_counts_as_taken(spark):
    bal = _balances(spark, [("G1", 60.0, 250.0, 100.0)])
    sched = spark.createDataFrame([("S000", "001", "1200", "A", "PG", "G1", "Tufting", 2, 0.0)],
                                  "style string, color string, size string, back string, planning_group string, "
                                  "color_group string, order_type string, order_week int, order_lf double")
    got = sorted(r["week"] for r in fg.replenishment_plan(None, bal, sched, checkpoint=False).collect())
    want = sorted({w for _, w, _ in brute_force({"G1": {"S000": (60.0, 100.0, [250.0 - 100 * (w + 1) for w in range(20)])}},
                                                 taken_init={"G1": [2]})})
    assert got == want and 2 not in got


def test_projected_balance_is_closing(spark):
    pos = spark.createDataFrame([("A", "1", "1", "B", 500.0)], "style string, color string, size string, back string, available_lf double")
    fc = spark.createDataFrame([("A", "1", "1", "B", [100.0] * 20)], "style string, color string, size string, back string, fc_lf array<double>")
    rows = fg.projected_inventory(fg.balance_vector(pos, fc)).orderBy("week").collect()
    assert [r["balance"] for r in rows][:2] == [400.0, 300.0] and rows[-1]["balance"] == -1500.0


def test_run_size_tiers(spark):
    pos = spark.createDataFrame(
        [("PG", g, 0.0, fc, 16.0 * 9 / 12 / 1) for g, fc in [("a", 1499.5), ("b", 2000.0), ("c", 0.0), ("d", 1000.0)]],
        "planning_group string, color_group string, available_lbs double, avg_forecast_lf double, face_wt double")
    # weekly_lbs = avg_forecast_lf * 12/9 * face_wt/16 = avg_forecast_lf * 0.75 here; use face_wt that makes it equal
    pos = pos.withColumn("face_wt", F.lit(12.0))
    runs = {r["color_group"]: r for r in fg.run_sizes(pos).collect()}
    assert runs["a"]["tier"] == "quarter_beam"          # 1499.5 lb falls between tiers
    assert runs["b"]["tier"] == "creel" and runs["b"]["run_lbs"] == 16700.0
    assert runs["c"]["target_weeks"] == 8.0 and runs["c"]["group_cover"] == 0.0
    assert runs["a"]["run_lbs"] == 3500.0                # doubled: 1750 / 1499.5 < 8 weeks
    assert runs["d"]["tier"] == "beam" and runs["d"]["run_lbs"] == 14000.0  # doubled: 7000 / 1000 < 8 weeks


def test_inventory_position_adds_up_all_inputs_in_one_pass(spark, capsys):
    sku = "style string, color string, size string, back string"
    a, b = ("S1", "C", "1200", "P"), ("S2", "C", "1200", "P")

    def table(columns, *rows):
        return spark.createDataFrame(list(rows), f"{sku}, {columns}")

    got = fg.inventory_position(
        table("planning_group string, color_group string, roll_size double, face_wt double", (*a, "G", "G-C", 100.0, 12.0), (*b, None, None, None, None)),
        table("bal_feet double", (*a, 50.0), (*a, 80.0)), table("qty_lf double", (*a, 20.0), (*a, 5.0)), table("qty double", (*a, 7.0), (*a, None)),
        table("pending double", (*a, 3.0), (*a, 4.0)), table("remaining double, weeks_out int", (*a, 60.0, 20), (*b, 60.0, 21)), table("fc_lf array<double>", (*a, [20.0] * 20)))
    got.explain("simple")
    assert capsys.readouterr().out.count("Join") == 1  # each join would hold buffers of its own in the same task
    amounts = ["stock_lf", "largest_roll", "backorder_lf", "largest_backorder", "reserved_lf", "pending_lf", "open_lf", "avg_forecast_lf", "available_lf", "cover"]
    assert {r.style: tuple(r[c] for c in amounts) for r in got.collect()} == {
        "S1": (130.0, 80.0, 25.0, 20.0, 7.0, 7.0, 60.0, 20.0, 151.0, 7.55), "S2": (0.0,) * 10}
