"""Policies of cover against a week-by-week loop over each color group."""
import math
import random

import pytest

from millworks.plans.cover_policies import POLICIES, compare_cover_policies

WEEKS = 20
SCHEMA = ("style string, color string, size string, back string, planning_group string, color_group string, roll_size double, "
          "face_wt double, largest_roll double, largest_backorder double, avg_forecast_lf double, available_lf double, "
          "cover double, balance array<double>")


def rolls_up_to(target, forecast, roll, balance):
    return max(0, math.ceil(round((target * forecast - balance) / roll, 9))) * roll if forecast > 0 and roll else 0.0


def loop(skus, minimum, target):
    """Scheduled feet, projected feet, short weeks and mean stock of one color group, from the rules."""
    balance = [[have - forecast * (w + 1) for w in range(WEEKS)] for roll, have, forecast in skus]
    scheduled = projected = 0.0
    taken = set()
    if any(forecast > 0 and have / forecast < minimum for _, have, forecast in skus):
        feet = [rolls_up_to(target, forecast, roll, have) for roll, have, forecast in skus]
        ordered = [i for i, f in enumerate(feet) if f > 0]
        if ordered:
            week = min(min(WEEKS, max(1, math.floor(skus[i][1] / skus[i][2]))) for i in ordered)
            taken.add(week)
            scheduled = sum(feet)
            for i in ordered:
                balance[i] = [b + feet[i] * (w + 1 >= week) for w, b in enumerate(balance[i])]
    for week in range(1, WEEKS + 1):
        arrival = min(week + minimum - 1, WEEKS)
        if arrival in taken or not any(f > 0 and balance[i][week - 1] / f < minimum for i, (_, _, f) in enumerate(skus)):
            continue
        taken.add(arrival)
        for i, (roll, _, forecast) in enumerate(skus):
            feet = rolls_up_to(target, forecast, roll, balance[i][arrival - 1])
            projected += feet
            balance[i] = [b + feet * (w + 1 >= arrival) for w, b in enumerate(balance[i])]
    every = [b for sku in balance for b in sku]
    return scheduled, projected, sum(b < -0.001 for b in every), sum(max(b, 0.0) for b in every) / WEEKS


@pytest.mark.parametrize("seed", [1, 2])
def test_every_policy_equals_a_loop(spark, seed):
    rnd = random.Random(seed)
    groups = {(f"P{g % 3}", f"G{g}" if g else None): [
        (rnd.choice([None, 0.0, 60.0, 150.0]), float(rnd.randint(-400, 2500)), rnd.choice([0.0, 25.0, 100.0, 240.0]))
        for _ in range(rnd.randint(1, 4))] for g in range(7)}
    rows = [(f"S{n}", "1", "12", "A", *group, roll, 40.0, 0.0, 0.0, forecast, have, have / forecast if forecast else 0.0,
             [have - forecast * (w + 1) for w in range(WEEKS)])
            for group, skus in groups.items() for n, (roll, have, forecast) in enumerate(skus)]
    rows = [(f"{r[0]}-{r[5]}", *r[1:]) for r in rows]
    got = {(r.minimum, r.target, r.planning_group): tuple(r)[3:]
           for r in compare_cover_policies(spark.createDataFrame(rows, SCHEMA), checkpoint=False).collect()}
    assert len(got) == len(POLICIES) * 3
    for (minimum, target, planning_group), figures in got.items():
        parts = [loop(skus, minimum, target) for (p, _), skus in groups.items() if p == planning_group]
        assert figures == pytest.approx([sum(column) for column in zip(*parts)])


def test_no_products(spark):
    assert compare_cover_policies(spark.createDataFrame([], SCHEMA), checkpoint=False).count() == 0
