import math
import random

import pytest

from millworks import catalog
from millworks.plans.forecasting import demand_forecast

SCHEMA = "style string, color string, size string, back string, y array<double>"


def forecast(spark, weeks: dict[str, list[float]]):
    rows = demand_forecast(spark.createDataFrame([(s, "c", "z", "b", y) for s, y in weeks.items()], SCHEMA)).collect()
    return {(r.style, r.week): r.forecast_yards for r in rows}, rows[0].model_error, rows[0].baseline_error


def test_steady_sales_go_on_and_the_unfinished_week_does_not_count(spark):
    got, model, baseline = forecast(spark, {"even": [7.0] * 25 + [900.0], "none": [0.0] * 25 + [900.0]})
    assert all(math.isclose(got["even", w], 7.0) and got["none", w] == 0 for w in range(1, 21)) and len(got) == 40
    assert model == baseline == 0


def test_recent_weeks_count_more_where_that_helped_before(spark):
    rng = random.Random(3)
    rising = {f"s{i}": [10.0 * w + rng.random() for w in range(26)] for i in range(20)}
    got, model, baseline = forecast(spark, rising)
    weights = [0.9 ** (24 - i) for i in range(25)]
    assert got["s3", 20] == pytest.approx(sum(y * w for y, w in zip(rising["s3"], weights)) / sum(weights))
    plain = [(sum(y[:21]) / 21 - v) ** 2 for y in rising.values() for v in y[21:25]]
    assert baseline == pytest.approx(math.sqrt(sum(plain) / len(plain)), abs=1e-5) and model < 0.9 * baseline


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_error_on_sold_yards_is_close_to_the_plain_mean_or_better(spark, data_dir, size):
    rows = catalog.demand_forecast(spark, f"{data_dir}/{size}")
    first, again = (sorted(map(tuple, r.collect())) for r in (rows, catalog.demand_forecast(spark, f"{data_dir}/{size}")))
    assert first == again and len(first) % 20 == 0 and min(r[5] for r in first) >= 0
    assert first[0][6] <= 1.05 * first[0][7]


def test_no_history(spark):
    assert demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
