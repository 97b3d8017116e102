"""Demand forecasts from order history.

A SKU sells in few weeks, with no season that half a year could show. So its level is a mean of its past weeks in which
older ones count less. How much less is learned: the method forecasts the last known weeks from those before them
with each of ``DECAYS`` and keeps the one with the smallest error over all SKUs.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millworks.functions.keys import SKU

#: What a week counts compared with the week after it; 1 is the plain mean.
DECAYS = [1.0, 0.97, 0.94, 0.9]
TEST_WEEKS = 4


def level(weeks: int, decay: float) -> Column:
    """Weighted mean of the first ``weeks`` of the array ``y``, the last of them counting most."""
    weights = [decay ** (weeks - 1 - i) for i in range(weeks)]
    return sum((F.col("y")[i] * w for i, w in enumerate(weights)), F.lit(0.0)) / sum(weights)


def squared_error(weeks: int, decay: float) -> Column:
    """Of the ``TEST_WEEKS`` weeks after the first ``weeks``, forecast from these, summed over SKUs."""
    miss = level(weeks, decay)
    return F.sum(sum(((F.col("y")[i] - miss) ** 2 for i in range(weeks, weeks + TEST_WEEKS)), F.lit(0.0)))


def demand_forecast(history: DataFrame, horizon: int = 20, known_weeks: int = 25) -> DataFrame:
    """Yards of each SKU in plan weeks 1 to ``horizon`` from the first ``known_weeks`` of its array ``y``.

    ``model_error`` is the root mean square error of this method, its choice of a decay included, when it forecasts the
    last four known weeks from those before; ``baseline_error`` is that of the SKU's plain mean.
    """
    past = known_weeks - TEST_WEEKS
    sums = history.agg(F.count("*").alias("skus"), *[squared_error(n, d).alias(f"{n} {d}") for n in (past - TEST_WEEKS, past) for d in DECAYS]).first()

    def error(weeks: int, decay: float) -> float:
        # rounded, so that the order in which Spark adds up can't change a choice
        return round(((sums[f"{weeks} {decay}"] or 0.0) / (TEST_WEEKS * max(sums["skus"], 1))) ** 0.5, 6)

    tested = min(DECAYS, key=lambda d: error(past - TEST_WEEKS, d))
    chosen = min(DECAYS, key=lambda d: error(past, d))
    return history.select(*SKU, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("week"), level(known_weeks, chosen).alias("forecast_yards"),
                          F.lit(error(past, tested)).alias("model_error"), F.lit(error(past, 1.0)).alias("baseline_error"))
