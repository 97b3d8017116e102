"""Match two running totals: the day on which arriving supply first covers the need so far.

Needs are served in order, each after all earlier ones of its group. So that a group with very many needs is not one
task's work, they are first added up by the day on which they are served; only needs of one group and day are put in
order together.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millworks.functions.dates import day_number

TOLERANCE = 0.001


def running_need(needs: DataFrame, by: Sequence[str], day: str, order: Sequence[str], quantity: str) -> DataFrame:
    """``needs`` with ``need``: their own ``quantity`` and that of all served before, by ``day`` (nulls last), then ``order``."""
    last = F.coalesce(day, F.lit(2**31 - 1))
    rows = needs.withColumn("__served", last)
    earlier = Window.partitionBy(*by).orderBy("__served").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*by, "__served").agg(F.sum(quantity).alias("__day")).withColumn("__before", F.coalesce(F.sum("__day").over(earlier), F.lit(0.0)))
    same_day = Window.partitionBy(*by, "__served").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    together = rows.withColumn("__so_far", F.sum(quantity).over(same_day)).join(days.drop("__day"), [*by, "__served"])
    return together.select(*needs.columns, (F.col("__before") + F.col("__so_far")).alias("need"))


def day_covered(needs: DataFrame, supply: DataFrame, by: Sequence[str], day: str, order: Sequence[str], quantity: str, as_of: dt.date, out: str) -> DataFrame:
    """``needs`` with ``out``: the first day number from ``as_of`` on by which enough has arrived, or null.

    ``supply`` has the columns ``by``, ``day`` and ``quantity``; what was due earlier counts as there on that day.
    """
    today = day_number(F.lit(as_of))
    arrivals = supply.groupBy(*by, F.greatest(F.col("day"), today).alias("day")).agg(F.sum("quantity").alias("quantity"))
    so_far = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    steps = arrivals.select(*by, F.struct("day", F.sum("quantity").over(so_far).alias("total")).alias("step")).groupBy(*by).agg(
        F.array_sort(F.collect_list("step")).alias("__steps"))
    rows = running_need(needs, by, day, order, quantity).join(steps, list(by), "left")
    enough = F.filter(F.coalesce("__steps", F.array()), lambda s: s["total"] >= F.col("need") - TOLERANCE)
    covered = F.when(F.col("need") <= TOLERANCE, today).otherwise(F.try_element_at(enough, F.lit(1))["day"])
    return rows.select(*needs.columns, covered.alias(out))
