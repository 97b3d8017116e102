"""What other minimum and target weeks of cover would order, hold in stock and leave short."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millworks.functions.keys import SKU
from millworks.plans.planning import HORIZON, adjusted_balances, recommend_rolls, replenishment_plan, schedule_recommended_orders

#: Pairs of minimum and target weeks of cover.
POLICIES = [(minimum, target) for minimum in (2, 4, 6) for target in (6, 8)]
POLICY = ["minimum", "target"]


def compare_cover_policies(balances: DataFrame, policies: Sequence[tuple[int, int]] = POLICIES, horizon: int = HORIZON,
                           checkpoint: bool = True) -> DataFrame:
    """One row per policy and planning group: feet of scheduled and of projected tufting orders, SKU weeks out of stock,
    and feet held in an average week.

    ``balances`` holds the stock position of each SKU with its projected weekly balances. All policies are planned
    together: each SKU stands there once per policy, and groups decide apart for each policy.
    """
    choices = F.array(*[F.struct(F.lit(low).alias("minimum"), F.lit(high).alias("target")) for low, high in policies])
    position = balances.select("*", F.inline(choices))
    minimum, target = F.col("minimum"), F.col("target")
    scheduled = schedule_recommended_orders(recommend_rolls(position, minimum, target, by=POLICY), horizon, by=POLICY)
    adjusted = adjusted_balances(position, scheduled, by=POLICY)
    projected = replenishment_plan(position, adjusted, scheduled, minimum, target, horizon, checkpoint=checkpoint, by=POLICY)

    # a SKU has one order a week at most
    later = projected.groupBy(*POLICY, *SKU).agg(F.collect_list(F.struct("week", "order_lf")).alias("later"))
    ends = adjusted.join(later, [*POLICY, *SKU], "left").select(
        *POLICY, "planning_group", F.coalesce("order_lf", F.lit(0.0)).alias("tufting_lf"),
        F.expr("coalesce(aggregate(later, 0D, (feet, o) -> feet + o.order_lf), 0D)").alias("projected_lf"),
        F.expr("transform(balance, (b, i) -> b + coalesce(aggregate(filter(later, o -> o.week <= i + 1), 0D, (feet, o) -> feet + o.order_lf), 0D))")
        .alias("balance"))
    return ends.groupBy(*POLICY, "planning_group").agg(
        F.sum("tufting_lf").alias("tufting_lf"), F.sum("projected_lf").alias("projected_lf"),
        F.sum(F.size(F.filter("balance", lambda b: b < -0.001))).alias("short_weeks"),
        (F.sum(F.aggregate("balance", F.lit(0.0), lambda held, b: held + F.greatest(b, F.lit(0.0)))) / horizon).alias("mean_stock_lf"))
