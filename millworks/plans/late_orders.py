"""What will be late: open order lines that wait for carpet, and tufting orders that wait for yarn."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millworks.functions.dates import day_number, from_day_number
from millworks.functions.keys import SKU, YARN
from millworks.operators.matching import day_covered
from millworks.plans.extracts import normalize_sku
from millworks.plans.planning import AS_OF, open_feet, open_sales_orders, open_tufting
from millworks.plans.yarn import MIN_LOT_LBS


def late_order_forecast(current_lines: DataFrame, planned: DataFrame, available_rolls: DataFrame, work_orders: DataFrame,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Per open line of a planned SKU the first day on which stock and tufting orders cover it and all lines promised
    before it, and whether that is ON TIME, LATE or never (SHORT)."""
    today = day_number(F.lit(as_of))
    lines = open_sales_orders(current_lines).join(planned.select(*SKU, "roll_size"), SKU)
    lines = lines.where(F.col("qty") - F.coalesce("shipped", F.lit(0.0)) > 0).select("ord_num", "ord_line", *SKU, open_feet().alias("open_lf"), "promise_day")
    left = F.greatest(F.col("qty_ordered") - F.coalesce("qty_done", F.lit(0.0)), F.lit(0.0))
    supply = normalize_sku(open_tufting(work_orders)).select(*SKU, F.coalesce("promise_day", "order_day").alias("day"), left.alias("quantity")).unionByName(
        available_rolls.select(*SKU, today.alias("day"), F.col("bal_feet").alias("quantity")))
    lines = day_covered(lines, supply, SKU, "promise_day", ["ord_num", "ord_line"], "open_lf", as_of, "ready_day")
    status = F.when(F.col("ready_day").isNull(), "SHORT").when(F.col("ready_day") > F.col("promise_day"), "LATE").otherwise("ON TIME")
    return lines.withColumn("status", status)


def tufting_yarn_check(demand: DataFrame, lot_ledger: DataFrame, purchases: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per tufting order the day on which its last yarn is there, which yarn that is, and whether it is in time.

    A yarn goes to the orders by their dates. Lots too small to run don't count as stock, yarn in process does.
    """
    order = ["order_ref", *SKU]
    needs = demand.where(F.col("lbs") > 0).withColumn("day", day_number("order_date"))
    lots = lot_ledger.select(*YARN, day_number(F.lit(as_of)).alias("day"), (F.when(F.col("finished") >= MIN_LOT_LBS, F.col("finished")).otherwise(0.0) + F.col("wip")).alias("quantity"))
    supply = lots.unionByName(purchases.select(*YARN, F.col("due_day").alias("day"), F.col("pending").alias("quantity")))
    needs = day_covered(needs, supply, YARN, "day", order, "lbs", as_of, "ready")
    # never is later than any day; of yarns ready together the first by name counts
    never = F.col("ready").isNull()
    held_up = F.min_by(F.struct("ready", *YARN), F.struct(~never, -F.coalesce("ready", F.lit(0)), *YARN))
    orders = needs.groupBy(*order, "order_date").agg(F.count("*").alias("yarns"), held_up.alias("last"))
    ready = from_day_number("last.ready")
    status = F.when(ready.isNull(), "SHORT").when((ready > F.col("order_date")) & (ready > F.lit(as_of)), "LATE").otherwise("ON TIME")
    return orders.select(*order, "order_date", "yarns", ready.alias("ready_date"), "last.yarn_type", "last.yarn_color", status.alias("status"))
