"""Finished-goods planning: stock position, roll recommendations, scheduled and projected tufting orders.

The chain is one lazy lineage: extracts -> per-SKU inputs (each aggregated per SKU before joining)
-> inventory position -> recommendations -> scheduled orders -> replenishment rounds -> report.
Weeks stay long, or as fixed 20-element arrays per SKU, until presentation.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millworks.functions.dates import from_day_number, position_to_week, week_start, weeks_out
from millworks.functions.keys import SKU, is_blank
from millworks.functions.units import lf_to_lbs, safe_div
from millworks.operators.joins import band_lookup, expand_aliases, join_null_safe, match_audit, override_key
from millworks.operators.windows import cumulative, rows_at_max
from millworks.plans.extracts import HOUSE_ACCOUNT, current_order_lines, normalize_sku, planned_skus

AS_OF = dt.date(2026, 1, 23)
HORIZON = 20
MINIMUM_WEEKS = 2
TARGET_WEEKS = 8
ROLL_CUTOFF_FT = 3.0
GROUP = ["planning_group", "color_group"]
FC_COLS = [f"fc_w{w:02d}" for w in range(1, HORIZON + 1)]
#: What the planner reads of an order line.
LINE_COLUMNS = [*SKU, "doc_type", "status", "cancelled", "qty", "shipped", "allocated", "uom", "prod_order", "asg_qty", "promise_day"]

# Run-size tiers: (name, run_lbs, min weekly lbs, max weekly lbs), tried in this order;
# a weekly demand that fits no tier gets the last one.
RUN_TIERS = [
    ("creel", 16700.0, 1500.0, float("inf")),
    ("beam", 7000.0, 300.0, 1499.0),
    ("half_beam", 3500.0, 150.0, 299.0),
    ("quarter_beam", 1750.0, 0.0, 149.0),
]


# ---------------------------------------------------------------- per-SKU inputs

def product_specs(products: DataFrame, machines: DataFrame) -> DataFrame:
    """Spec row per planned SKU; roll size and face weight come via the override style when given."""
    planned = planned_skus(products).withColumn("spec_style", override_key("style", "override_style"))
    approved = (normalize_sku(products).where(F.col("spec_status") == "APPROVED")
                .groupBy(*SKU).agg(F.min_by(F.struct("roll_size", "face_wt"), F.col("item_no")).alias("a"))
                .select(F.col("style").alias("spec_style"), *[c for c in SKU if c != "style"],
                        F.lit(True).alias("has_spec"), F.col("a.roll_size").alias("spec_roll"),
                        F.col("a.face_wt").alias("spec_face")))
    mach = machines.select(F.trim("machine_id").alias("__mid"), F.col("description").alias("machine_description"))
    out = (planned.join(approved, ["spec_style", "color", "size", "back"], "left")
           .withColumn("machine_id", F.trim("machine_id"))
           .join(mach, F.col("machine_id") == F.col("__mid"), "left"))
    return out.select(
        *SKU, *GROUP, "spec_style", "style_name",
        F.when(F.col("has_spec"), F.col("spec_roll")).otherwise(F.col("roll_size")).alias("roll_size"),
        F.when(F.col("has_spec"), F.coalesce("spec_face", "face_wt")).otherwise(F.col("face_wt")).alias("face_wt"),
        "machine_id", "machine_description",
    )


def available_rolls(rolls: DataFrame, planned: DataFrame, cutoff: float = ROLL_CUTOFF_FT) -> DataFrame:
    """Live, first-quality, not-lost rolls of planned SKUs longer than the cutoff."""
    r = normalize_sku(rolls).where(
        (F.col("status") < 7) & (F.col("quality") == 1) & ~F.coalesce(F.col("lost"), F.lit(False))
        & (F.col("bal_feet") > cutoff))
    return r.join(planned.select(*SKU, *GROUP), SKU, "inner").select(
        *SKU, "roll_id", "roll_no", "bal_feet", "warehouse", *GROUP)


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Per normalized forecast SKU: the 20 weekly SY columns summed over repeated rows (nulls as 0)."""
    return normalize_sku(forecast).groupBy(*SKU).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in FC_COLS])


def forecast_by_week(forecast: DataFrame, planned: DataFrame) -> DataFrame:
    """One row per planned SKU in the forecast and plan week 1..20, in SY and LF."""
    tot = forecast_totals(forecast).join(planned.select(*SKU, *GROUP), SKU, "inner")
    long = tot.select(*SKU, *GROUP, F.inline(F.arrays_zip(
        F.sequence(F.lit(1), F.lit(HORIZON)).alias("week"), F.array(*FC_COLS).alias("forecast_sy"))))
    return long.withColumn("forecast_lf", F.col("forecast_sy") * 9 / 12)


def forecast_vector(forecast: DataFrame, planned: DataFrame) -> DataFrame:
    """Per planned SKU: ``fc_lf`` = array of 20 weekly forecast LF (week 1 first)."""
    tot = forecast_totals(forecast).join(planned.select(*SKU), SKU, "left_semi")
    return tot.select(*SKU, F.array(*[F.col(c) * 9 / 12 for c in FC_COLS]).alias("fc_lf"))


def forecast_match_audit(forecast: DataFrame, planned: DataFrame) -> DataFrame:
    return match_audit(normalize_sku(forecast), planned, SKU)


def open_sales_orders(current_lines: DataFrame) -> DataFrame:
    return normalize_sku(current_lines).where(
        (F.col("doc_type") == "SO") & (F.col("status") == "OPEN") & ~F.col("cancelled"))


def production_assignments(current_lines: DataFrame, rolls: DataFrame, planned: DataFrame) -> DataFrame:
    """Open assigned lines: assigned feet, feet reserved on rolls (summed before joining), pending."""
    lines = (open_sales_orders(current_lines).where(F.col("prod_order").isNotNull())
             .join(planned.select(*SKU), SKU, "left_semi"))
    reserved = (rolls.where(F.col("ord_num").isNotNull()).groupBy("ord_num", "ord_line")
                .agg(F.sum(F.coalesce(F.col("bal_feet"), F.lit(0.0))).alias("reserved")))
    out = lines.join(reserved, ["ord_num", "ord_line"], "left").select(
        *SKU, "ord_num", "ord_line", "prod_order",
        F.coalesce(F.col("asg_qty"), F.lit(0.0)).alias("assigned"),
        F.coalesce(F.col("reserved"), F.lit(0.0)).alias("reserved"), "promise_day")
    return out.withColumn("pending", F.greatest(F.col("assigned") - F.col("reserved"), F.lit(0.0))).select(
        *SKU, "ord_num", "ord_line", "prod_order", "assigned", "reserved", "pending", "promise_day")


def roll_reservations(rolls: DataFrame, current_lines: DataFrame, planned: DataFrame) -> DataFrame:
    """Live rolls tied to an order line of a planned SKU, with the line's promise day when the line exists."""
    r = (normalize_sku(rolls).where((F.col("status") < 7) & F.col("ord_num").isNotNull())
         .join(planned.select(*SKU), SKU, "left_semi"))
    promise = current_lines.select("ord_num", "ord_line", "promise_day")
    return r.join(promise, ["ord_num", "ord_line"], "left").select(
        *SKU, "roll_id", "roll_no", "ord_num", "ord_line",
        F.coalesce(F.col("bal_feet"), F.lit(0.0)).alias("qty"), "promise_day")


def open_feet() -> Column:
    """Linear feet still to ship of an order line joined with its SKU's ``roll_size``."""
    qty = F.col("qty") - F.coalesce(F.col("shipped"), F.lit(0.0))
    return F.when(F.trim("uom") == "RL", qty * F.coalesce(F.col("roll_size"), F.lit(0.0))).otherwise(qty)


def backorders(current_lines: DataFrame, planned: DataFrame) -> DataFrame:
    """Open, uncancelled, unallocated, unassigned lines of planned SKUs in LF (RL lines times roll size)."""
    lines = open_sales_orders(current_lines).where(
        (F.coalesce(F.col("allocated"), F.lit(0.0)) == 0) & is_blank("prod_order"))
    j = lines.join(planned.select(*SKU, "roll_size"), SKU, "inner")
    return j.where(F.col("qty") - F.coalesce(F.col("shipped"), F.lit(0.0)) > 0).select(
        *SKU, "ord_num", "ord_line", "uom", open_feet().alias("qty_lf"), "promise_day")


def outgoing_orders(assignments: DataFrame, reservations: DataFrame, backorder: DataFrame,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Pending assignments, roll reservations and backorders in one table with source tag and weeks out."""
    cols = [*SKU, "src", "ord_num", "ord_line", "ref", "qty", "promise_day"]
    a = assignments.select(*SKU, F.lit("ASSIGNED").alias("src"), "ord_num", "ord_line",
                           F.lit(None).cast("string").alias("ref"), F.col("pending").alias("qty"), "promise_day")
    r = reservations.select(*SKU, F.lit("RESERVED").alias("src"), "ord_num", "ord_line",
                            F.col("roll_no").alias("ref"), "qty", "promise_day")
    b = backorder.select(*SKU, F.lit("BACKORDER").alias("src"), "ord_num", "ord_line",
                         F.lit(None).cast("string").alias("ref"), F.col("qty_lf").alias("qty"), "promise_day")
    u = a.select(*cols).unionByName(r.select(*cols)).unionByName(b.select(*cols))
    return u.withColumn("weeks_out", weeks_out(from_day_number("promise_day"), as_of))


def open_tufting(work_orders: DataFrame) -> DataFrame:
    return work_orders.where((F.col("process") == "TUFT") & F.col("active") & (F.col("status") < "90"))


def open_production(work_orders: DataFrame, planned: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Latest incomplete tufting order per planned SKU (highest seq, then larger wo_no)."""
    c = normalize_sku(open_tufting(work_orders)).join(planned.select(*SKU), SKU, "left_semi")
    best = c.groupBy(*SKU).agg(F.max_by(
        F.struct("wo_no", "seq", "qty_ordered", "qty_done", "promise_day", "order_day"),
        F.struct("seq", "wo_no")).alias("o"))
    return best.select(
        *SKU, "o.wo_no", "o.seq",
        F.greatest(F.col("o.qty_ordered") - F.coalesce(F.col("o.qty_done"), F.lit(0.0)), F.lit(0.0)).alias("remaining"),
        F.coalesce(F.col("o.promise_day"), F.col("o.order_day")).alias("due_day"),
    ).withColumn("weeks_out", weeks_out(from_day_number("due_day"), as_of))


def tufting_orders(work_orders: DataFrame, planned: DataFrame) -> DataFrame:
    """Active tufting orders whose (style, size) matches some planned SKU; color and back ignored."""
    wo = normalize_sku(work_orders.where((F.col("process") == "TUFT") & F.col("active")))
    keys = planned.select("style", "size").distinct()
    return wo.join(keys, ["style", "size"], "left_semi").select(
        "wo_no", "style", "size", "machine_id", F.col("qty_ordered").alias("feet_ordered"),
        F.coalesce(F.col("qty_done"), F.lit(0.0)).alias("feet_produced"), "promise_day")


def time_phased_flows(production: DataFrame, outgoing: DataFrame, horizon: int = HORIZON) -> DataFrame:
    p = production.select(*SKU, F.lit("PRODUCTION").alias("flow"), F.col("weeks_out").alias("week"),
                          F.col("remaining").alias("qty"))
    o = outgoing.select(*SKU, F.lit("OUTGOING").alias("flow"), F.col("weeks_out").alias("week"), "qty")
    return (p.unionByName(o).where(F.col("week") <= horizon)
            .groupBy(*SKU, "flow", "week").agg(F.sum("qty").alias("qty")))


def inventory_position(specs: DataFrame, avail: DataFrame, backorder: DataFrame, reservations: DataFrame,
                       assignments: DataFrame, production: DataFrame, fc_vector: DataFrame,
                       horizon: int = HORIZON) -> DataFrame:
    """Per planned SKU: all inputs aggregated per SKU in one pass, then left-joined onto the spec rows.

    A join for each input would hold the sort buffers of all of them in the same task.
    """
    inputs = [
        avail.select(*SKU, F.col("bal_feet").alias("stock_lf"), F.col("bal_feet").alias("largest_roll")),
        backorder.select(*SKU, F.col("qty_lf").alias("backorder_lf"), F.col("qty_lf").alias("largest_backorder")),
        reservations.select(*SKU, F.col("qty").alias("reserved_lf")),
        assignments.select(*SKU, F.col("pending").alias("pending_lf")),
        production.select(*SKU, F.when(F.col("weeks_out") <= horizon, F.col("remaining")).alias("open_lf")),
        fc_vector.select(*SKU, (F.aggregate("fc_lf", F.lit(0.0), lambda a, x: a + x) / horizon).alias("avg_forecast_lf")),
    ]
    amounts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs)
    totals = amounts.groupBy(*SKU).agg(*[(F.max if c.startswith("largest") else F.sum)(c).alias(c) for c in amounts.columns if c not in SKU])
    j = specs.select(*SKU, *GROUP, "roll_size", "face_wt").join(totals, SKU, "left")
    zero = ["stock_lf", "largest_roll", "backorder_lf", "largest_backorder", "reserved_lf", "pending_lf",
            "open_lf", "avg_forecast_lf"]
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero})
    avail_lf = F.col("stock_lf") + F.col("open_lf") - F.col("backorder_lf") - F.col("reserved_lf") - F.col("pending_lf")
    j = j.withColumn("available_lf", avail_lf)
    j = j.withColumn("available_lbs", lf_to_lbs("available_lf", F.coalesce(F.col("face_wt"), F.lit(0.0))))
    j = j.withColumn("cover", F.when(F.col("avg_forecast_lf") == 0, F.lit(0.0))
                     .otherwise(F.col("available_lf") / F.col("avg_forecast_lf")))
    return j.select(*SKU, *GROUP, "roll_size", "face_wt", *zero[:6], "open_lf", "avg_forecast_lf",
                    "available_lf", "available_lbs", "cover")


def balance_vector(position: DataFrame, fc_vector: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per position SKU: ``balance`` = 20 closing balances, available LF minus cumulative forecast."""
    zeros = F.array_repeat(F.lit(0.0), horizon)
    j = position.join(fc_vector, SKU, "left").withColumn("fc_lf", F.coalesce(F.col("fc_lf"), zeros))
    cum = cumulative(F.col("fc_lf"))
    return j.withColumn("balance", F.transform(cum, lambda c: F.col("available_lf") - c))


def projected_inventory(balances: DataFrame) -> DataFrame:
    return balances.select(*SKU, F.posexplode("balance").alias("pos", "balance")).select(
        *SKU, (F.col("pos") + 1).alias("week"), "balance")


def weekly_lbs(position: DataFrame) -> Column:
    return lf_to_lbs(F.col("avg_forecast_lf"), F.coalesce(F.col("face_wt"), F.lit(0.0)))


def phased_stock_projection(position: DataFrame, flows: DataFrame, forecast: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Closing stock per planned SKU and week: stock plus production, minus forecast and outgoing orders, each in
    the week it falls due. A negative balance is carried on."""
    def due(flow):
        return F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("qty"))), F.lit(0.0))

    moved = flows.groupBy(*SKU, "week").agg(due("PRODUCTION").alias("production"), due("OUTGOING").alias("outgoing"))
    sold = forecast.groupBy(*SKU, "week").agg(F.sum("forecast_lf").alias("forecast"))
    weeks = position.select(*SKU, "stock_lf", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("week"))
    j = weeks.join(moved, [*SKU, "week"], "left").join(sold, [*SKU, "week"], "left").fillna(0.0, ["production", "outgoing", "forecast"])
    so_far = Window.partitionBy(*SKU).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    change = F.sum(F.col("production") - F.col("forecast") - F.col("outgoing")).over(so_far)
    return j.select(*SKU, "week", "production", "forecast", "outgoing", (F.coalesce("stock_lf", F.lit(0.0)) + change).alias("balance"))


def run_sizes(position: DataFrame, tiers=RUN_TIERS, target: float = TARGET_WEEKS) -> DataFrame:
    """Per color group: weekly lbs, run-size tier (band lookup), doubled run when short, target weeks."""
    g = position.groupBy(*GROUP).agg(F.sum("available_lbs").alias("lbs_available"),
                                     F.sum(weekly_lbs(position)).alias("weekly_lbs"))
    tier = band_lookup(F.col("weekly_lbs"), [(low, high, F.struct(F.lit(name).alias("tier"), F.lit(run).alias("run_lbs")))
                                             for name, run, low, high in tiers])
    g = g.select("*", tier.alias("t")).select("*", "t.*").drop("t")
    short = F.try_divide(F.col("run_lbs"), F.col("weekly_lbs")) < target
    g = g.withColumn("run_lbs", F.when(short, F.col("run_lbs") * 2).otherwise(F.col("run_lbs")))
    return g.select(
        *GROUP, "lbs_available", "weekly_lbs", "tier", "run_lbs",
        F.when(F.col("weekly_lbs") == 0, F.lit(float(target))).otherwise(F.col("run_lbs") / F.col("weekly_lbs")).alias("target_weeks"),
        F.when(F.col("weekly_lbs") == 0, F.lit(0.0)).otherwise(F.col("lbs_available") / F.col("weekly_lbs")).alias("group_cover"),
    )


def _rolls_to_target(avg: Column, roll: Column, balance: Column, target: float | Column) -> Column:
    """Whole rolls bringing ``balance`` up to ``target`` weeks of ``avg``; 0 for non-forecast or rollless SKUs."""
    need = F.ceil(F.round((F.lit(target) * avg - balance) / roll, 9))
    return F.when((avg > 0) & (roll > 0), F.greatest(F.lit(0), need)).otherwise(F.lit(0)).cast("bigint")


def recommend_rolls(position: DataFrame, minimum: float | Column = MINIMUM_WEEKS, target: float | Column = TARGET_WEEKS,
                    by: Sequence[str] = ()) -> DataFrame:
    """Triggered groups and whole rolls per forecast SKU up to target cover (closed form of the greedy fill).

    Rows that differ in the columns ``by`` are planned apart, here and in the steps that follow. ``minimum`` and
    ``target`` may be made of these columns.
    """
    group = [*by, *GROUP]
    is_fc = F.col("avg_forecast_lf") > 0
    trig = is_fc & ((F.col("cover") < minimum) | (
        F.least(F.coalesce(F.col("largest_backorder"), F.lit(0.0)), F.coalesce(F.col("roll_size"), F.lit(0.0)))
        > F.coalesce(F.col("largest_roll"), F.lit(0.0))))
    groups = position.groupBy(*group).agg(F.bool_or(trig).alias("trig")).where("trig")
    p = join_null_safe(position, groups, group, "left_semi")
    rolls = _rolls_to_target(F.col("avg_forecast_lf"), F.col("roll_size"), F.col("available_lf"), target)
    p = p.withColumn("rolls", rolls).withColumn("rec_lf", F.col("rolls") * F.coalesce(F.col("roll_size"), F.lit(0.0)))
    return p.select(
        *by, *SKU, *GROUP, "rolls", "rec_lf",
        lf_to_lbs("rec_lf", F.coalesce(F.col("face_wt"), F.lit(0.0))).alias("rec_lbs"),
        F.when(F.col("avg_forecast_lf") == 0, F.lit(0.0))
        .otherwise((F.col("available_lf") + F.col("rec_lf")) / F.col("avg_forecast_lf")).alias("new_cover"),
        "cover",
    )


def schedule_recommended_orders(recs: DataFrame, horizon: int = HORIZON, by: Sequence[str] = ()) -> DataFrame:
    """Tufting orders for SKUs with rolls, all in the group's earliest cover week."""
    r = recs.where(F.col("rolls") > 0).withColumn("wk", position_to_week("cover", horizon))
    weeks = r.groupBy(*by, *GROUP).agg(F.min("wk").alias("order_week"))
    return join_null_safe(r, weeks, [*by, *GROUP], "inner").select(
        *by, *SKU, *GROUP, F.lit("Tufting").alias("order_type"), "order_week", F.col("rec_lf").alias("order_lf"))


def adjusted_balances(balances: DataFrame, scheduled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Projected balances raised by each scheduled order from its week on."""
    s = scheduled.select(*by, *SKU, "order_week", "order_lf")
    j = balances.join(s, [*by, *SKU], "left")
    return j.withColumn("balance", F.transform("balance", lambda b, i: b + F.when(
        F.col("order_week").isNotNull() & (i + 1 >= F.col("order_week")), F.col("order_lf")).otherwise(F.lit(0.0))))


def _top_up_sql(added: str) -> str:
    """SQL for the feet ordered for arrival in week ``a``: whole rolls up to target cover, after ``added`` feet of earlier orders."""
    return (f"IF(avg_forecast_lf > 0 AND roll_size > 0, greatest(0, ceil(round((up_to * avg_forecast_lf - element_at(balance, a) - {added})"
            f" / roll_size, 9))) * roll_size, 0D)")


def _balance_sql(fires: str, week: int) -> str:
    """SQL for the balance of ``week`` once the orders arriving in ``fires`` (ascending weeks) up to then are in.

    An order raises all later weeks alike, so one running sum replays them.
    """
    return f"element_at(balance, {week}) + aggregate(filter({fires}, a -> a <= {week}), 0D, (added, a) -> added + {_top_up_sql('added')})"


def replenishment_plan(position: DataFrame, adjusted: DataFrame, scheduled: DataFrame,
                       minimum: float | Column = MINIMUM_WEEKS, target: float | Column = TARGET_WEEKS,
                       horizon: int = HORIZON, lead: int | None = None, block: int = 5,
                       checkpoint: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Further projected tufting orders per group across the horizon.

    Week by week, a group orders when any forecast SKU falls below ``minimum`` weeks of cover;
    the order arrives ``lead`` weeks later (once per arrival week) and tops every forecast SKU
    up to ``target`` weeks. SKUs of a group are coupled only through that one bit per week, so:

    * SKU state stays immutable (balances after the scheduled orders); a SKU's balance under
      any group history is recomputed by replaying the group's arrival weeks with array functions.
    * A round covers ``block`` weeks. For every possible decision path inside the block it
      aggregates "some SKU is below minimum" with ``bool_or`` per group -- a partially
      aggregated shuffle, so a huge group is never collected on one task -- and then resolves
      the path on the one-row-per-group state. ``ceil(horizon / block)`` rounds in total.
    """
    group = [*by, *GROUP]
    delay = F.greatest(F.floor(F.lit(minimum) - 1), F.lit(0)).cast("int") if lead is None else F.lit(lead)
    sku = adjusted.where(F.col("avg_forecast_lf") > 0).select(*by, *SKU, *GROUP, "avg_forecast_lf", "roll_size", "balance")
    if checkpoint:
        from millworks.session import cut_lineage
        sku = cut_lineage(sku)
    sku = sku.withColumns({"below": F.lit(minimum), "up_to": F.lit(target), "delay": delay})
    weeks = scheduled.groupBy(*group).agg(F.min("order_week").alias("order_week"))
    state = join_null_safe(sku.select(*group).distinct(), weeks, group, "left").select(
        *group,
        F.expr("IF(order_week IS NULL, CAST(array() AS ARRAY<INT>), array(order_week))").alias("taken"),
        F.expr("CAST(array() AS ARRAY<INT>)").alias("fires"))
    for w0 in range(1, horizon + 1, block):
        k = min(block, horizon - w0 + 1)
        flags = []
        for i in range(k):
            w = w0 + i
            for path in range(2 ** i):
                extra = [f"least({w0 + j} + delay, {horizon})" for j in range(i) if path >> j & 1]
                fires = f"concat(fires, array({', '.join(extra)}))" if extra else "fires"
                flags.append(F.expr(f"coalesce(bool_or(({_balance_sql(fires, w)}) / avg_forecast_lf < below), false)"))
        j = join_null_safe(sku, state, group, "inner")
        g = j.groupBy(*group).agg(F.array(*flags).alias("flags"), F.any_value("taken").alias("taken"),
                                  F.any_value("fires").alias("fires")).withColumn("delay", delay)
        resolve = (
            f"aggregate(sequence(0, {k - 1}), named_struct('taken', taken, 'fires', fires, 'path', 0),"
            f" (acc, i) -> named_struct("
            f"'taken', IF(element_at(flags, CAST(pow(2, i) AS INT) + acc.path) AND NOT array_contains(acc.taken, least({w0} + i + delay, {horizon})),"
            f" array_append(acc.taken, least({w0} + i + delay, {horizon})), acc.taken),"
            f"'fires', IF(element_at(flags, CAST(pow(2, i) AS INT) + acc.path) AND NOT array_contains(acc.taken, least({w0} + i + delay, {horizon})),"
            f" array_append(acc.fires, least({w0} + i + delay, {horizon})), acc.fires),"
            f"'path', acc.path + IF(element_at(flags, CAST(pow(2, i) AS INT) + acc.path) AND NOT array_contains(acc.taken, least({w0} + i + delay, {horizon})),"
            f" CAST(pow(2, i) AS INT), 0)))"
        )
        state = g.select(*group, F.expr(resolve).alias("s")).select(*group, "s.taken", "s.fires")
    final = join_null_safe(sku, state.where(F.size("fires") > 0), group, "inner")
    placed = ("aggregate(fires, named_struct('added', 0D, 'orders', CAST(array() AS ARRAY<STRUCT<week: INT, lf: DOUBLE>>)), (acc, a) -> named_struct("
              f"'added', acc.added + {_top_up_sql('acc.added')}, 'orders', array_append(acc.orders, named_struct('week', a, 'lf', {_top_up_sql('acc.added')})))).orders")
    orders = final.select(*by, *SKU, *GROUP, F.explode(F.expr(placed)).alias("o")).where("o.lf > 0")
    return orders.select(*by, *SKU, *GROUP, F.lit("Projection").alias("order_type"),
                         F.col("o.week").alias("week"), F.col("o.lf").alias("order_lf"))


def planner_report(position: DataFrame, recs: DataFrame, runs: DataFrame) -> DataFrame:
    """SKU rows, color-group subtotals and a grand total in one grouping-sets aggregation."""
    base = position.join(recs.select(*SKU, "rec_lbs"), SKU, "left").select(
        *GROUP, *SKU, "available_lbs", weekly_lbs(position).alias("weekly_lbs"),
        F.coalesce(F.col("rec_lbs"), F.lit(0.0)).alias("rec_lbs"))
    keys = [*GROUP, *SKU]
    agg = base.groupingSets([keys, GROUP, []], *keys).agg(
        F.sum("available_lbs").alias("available_lbs"), F.sum("weekly_lbs").alias("weekly_lbs"),
        F.sum("rec_lbs").alias("rec_lbs"), F.grouping_id().alias("gid"))
    n = len(keys)
    kind = (F.when(F.col("gid") == 0, "SKU").when(F.col("gid") == (1 << len(SKU)) - 1, "GROUP")
            .when(F.col("gid") == (1 << n) - 1, "TOTAL"))
    agg = agg.withColumn("row_type", kind).withColumn(
        "cover", F.when(F.col("weekly_lbs") != 0, F.col("available_lbs") / F.col("weekly_lbs")))
    rs = runs.select(*[F.col(k).alias(f"__{k}") for k in GROUP], F.col("tier").alias("__tier"),
                     F.col("run_lbs").alias("__run"), F.lit("GROUP").alias("__rt"))
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in GROUP] + [F.col("row_type") == F.col("__rt")]
    agg = agg.join(rs, cond, "left")
    return agg.select(*SKU, "row_type", *GROUP, "available_lbs", "weekly_lbs",
                      "rec_lbs", "cover", F.col("__tier").alias("tier"), F.col("__run").alias("run_lbs"))


# ---------------------------------------------------------------- history and alias reports

def weekly_yards(current_lines: DataFrame, products: DataFrame, as_of: dt.date = AS_OF, weeks: int = 26) -> DataFrame:
    """Per SKU the array ``y`` of net invoiced yards in each of the last ``weeks`` weeks (current week last), floored at 0."""
    live = normalize_sku(products).where(F.col("status") != "OBSOLETE").select(*SKU)
    lines = (normalize_sku(current_lines)
             .where(F.col("doc_type").isin("SI", "CR") & (F.trim("customer") != HOUSE_ACCOUNT))
             .join(live, SKU, "left_semi"))
    hw = weeks - (F.datediff(week_start(as_of), week_start(from_day_number("invoice_day"))) / 7).cast("int")
    lines = lines.withColumn("hw", hw).where((F.col("hw") >= 1) & (F.col("hw") <= weeks))
    per = lines.groupBy(*SKU).agg(*[F.sum(F.when(F.col("hw") == k, F.col("qty"))).alias(f"w{k}") for k in range(1, weeks + 1)])
    arr = F.array(*[F.greatest(F.coalesce(F.col(f"w{k}"), F.lit(0.0)), F.lit(0.0)) for k in range(1, weeks + 1)])
    return per.select(*SKU, arr.alias("y"))


def order_history_26_weeks(current_lines: DataFrame, products: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The weekly yards as rows, each with its SKU's total."""
    per = weekly_yards(current_lines, products, as_of).withColumn("total", F.aggregate("y", F.lit(0.0), lambda a, x: a + x))
    return per.select(*SKU, F.posexplode("y").alias("p", "yards"), "total").select(
        *SKU, (F.col("p") + 1).alias("history_week"), "yards", "total")


def production_orders_at_max_seq(work_orders: DataFrame) -> DataFrame:
    """Tufting orders at their SKU's highest sequence (over all orders), kept when still open; ties kept."""
    wo = work_orders.where(F.col("process") == "TUFT").withColumns({c: F.trim(c) for c in SKU})
    top = rows_at_max(wo, SKU, "seq")
    return top.where((F.col("status") < "90") & F.col("active")).select(
        "wo_no", *SKU, "seq", "qty_ordered", "status")


def style_alias_expansion(products: DataFrame) -> DataFrame:
    return expand_aliases(products, "style", ["override_style", "greige_style"])


# ---------------------------------------------------------------- the whole chain

class FinishedGoodsPlan:
    """The finished-goods planner over raw extracts, as lazily built DataFrames."""

    def __init__(self, tables, as_of: dt.date = AS_OF, horizon: int = HORIZON,
                 minimum: float = MINIMUM_WEEKS, target: float = TARGET_WEEKS, tiers=RUN_TIERS,
                 materialize: bool = True):
        self.t = tables
        self.materialize = materialize
        self.as_of, self.horizon, self.minimum, self.target, self.tiers = as_of, horizon, minimum, target, tiers

    @cached_property
    def planned(self):
        return planned_skus(self.t.products)

    @cached_property
    def current_lines(self):
        return current_order_lines(self.t.order_lines, *LINE_COLUMNS)

    @cached_property
    def specs(self):
        return product_specs(self.t.products, self.t.machines)

    @cached_property
    def available_rolls(self):
        return available_rolls(self.t.rolls, self.planned)

    @cached_property
    def forecast_by_week(self):
        return forecast_by_week(self.t.forecast, self.planned)

    @cached_property
    def forecast_vector(self):
        return forecast_vector(self.t.forecast, self.planned)

    @cached_property
    def assignments(self):
        return production_assignments(self.current_lines, self.t.rolls, self.planned)

    @cached_property
    def reservations(self):
        return roll_reservations(self.t.rolls, self.current_lines, self.planned)

    @cached_property
    def backorders(self):
        return backorders(self.current_lines, self.planned)

    @cached_property
    def outgoing(self):
        return outgoing_orders(self.assignments, self.reservations, self.backorders, self.as_of)

    @cached_property
    def open_production(self):
        return open_production(self.t.work_orders, self.planned, self.as_of)

    @cached_property
    def position(self):
        """Checkpointed: nearly every downstream report reads it."""
        return self._materialize(inventory_position(
            self.specs, self.available_rolls, self.backorders, self.reservations,
            self.assignments, self.open_production, self.forecast_vector, self.horizon))

    def _materialize(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        from millworks.session import cut_lineage
        return cut_lineage(df)

    @cached_property
    def balances(self):
        return balance_vector(self.position, self.forecast_vector, self.horizon)

    @cached_property
    def run_sizes(self):
        return run_sizes(self.position, self.tiers, self.target)

    @cached_property
    def recommendations(self):
        return recommend_rolls(self.position, self.minimum, self.target)

    @cached_property
    def scheduled(self):
        return schedule_recommended_orders(self.recommendations, self.horizon)

    @cached_property
    def adjusted(self):
        return adjusted_balances(self.balances, self.scheduled)

    @cached_property
    def projected(self):
        """Checkpointed: the yarn plan and several reports read the projected orders."""
        return self._materialize(replenishment_plan(
            self.position, self.adjusted, self.scheduled, self.minimum, self.target, self.horizon,
            checkpoint=self.materialize))

    @cached_property
    def orders(self):
        """Planner orders: scheduled ('Tufting') and projected ('Projection') rows."""
        cols = [*SKU, *GROUP, "order_type", "week", "order_lf"]
        s = self.scheduled.withColumnRenamed("order_week", "week").select(*cols)
        return s.unionByName(self.projected.select(*cols))
