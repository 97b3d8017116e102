"""Yarn requirements and purchasing.

Carpet orders are exploded through the primary yarn bill of materials into pounds per yarn and
plan week, passed one level down to blend components, and balanced weekly against lot stock,
open purchases and in-process yarn. Weekly order recommendations per yarn planning group come
from a bounded fold over each group's 20-week balance array.
"""
from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millworks.functions.dates import from_day_number, plan_week, week_start
from millworks.functions.keys import SKU, YARN, is_blank
from millworks.functions.units import lf_to_lbs
from millworks.operators.joins import attach_scalar, join_null_safe
from millworks.operators.windows import cumulative, suffix_max

AS_OF = dt.date(2026, 1, 23)
HORIZON = 20
YARN_WASTE_PCT = 3.0
MIN_LOT_LBS = 500.0
TRIGGER_WEEK = 5
DEMAND_WEEKS = 4
ISSUE_WEEKS = 80  # weeks of issue history the stand-in demand rate is spread over
PRODUCTION_PLANT = "P40"


def _trim_yarn(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.trim(c) for c in YARN})


def yarn_bom_primary(yarn_bom: DataFrame, planned: DataFrame) -> DataFrame:
    """Primary (alt 0) BOM lines of planned SKUs; a blank BOM color applies to every color of the style.

    Two equi-joins (exact color, and style+size for blank colors) unioned, instead of an OR join.
    """
    bom = (yarn_bom.where(F.col("alt") == 0)
           .select(F.trim("style").alias("style"), F.trim("color").alias("bom_color"), F.trim("size").alias("size"),
                   "beam", "seq", F.trim("yarn_type").alias("yarn_type"), F.trim("yarn_color").alias("yarn_color"),
                   "oz_sy", "pct"))
    skus = planned.select(*SKU)
    exact = skus.join(bom.where(F.col("bom_color") != "").withColumnRenamed("bom_color", "color")
                      .withColumn("bom_color", F.col("color")), ["style", "color", "size"], "inner")
    blank = skus.join(bom.where(F.col("bom_color") == ""), ["style", "size"], "inner")
    cols = [*SKU, "beam", "seq", *YARN, "oz_sy", "pct", "bom_color"]
    return exact.select(*cols).unionByName(blank.select(*cols))


def bom_per_yarn(bom: DataFrame) -> DataFrame:
    """One BOM row per (SKU, yarn): the smallest seq, then a line of the SKU's own color before one for all colors."""
    return bom.groupBy(*SKU, *YARN).agg(F.min_by("oz_sy", F.struct("seq", F.col("bom_color") == "", "oz_sy")).alias("oz_sy"))


def tufting_yarn_demand(production: DataFrame, projected: DataFrame, bom: DataFrame,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Order-level yarn pounds (no waste) for open and projected tufting orders, dated."""
    real = production.where(F.col("remaining") > 0).select(
        F.col("wo_no").alias("order_ref"), *SKU, from_day_number("due_day").alias("order_date"),
        F.col("remaining").alias("feet"))
    proj = projected.select(F.lit("PROJ").alias("order_ref"), *SKU,
                            F.date_add(week_start(as_of), (F.col("week") - 1) * 7).alias("order_date"),
                            F.col("order_lf").alias("feet"))
    orders = real.unionByName(proj).where(F.col("feet") > 0)
    j = orders.join(bom_per_yarn(bom), SKU, "inner")
    return j.select("order_ref", *SKU, *YARN, "order_date", "feet",
                    F.round(lf_to_lbs("feet", F.coalesce(F.col("oz_sy"), F.lit(0.0))), 4).alias("lbs"))


def yarn_demand(orders: DataFrame, position: DataFrame, bom: DataFrame,
                waste_pct: float = YARN_WASTE_PCT) -> DataFrame:
    """Pounds per yarn and plan week for planner orders (with waste), plus average weekly pounds from forecast."""
    oz = F.coalesce(F.col("oz_sy"), F.lit(0.0))
    lines = bom.select(*SKU, *YARN, "oz_sy")
    d = (orders.select(*SKU, "week", "order_lf").join(lines, SKU, "inner")
         .groupBy(*YARN, "week").agg(F.sum(lf_to_lbs("order_lf", oz, waste_pct)).alias("lbs")))
    avg = (position.select(*SKU, "avg_forecast_lf").join(lines, SKU, "inner")
           .groupBy(*YARN).agg(F.sum(lf_to_lbs("avg_forecast_lf", oz)).alias("avg_weekly_lbs")))
    return d.join(avg, YARN, "left").select(*YARN, "week", "lbs", "avg_weekly_lbs")


def yarn_stock_by_lot(ledger: DataFrame) -> DataFrame:
    """Cones and pounds per kind (FIN, WIP), yarn, lot and warehouse."""
    led = _trim_yarn(ledger)
    kind = (F.when((F.col("source") == "FIN") & (F.col("status") == 1) & (F.col("quality") == 1), F.lit("FIN"))
            .when((F.col("source") == "WIP") & (F.col("status") == 1)
                  & F.coalesce(F.trim("location") != "WASTE", F.lit(True)), F.lit("WIP")))
    return (led.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy("kind", *YARN, "lot", "warehouse")
            .agg(F.sum("cones").alias("cones"), F.sum("lbs").alias("lbs")))


def pending_yarn_purchases(ledger: DataFrame) -> DataFrame:
    """Open purchase balances (ordered minus received, never negative) per purchase line."""
    po = _trim_yarn(ledger).where((F.col("source") == "PO") & (F.col("status") == 1))
    return po.select("entry_id", "order_no", *YARN, "lot", "warehouse",
                     F.greatest(F.col("lbs") - F.coalesce(F.col("lbs_done"), F.lit(0.0)), F.lit(0.0)).alias("pending"),
                     F.col("day_number").alias("due_day"))


def yarn_issue_adjustments(ledger: DataFrame) -> DataFrame:
    """Adjustment pounds per issued lot: shortfall if negative, else unreturned excess."""
    iss = _trim_yarn(ledger).where(F.col("source") == "ISSUE")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    base = z("lbs") - F.greatest(z("lbs_scheduled"), z("lbs_done"))
    adj = F.when(base < 0, base).otherwise(F.greatest(base - z("lbs_returned"), F.lit(0.0)))
    return iss.select("entry_id", "lot", *YARN, "order_no", adj.alias("adjustment"))


def yarn_lot_ledger(ledger: DataFrame, bom: DataFrame) -> DataFrame:
    """Finished, in-process, pending and adjustment pounds per lot in one pass over the ledger.

    Yarn identity per lot prefers finished rows, then issues, purchases, in-process rows.
    """
    stock = yarn_stock_by_lot(ledger).select(F.trim("lot").alias("lot"), *YARN, "kind", "lbs",
                                             F.lit(None).cast("double").alias("pend"), F.lit(None).cast("double").alias("adj"))
    pend = pending_yarn_purchases(ledger).select(F.trim("lot").alias("lot"), *YARN, F.lit("PO").alias("kind"),
                                                 F.lit(None).cast("double").alias("lbs"), F.col("pending").alias("pend"),
                                                 F.lit(None).cast("double").alias("adj"))
    adj = yarn_issue_adjustments(ledger).select(F.trim("lot").alias("lot"), *YARN, F.lit("ISSUE").alias("kind"),
                                                F.lit(None).cast("double").alias("lbs"), F.lit(None).cast("double").alias("pend"),
                                                F.col("adjustment").alias("adj"))
    u = stock.unionByName(pend).unionByName(adj).where(F.col("lot").isNotNull())
    prio = F.when(F.col("kind") == "FIN", 0).when(F.col("kind") == "ISSUE", 1).when(F.col("kind") == "PO", 2).otherwise(3)
    lots = u.groupBy("lot").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "FIN", F.col("lbs"))), F.lit(0.0)).alias("finished"),
        F.coalesce(F.sum(F.when(F.col("kind") == "WIP", F.col("lbs"))), F.lit(0.0)).alias("wip"),
        F.coalesce(F.sum("pend"), F.lit(0.0)).alias("pending"),
        F.coalesce(F.sum("adj"), F.lit(0.0)).alias("adjustment"),
        F.min_by(F.struct(*YARN), F.struct(prio.alias("p"), *YARN)).alias("y"))
    skus = bom.groupBy(*YARN).agg(F.count_distinct(F.struct(*SKU)).alias("sku_count"))
    lots = lots.select("lot", "y.yarn_type", "y.yarn_color", "finished", "wip", "pending", "adjustment",
                       (F.col("finished") + F.col("pending") + F.col("adjustment")).alias("total"))
    return lots.join(skus, YARN, "left").select(
        "lot", *YARN, "finished", "wip", "pending", "adjustment", "total",
        F.coalesce(F.col("sku_count"), F.lit(0)).cast("bigint").alias("sku_count"))


def planned_yarns(specs: DataFrame) -> DataFrame:
    return _trim_yarn(specs).where(F.col("planning_group").isNotNull()).select(*YARN, "planning_group")


def blend_edges(specs: DataFrame) -> DataFrame:
    """Blend edges (yarn -> component, pct) of active specs whose yarn and component are both planned."""
    planned = planned_yarns(specs)
    e = (_trim_yarn(specs).where((F.col("status") == "ACTIVE") & F.col("planning_group").isNotNull())
         .select(*YARN, F.explode("components").alias("c"))
         .select(*YARN, F.trim("c.comp_type").alias("comp_type"), F.trim("c.comp_color").alias("comp_color"),
                 F.col("c.pct").alias("pct")))
    comp = planned.select(F.col("yarn_type").alias("comp_type"), F.col("yarn_color").alias("comp_color"))
    return e.join(comp, ["comp_type", "comp_color"], "left_semi")


def blend_component_demand(demand: DataFrame, edges: DataFrame) -> DataFrame:
    """Blend demand passed one level down by percentage, summed per component and week."""
    j = demand.select(*YARN, "week", "lbs").join(edges, YARN, "inner")
    return (j.groupBy(F.col("comp_type").alias("yarn_type"), F.col("comp_color").alias("yarn_color"), "week")
            .agg(F.sum(F.round(F.col("lbs") * F.col("pct") / 100, 4)).alias("blend_lbs")))


def top_blend_demands(blend: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` components with the largest blend demand over the horizon (a top-k report)."""
    tot = blend.groupBy(*YARN).agg(F.sum("blend_lbs").alias("blend_lbs"))
    top = tot.orderBy(F.desc("blend_lbs"), "yarn_type", "yarn_color").limit(k)
    w = Window.orderBy(F.desc("blend_lbs"), "yarn_type", "yarn_color")
    return top.select(F.row_number().over(w).alias("rank"), *YARN, "blend_lbs")


def yarn_weekly_balance(specs: DataFrame, ledger: DataFrame, demand: DataFrame, blend: DataFrame,
                        as_of: dt.date = AS_OF, horizon: int = HORIZON, min_lot: float = MIN_LOT_LBS) -> DataFrame:
    """Per yarn and week: opening stock plus eligible receipts minus direct and blend demand, running.

    Opening = finished lots holding at least ``min_lot`` pounds plus all in-process stock.
    Receipts (open purchases, dated by their due week) count for lots that reach the minimum or
    have a pending balance. Yarns with demand that are not planned appear as ``Unlisted``.
    """
    stock = yarn_stock_by_lot(ledger)
    fin_lot = stock.where(F.col("kind") == "FIN").groupBy(*YARN, "lot").agg(F.sum("lbs").alias("lbs"))
    wip = stock.where(F.col("kind") == "WIP").groupBy(*YARN).agg(F.sum("lbs").alias("wip"))
    pend = pending_yarn_purchases(ledger)
    pend_lots = pend.where(F.col("pending") > 0).select(*YARN, "lot").distinct()
    good_lots = fin_lot.where(F.col("lbs") >= min_lot).select(*YARN, "lot").unionByName(pend_lots).distinct()
    opening = fin_lot.where(F.col("lbs") >= min_lot).groupBy(*YARN).agg(F.sum("lbs").alias("fin"))
    receipts = (join_null_safe(pend, good_lots, [*YARN, "lot"], "left_semi")
                .withColumn("week", plan_week(from_day_number("due_day"), as_of, horizon))
                .groupBy(*YARN).agg(*[F.sum(F.when(F.col("week") == w, F.col("pending"))).alias(f"r{w}")
                                      for w in range(1, horizon + 1)]))
    dem = demand.groupBy(*YARN).agg(*[F.sum(F.when(F.col("week") == w, F.col("lbs"))).alias(f"d{w}")
                                      for w in range(1, horizon + 1)])
    bl = blend.groupBy(*YARN).agg(*[F.sum(F.when(F.col("week") == w, F.col("blend_lbs"))).alias(f"b{w}")
                                    for w in range(1, horizon + 1)])
    yarns = planned_yarns(specs)
    keys = yarns.select(*YARN).unionByName(dem.select(*YARN)).unionByName(bl.select(*YARN)).distinct()
    j = keys.join(yarns, YARN, "left")
    for t in (opening, wip, receipts, dem, bl):
        j = j.join(t, YARN, "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    net = F.array(*[z(f"r{w}") - z(f"d{w}") - z(f"b{w}") for w in range(1, horizon + 1)])
    j = j.select(F.coalesce("planning_group", F.lit("Unlisted")).alias("planning_group"), *YARN,
                 (z("fin") + z("wip")).alias("opening"),
                 F.array(*[z(f"r{w}") for w in range(1, horizon + 1)]).alias("receipts"),
                 F.array(*[z(f"d{w}") for w in range(1, horizon + 1)]).alias("direct"),
                 F.array(*[z(f"b{w}") for w in range(1, horizon + 1)]).alias("blend"),
                 net.alias("net"))
    j = j.withColumn("bal", F.transform(cumulative(F.col("net")), lambda c: F.round(F.col("opening") + c, 4)))
    z5 = F.arrays_zip(F.col("receipts").alias("receipts"), F.col("direct").alias("direct_lbs"),
                      F.col("blend").alias("blend_lbs"), F.col("bal").alias("balance"))
    out = j.select("planning_group", *YARN, "opening", F.posexplode(z5).alias("p", "v"))
    return out.select("planning_group", *YARN, (F.col("p") + 1).alias("week"), "opening",
                      "v.receipts", "v.direct_lbs", "v.blend_lbs", "v.balance")


def order_fold(balance, trigger: int = TRIGGER_WEEK, demand_weeks: int = DEMAND_WEEKS, horizon: int = HORIZON):
    """Orders for weeks ``trigger``..``horizon - demand_weeks + 1`` from a 20-week balance array column.

    With c = 0: if max(balance[w..H]) + c >= 0 the order is 0, else the order is
    r = balance[w + demand_weeks - 1] + c and c -= r. Returns array<struct<week, order_lbs>>.
    """
    sm = suffix_max(balance)
    last = horizon - demand_weeks + 1
    init = F.struct(F.lit(0.0).alias("c"),
                    F.array().cast("array<struct<week:int,order_lbs:double>>").alias("orders"))

    def step(acc, w):
        short = F.element_at(sm, w) + acc["c"] < 0
        r = F.when(short, F.element_at(balance, w + demand_weeks - 1) + acc["c"]).otherwise(F.lit(0.0))
        return F.struct((acc["c"] - r).alias("c"),
                        F.array_append(acc["orders"], F.struct(w.alias("week"), r.alias("order_lbs"))).alias("orders"))

    return F.aggregate(F.sequence(F.lit(trigger), F.lit(last)), init, step)["orders"]


def yarn_order_recommendations(group_balance: DataFrame, trigger: int = TRIGGER_WEEK,
                               demand_weeks: int = DEMAND_WEEKS, horizon: int = HORIZON) -> DataFrame:
    """Weekly order pounds per yarn planning group from its 20-week ``balance`` array (negative = order)."""
    return group_balance.select("planning_group", F.explode(order_fold(F.col("balance"), trigger, demand_weeks, horizon)).alias("o")
                                ).select("planning_group", F.col("o.week").alias("week"), F.col("o.order_lbs").alias("order_lbs"))


def standin_group_balance(ledger: DataFrame, specs: DataFrame, horizon: int = HORIZON,
                          issue_weeks: int = ISSUE_WEEKS) -> DataFrame:
    """Per yarn planning group: opening + open purchases - week * (issued pounds / ``issue_weeks``)."""
    led = planned_yarns(specs).join(_trim_yarn(ledger), YARN, "left")  # groups without entries stay
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    g = led.groupBy("planning_group").agg(
        F.coalesce(F.sum(F.when(F.col("source") == "FIN", z("lbs"))), F.lit(0.0)).alias("opening"),
        F.coalesce(F.sum(F.when(F.col("source") == "PO", F.greatest(z("lbs") - z("lbs_done"), F.lit(0.0)))), F.lit(0.0)).alias("pending"),
        F.coalesce(F.sum(F.when(F.col("source") == "ISSUE", z("lbs"))), F.lit(0.0)).alias("issued"))
    weekly = F.col("issued") / issue_weeks
    return g.select("planning_group", F.transform(F.sequence(F.lit(1), F.lit(horizon)),
                                                  lambda w: F.col("opening") + F.col("pending") - w * weekly).alias("balance"))


def group_balance(balance: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Yarn weekly balances summed per planning group into one 20-week array per group."""
    g = balance.groupBy("planning_group").agg(*[F.sum(F.when(F.col("week") == w, F.col("balance"))).alias(f"w{w}")
                                               for w in range(1, horizon + 1)])
    return g.select("planning_group", F.array(*[F.coalesce(F.col(f"w{w}"), F.lit(0.0)) for w in range(1, horizon + 1)]).alias("balance"))


def yarn_planner_report(specs: DataFrame, bom: DataFrame, stock: DataFrame, purchases: DataFrame, demand: DataFrame, balance: DataFrame,
                        recommendations: DataFrame, horizon: int = HORIZON, order_week: int = TRIGGER_WEEK) -> DataFrame:
    """The yarn planner's sheet: a YARN row per planned yarn, a GROUP row per planning group and one TOTAL row.

    Pounds and weekly balances of GROUP and TOTAL rows are the sums of their yarns. What to order in ``order_week``
    is decided per group, so YARN rows have none. A yarn with several specs belongs to the group of its oldest.
    """
    listed = _trim_yarn(specs).where(F.col("planning_group").isNotNull()).groupBy(*YARN).agg(F.min_by("planning_group", "spec_id").alias("planning_group"))
    weeks = [f"w{w}" for w in range(1, horizon + 1)]
    inputs = [
        bom.groupBy(*YARN).agg(F.count_distinct(*SKU).alias("sku_count")),
        _trim_yarn(stock).groupBy(*YARN).agg(*[F.sum(F.when(F.col("kind") == kind, F.col("lbs"))).alias(name) for kind, name in (("FIN", "finished"), ("WIP", "wip"))]),
        purchases.groupBy(*YARN).agg(F.sum("pending").alias("pending")),
        demand.groupBy(*YARN).agg(F.sum("lbs").alias("demand")),
        # a yarn with several specs has the same balance in each
        balance.groupBy(*YARN).agg(*[F.max(F.when(F.col("week") == w, F.col("balance"))).alias(f"w{w}") for w in range(1, horizon + 1)]),
    ]
    sums = ["sku_count", "finished", "wip", "pending", "demand", *weeks]
    for table in inputs:
        listed = listed.join(table, YARN, "left")
    order = recommendations.where(F.col("week") == order_week).select("planning_group", F.col("order_lbs").alias("order"))
    groups = listed.fillna(0, sums).groupingSets([["planning_group", *YARN], ["planning_group"], []], "planning_group", *YARN).agg(
        *[F.sum(c).alias(c) for c in sums], F.grouping_id().alias("level"))
    kinds = F.when(F.col("level") == 0, "YARN").when(F.col("level") == 3, "GROUP").otherwise("TOTAL")
    report = groups.select(kinds.alias("row_type"), "planning_group", *YARN, *sums[:5], F.array(*weeks).alias("balances")).join(order, "planning_group", "left")
    all_orders = order.join(listed.select("planning_group"), "planning_group", "left_semi")
    report = attach_scalar(report, all_orders, F.sum("order").alias("all_orders"))
    recommended = F.when(F.col("row_type") == "GROUP", F.col("order")).when(F.col("row_type") == "TOTAL", F.col("all_orders"))
    return report.select("row_type", "planning_group", *YARN, *sums[:5], recommended.alias("recommended"), "balances")


def yarn_production_by_sku(work_orders: DataFrame, specs: DataFrame, plant: str = PRODUCTION_PLANT) -> DataFrame:
    """Open yarn work orders of a plant per planned yarn: scheduled, produced, remaining pounds and lines."""
    wo = _trim_yarn(work_orders).where(F.col("yarn_type").isNotNull() & F.col("active") & (F.col("status") < "90")
                                       & (F.trim("plant") == plant))
    done = F.coalesce(F.col("qty_done"), F.lit(0.0))
    agg = wo.groupBy(*YARN).agg(F.sum("qty_ordered").alias("scheduled"), F.sum(done).alias("produced"),
                                F.sum(F.greatest(F.col("qty_ordered") - done, F.lit(0.0))).alias("remaining"),
                                F.count(F.lit(1)).alias("lines"))
    out = planned_yarns(specs).join(agg, YARN, "left")
    return out.select(*YARN, "planning_group", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("scheduled", "produced", "remaining")],
                      F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def yarn_spec_matrix(specs: DataFrame) -> DataFrame:
    """Per blend spec and beam: component ids and percentages in spec order. No shuffle: array functions per row."""
    s = specs.where(F.size("components") > 0)
    beams = F.array_distinct(F.transform("components", lambda c: c["beam"]))
    e = s.select("spec_id", F.trim("yarn_type").alias("yarn_type"), F.trim("yarn_color").alias("yarn_color"),
                 "components", F.explode(beams).alias("beam"))
    comps = F.filter("components", lambda c: c["beam"].eqNullSafe(F.col("beam")))
    return e.select("spec_id", *YARN, "beam",
                    F.transform(comps, lambda c: F.concat(F.trim(c["comp_type"]), F.lit("-"), F.trim(c["comp_color"]))).alias("component_ids"),
                    F.transform(comps, lambda c: c["pct"]).alias("pcts"),
                    F.size(comps).alias("n_components"))


def yarn_spec_sheet(specs: DataFrame) -> DataFrame:
    """One row per yarn spec with a pair of columns, ``id_n`` and ``pct_n``, for each component slot.

    There are as many pairs as the longest spec has components; shorter specs leave the rest null.
    """
    slots = specs.agg(F.max(F.size("components"))).first()[0] or 0
    def component(n: int):
        return F.get("components", F.lit(n))

    pairs = [c for n in range(slots) for c in (
        F.concat(F.trim(component(n)["comp_type"]), F.lit("-"), F.trim(component(n)["comp_color"])).alias(f"id_{n + 1}"), component(n)["pct"].alias(f"pct_{n + 1}"))]
    return _trim_yarn(specs).select("spec_id", *YARN, "process", "status", "planning_group", *pairs)


class YarnPlan:
    """The yarn planner downstream of a finished-goods plan."""

    def __init__(self, fg_plan, as_of: dt.date = AS_OF, horizon: int = HORIZON):
        self.fg = fg_plan
        self.t = fg_plan.t
        self.as_of, self.horizon = as_of, horizon

    @cached_property
    def bom(self):
        return yarn_bom_primary(self.t.yarn_bom, self.fg.planned)

    @cached_property
    def demand(self):
        return yarn_demand(self.fg.orders, self.fg.position, self.bom)

    @cached_property
    def edges(self):
        return blend_edges(self.t.yarn_specs)

    @cached_property
    def blend(self):
        return blend_component_demand(self.demand, self.edges)

    @cached_property
    def balance(self):
        return yarn_weekly_balance(self.t.yarn_specs, self.t.yarn_ledger, self.demand, self.blend, self.as_of, self.horizon)

    @cached_property
    def recommendations(self):
        return yarn_order_recommendations(group_balance(self.balance, self.horizon))

    @cached_property
    def production(self):
        return yarn_production_by_sku(self.t.work_orders, self.t.yarn_specs)

    @cached_property
    def production_report(self):
        """Open yarn production per group beside its weekly recommendations, with subtotals and a total."""
        prod = self.production.groupBy("planning_group").agg(
            *[F.sum(c).alias(c) for c in ("scheduled", "produced", "remaining")], F.sum("lines").alias("lines"))
        rec = self.recommendations.groupBy("planning_group").agg(
            F.sort_array(F.collect_list(F.struct("week", "order_lbs"))).alias("recs"))
        j = prod.join(rec, "planning_group", "full")
        j = j.select("planning_group", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("scheduled", "produced", "remaining")],
                     F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
                     *[F.coalesce(F.try_element_at(F.filter("recs", lambda r, w=w: r["week"] == w), F.lit(1))["order_lbs"], F.lit(0.0)).alias(f"rec_w{w:02d}")
                       for w in range(1, self.horizon + 1)])
        measures = [c for c in j.columns if c != "planning_group"]
        agg = j.rollup("planning_group").agg(*[F.sum(c).alias(c) for c in measures], F.grouping_id().alias("gid"))
        return agg.select(F.when(F.col("gid") == 0, "GROUP").otherwise("TOTAL").alias("row_type"), "planning_group", *measures)


def alike_yarns(specs: DataFrame) -> DataFrame:
    """Pairs of yarn specs that share components, with the share of their make-up in common."""
    c = specs.select("spec_id", F.explode("components").alias("c")).select(
        "spec_id", F.struct("c.beam", F.trim("c.comp_type").alias("type"), F.trim("c.comp_color").alias("color")).alias("part"), "c.pct")
    c = c.where("part.type is not null and part.color is not null").groupBy("spec_id", "part").agg(F.sum(F.coalesce("pct", F.lit(0.0))).alias("pct"))
    size = c.groupBy("spec_id").agg(F.count("*").alias("parts"))
    c = c.join(size, "spec_id")
    other = c.select(F.col("spec_id").alias("other_spec_id"), "part", F.col("pct").alias("other_pct"), F.col("parts").alias("other_parts"))
    pairs = c.join(other, "part").where("spec_id < other_spec_id").groupBy("spec_id", "other_spec_id").agg(
        F.count("*").alias("shared"), F.sum(F.least("pct", "other_pct")).alias("overlap_pct"),
        F.bool_and(F.abs(F.col("pct") - F.col("other_pct")) <= 0.001).alias("same"), F.max(F.greatest("parts", "other_parts")).alias("most"))
    return pairs.select("spec_id", "other_spec_id", "shared", "overlap_pct", (F.col("same") & (F.col("shared") == F.col("most"))).alias("identical"))
