"""Waste costing: tufting waste per order against machine standards, variance, weekly history,
cost allocation and cost categories. Waste-log entries are re-delivered by the feed, so every
report first keeps one row per entry_id (a partially aggregated de-duplication).
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millworks.functions.dates import week_ending_saturday
from millworks.operators.joins import attach_scalar
from millworks.sources.versions import latest, publish

# Tufting waste reasons reported against machine standards, in report order.
REASONS = ["SETUP", "YARN", "MECH", "OPERATOR", "QUALITY"]
YARN_PROCESSES = {"CABLE": "CABLER", "HEATSET": "HEATSET", "TWIST": "TWISTER"}


def unique_entries(waste_log: DataFrame) -> DataFrame:
    """One row per entry_id (re-delivered copies are identical); machine id trimmed."""
    return waste_log.dropDuplicates(["entry_id"]).withColumn("machine_id", F.trim("machine_id"))


#: The waste feed as it lands, and the columns of it that the production charts load.
FEED = ("entry_id long, ts timestamp_ntz, shift string, machine_id string, lot string, lbs double, packages double, "
        "reason_cat string, reason_code string, user_id string")


def waste_entries_for_period(feed: DataFrame, machines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Waste entries from ``start`` to ``end``, both days whole, with the type of their machine if it is known."""
    bounds = [F.lit(day).cast("timestamp_ntz") for day in (start, end + dt.timedelta(days=1))]
    types = machines.select(F.trim("machine_id").alias("machine_id"), "machine_type")
    entries = unique_entries(feed.where((F.col("ts") >= bounds[0]) & (F.col("ts") < bounds[1])))
    return entries.join(types, "machine_id", "left").select(
        "entry_id", F.to_date("ts").alias("entry_date"), "ts", "shift", "machine_id", "machine_type", "lot", "lbs", "packages", "reason_cat", "reason_code", "user_id")


def waste_by_order(waste_log: DataFrame, machines: DataFrame) -> DataFrame:
    """Tufting waste pounds per reason per machine and order, beside the machine's standards."""
    m = machines.select(F.trim("machine_id").alias("machine_id"), "machine_type", "np_class",
                        *[F.col(f"std_{r.lower()}") for r in REASONS])
    w = unique_entries(waste_log).where(F.col("order_no").isNotNull()).withColumn("reason", F.trim("reason_cat"))
    w = w.join(m.where(F.col("machine_type") == "TUFTER").select("machine_id"), "machine_id", "left_semi")
    g = w.groupBy("machine_id", "order_no", "feet", "style").agg(
        *[F.sum(F.when(F.col("reason") == r, F.col("lbs"))).alias(f"actual_{r.lower()}") for r in REASONS])
    j = g.join(m, "machine_id", "left")
    return j.select("machine_id", "np_class", "order_no", "feet", "style",
                    *[f"actual_{r.lower()}" for r in REASONS], *[f"std_{r.lower()}" for r in REASONS])


def waste_variance_report(by_order: DataFrame) -> DataFrame:
    """Per machine and class, per reason and in total: orders, feet, standard, actual and variance."""
    def z(c):
        return F.coalesce(F.sum(c), F.lit(0.0))

    g = by_order.groupBy("machine_id", "np_class").agg(
        F.count(F.lit(1)).alias("orders"), z("feet").alias("feet"),
        *[z(f"std_{r.lower()}").alias(f"s_{r}") for r in REASONS], *[z(f"actual_{r.lower()}").alias(f"a_{r}") for r in REASONS])
    rows = [F.struct(F.lit(r).alias("reason"), F.col(f"s_{r}").alias("standard"), F.col(f"a_{r}").alias("actual")) for r in REASONS]
    total = F.struct(F.lit("TOTAL").alias("reason"), sum((F.col(f"s_{r}") for r in REASONS), F.lit(0.0)).alias("standard"),
                     sum((F.col(f"a_{r}") for r in REASONS), F.lit(0.0)).alias("actual"))
    out = g.select("machine_id", "np_class", "orders", "feet", F.inline(F.array(*rows, total)))
    return out.select("machine_id", "np_class", "reason", "orders", "feet", "standard", "actual",
                      (F.col("standard") - F.col("actual")).alias("variance"))


def weekly_waste(waste_log: DataFrame) -> DataFrame:
    """Pounds and number of entries per week ending Saturday and category; weeks without entries are absent."""
    w = unique_entries(waste_log).select(week_ending_saturday(F.to_date("ts")).alias("week_ending"),
                                         F.upper(F.trim("reason_cat")).alias("category"), "lbs")
    return w.groupBy("week_ending", "category").agg(F.coalesce(F.sum("lbs"), F.lit(0.0)).alias("lbs"), F.count(F.lit(1)).alias("entries"))


def every_week(facts: DataFrame) -> DataFrame:
    """Weekly facts with rows of zeros, so that each category has all weeks from the first to the last."""
    # One row holding the (small) week range and category set; generating the grid from it is
    # bounded by weeks x categories, not by the facts.
    dims = facts.agg(F.min("week_ending").alias("lo"), F.max("week_ending").alias("hi"),
                     F.collect_set("category").alias("cats"))
    grid = dims.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_ending"), "cats") \
        .select("week_ending", F.explode("cats").alias("category"))
    j = grid.join(facts, ["week_ending", "category"], "left")
    return j.select("week_ending", "category", F.coalesce(F.col("lbs"), F.lit(0.0)).alias("lbs"),
                    F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"))


def merge_evolving(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert where columns not yet in ``target`` are added and cells not supplied keep old values.

    Full join on the keys; each column is ``coalesce(new, old)`` over the union of columns, so
    merging the same updates twice changes nothing.
    """
    tcols = [c for c in target.columns if c not in keys]
    ucols = [c for c in updates.columns if c not in keys]
    t = target.select(*keys, *[F.col(f"`{c}`").alias(f"__old_{c}") for c in tcols])
    u = updates.select(*keys, *[F.col(f"`{c}`").alias(f"__new_{c}") for c in ucols])
    j = t.join(u, list(keys), "full")
    cols = []
    for c in dict.fromkeys(tcols + ucols):
        old = F.col(f"`__old_{c}`") if c in tcols else None
        new = F.col(f"`__new_{c}`") if c in ucols else None
        cols.append((F.coalesce(new, old) if old is not None and new is not None else (new if new is not None else old)).alias(c))
    return j.select(*keys, *cols)


def merge_weekly_history(facts: DataFrame, folder: str) -> DataFrame:
    """Merge weekly facts into the history table in ``folder``: a row per week and a column per category, each cell
    holding ``lbs`` and ``entries``. New categories become new columns. Returns the history as a new version."""
    cells = facts.groupBy("week_ending").pivot("category").agg(F.first(F.struct("lbs", "entries")))
    history = latest(facts.sparkSession, folder)
    return publish(cells if history is None else merge_evolving(history, cells, ["week_ending"]), folder)


def history_rows(history: DataFrame) -> DataFrame:
    """The cells of the wide history table as weekly facts."""
    cells = [F.struct(F.lit(c).alias("category"), F.col(f"`{c}`").alias("cell")) for c in history.columns if c != "week_ending"]
    empty = F.array().cast("array<struct<category: string, cell: struct<lbs: double, entries: bigint>>>")
    rows = history.select("week_ending", F.inline(F.array(*cells) if cells else empty)).where("cell is not null")
    return rows.select("week_ending", "category", "cell.lbs", "cell.entries")


def waste_cost_allocation(work_orders: DataFrame, specs: DataFrame, machines: DataFrame, waste_log: DataFrame) -> DataFrame:
    """Per day, process and yarn: pounds produced, standard cost, waste cost and earned waste pounds.

    Produced pounds are completed quantities of yarn work orders (twisting, heat-setting, cabling)
    on their order day, costed at the machine's cost per pound. Each day's baled waste of the yarn
    machines is spread over its rows by their share of pounds and costed at the row's cost per pound.
    Earned waste is what the row's pounds give at the usual rate, baled waste per pound over all days.
    """
    from millworks.functions.dates import from_day_number
    m = machines.select(F.trim("machine_id").alias("machine_id"), "machine_type", "cost_per_lb")
    procs = list(YARN_PROCESSES)
    wo = (work_orders.where(F.col("process").isin(*procs) & (F.coalesce(F.col("qty_done"), F.lit(0.0)) > 0))
          .select(from_day_number("order_day").alias("day"), "process", F.trim("yarn_type").alias("yarn_type"),
                  F.trim("yarn_color").alias("yarn_color"), F.trim("machine_id").alias("machine_id"), F.col("qty_done").alias("lbs")))
    wo = wo.join(m, "machine_id", "left")
    prod = wo.groupBy("day", "process", "yarn_type", "yarn_color").agg(
        F.sum("lbs").alias("lbs"), F.sum(F.col("lbs") * F.coalesce(F.col("cost_per_lb"), F.lit(0.0))).alias("standard_cost"))
    baled = (unique_entries(waste_log).join(m.where(F.col("machine_type").isin(*YARN_PROCESSES.values())), "machine_id")
             .groupBy(F.to_date("ts").alias("day")).agg(F.coalesce(F.sum("lbs"), F.lit(0.0)).alias("baled_lbs")))
    days = prod.groupBy("day").agg(F.sum("lbs").alias("day_lbs")).join(baled, "day", "left").fillna(0.0, ["baled_lbs"])
    usual = F.try_divide(F.sum("baled_lbs"), F.sum("day_lbs")).alias("usual_rate")
    j = attach_scalar(prod.join(days, "day"), days, usual)
    j = j.withColumn("waste_lbs", F.try_divide(F.col("baled_lbs") * F.col("lbs"), F.col("day_lbs")))
    cost = F.coalesce(F.try_divide(F.col("standard_cost"), F.col("lbs")), F.lit(0.0))
    return j.select("day", "process", "yarn_type", "yarn_color", "lbs", "standard_cost", "waste_lbs", (F.col("waste_lbs") * cost).alias("waste_cost"),
                    (F.col("lbs") * F.col("usual_rate")).alias("earned_waste_lbs"))


# Two heat-set lines reported on their own; other heat-set machines are pooled.
NAMED_HEATSET_LINES = ["HS1", "HS2"]


def waste_cost_categories(waste_log: DataFrame, machines: DataFrame, named_heatset: Sequence[str] = NAMED_HEATSET_LINES) -> DataFrame:
    """Weekly waste cost per cost column (one per machine description, an open set) folded by name into
    cabling, each named heat-set line, other heat-set and other."""
    m = machines.select(F.trim("machine_id").alias("machine_id"), "description", "cost_per_lb")
    w = unique_entries(waste_log).join(m, "machine_id", "inner")
    cost = w.groupBy(week_ending_saturday(F.to_date("ts")).alias("week_ending"), F.col("description").alias("cost_column")).agg(
        F.sum(F.coalesce(F.col("lbs"), F.lit(0.0)) * F.col("cost_per_lb")).alias("cost"))
    name = F.upper(F.col("cost_column"))
    cat = F.when(name.startswith("CABLER"), F.lit("CABLING"))
    for line in named_heatset:
        cat = cat.when(name.startswith("HEATSET") & name.contains(f" {line.upper()} "), F.lit(f"HEATSET_{line.upper()}"))
    cat = cat.when(name.startswith("HEATSET"), F.lit("HEATSET_OTHER")).otherwise(F.lit("OTHER"))
    return cost.groupBy("week_ending", cat.alias("category")).agg(F.sum("cost").alias("cost"))
