"""Cutting-table productivity: event timestamps and shifts, cut classification, earned minutes,
operator and shift summaries, runs of cuts and gaps between cuts.

Windows are partitioned by (machine, production day); sequences that cross days (runs of cuts,
gaps to the previous cut) are computed per day and then stitched through a small per-day summary,
so a busy machine is never processed as one partition.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millworks.functions.dates import from_day_number, from_hhmmss, minutes_between
from millworks.functions.keys import SKU
from millworks.operators.windows import last_known
from millworks.plans.extracts import trim_sku
from millworks.sources.versions import replace_rows

GIVEAWAY_FT = 5.0
SHORT_FT = 30.0
CUT_TABLE = "CUTTBL"


def unique_events(cut_events: DataFrame, *codes: str) -> DataFrame:
    """One row per event_id (re-extracted copies are identical), with date, timestamp and decimal feet.

    Events of other ``codes``, if any are named, go before copies are dropped.
    """
    e = cut_events.where(F.col("code").isin(*codes)) if codes else cut_events
    return timed_events(e.dropDuplicates(["event_id"]))


def timed_events(cut_events: DataFrame) -> DataFrame:
    e = cut_events.withColumn("machine_id", F.trim("machine_id"))
    e = e.withColumn("event_date", from_day_number("day_number"))
    return e.withColumns({"event_ts": from_hhmmss(F.col("event_date"), F.col("hhmmss")),
                          "length_ft": F.col("feet") + F.col("inches") / 12})


# Candidate (day offset, shift) pairs tried in order for an event.
_CANDIDATES = [(0, 1), (0, 2), (0, 3), (1, 3), (-1, 2)]


def shift_windows(machines: DataFrame) -> DataFrame:
    """Per machine, when the shift of each candidate begins and ends: ``start_0`` and ``end_0`` for the first, as time since
    the midnight before an event. Null where the machine has no such staffed shift."""
    def bounds(k: int, days: int, shift: int) -> list[Column]:
        w = f"try_element_at(filter(shifts, s -> s.staffed and s.shift = {shift}), 1)"
        start = f"make_dt_interval({days} - {f'if({w}.start_hhmm > 1200, 1, 0)' if shift == 3 else 0}, {w}.start_hhmm div 100, {w}.start_hhmm % 100, 0)"
        end = f"make_dt_interval({days} + {f'if({w}.end_hhmm < 1200, 1, 0)' if shift == 2 else 0}, {w}.end_hhmm div 100, {w}.end_hhmm % 100, 0)"
        return [F.expr(f"{start} - INTERVAL 1 HOUR").alias(f"start_{k}"), F.expr(f"{end} - INTERVAL 1 HOUR").alias(f"end_{k}")]

    return machines.select(F.trim("machine_id").alias("machine_id"), *[x for k, candidate in enumerate(_CANDIDATES) for x in bounds(k, *candidate)])


def cut_shift_assignment(cut_events: DataFrame, machines: DataFrame, copies: bool = False) -> DataFrame:
    """CUT and BAL events with timestamp, decimal feet, and the staffed shift and production day.

    Shift windows are the machine's staffed shifts moved one hour earlier; shift 3 starting after
    noon begins the previous day and shift 2 ending before noon ends the next day. The first
    matching candidate (same day shifts 1-3, next day shift 3, previous day shift 2) wins. Re-extracted ``copies``
    of an event stay only if asked for.
    """
    e = timed_events(cut_events.where(F.col("code").isin("CUT", "BAL"))) if copies else unique_events(cut_events, "CUT", "BAL")
    clock = F.col("event_ts") - F.col("event_date").cast("timestamp_ntz")
    hit = F.coalesce(*[F.when((clock >= F.col(f"start_{k}")) & (clock < F.col(f"end_{k}")), F.struct(F.lit(days).alias("days"), F.lit(shift).alias("shift")))
                       for k, (days, shift) in enumerate(_CANDIDATES)])
    j = e.join(shift_windows(machines), "machine_id", "left").withColumn("hit", hit)
    return j.select("event_id", "machine_id", "code", "roll", "parent_roll", "operator", "event_ts", "length_ft",
                    F.date_add("event_date", F.coalesce("hit.days", F.lit(0))).alias("production_day"), "hit.shift", "location")


def classify_cuts(assigned: DataFrame) -> DataFrame:
    """First/subsequent/last cut of each parent roll and what became of its remainder.

    Per (machine, production day) in time order. A last cut's remainder is read from the
    consecutive non-cut rows right after it that belong to its parent roll. Copies of an event
    stand side by side in that order and count once.
    """
    part = ["production_day", "machine_id"]  # rows differ in the day first, which makes sorting cheaper
    w = Window.partitionBy(*part).orderBy("event_ts", "event_id")
    ev = assigned.where(F.col("shift").isNotNull()).withColumn("copy", F.lag("event_id").over(w) == F.col("event_id"))
    ev = ev.where(~F.coalesce("copy", F.lit(False)))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    is_cut = F.col("code") == "CUT"

    def since_cut(value, rows):
        """The last ``value`` among those ``rows`` that follow the last cut."""
        return F.last(F.when(is_cut | rows, F.struct(F.when(~is_cut, value).alias("value"))), ignorenulls=True).over(upto)["value"]

    ev = ev.withColumns({
        "cut": F.last(F.when(is_cut, F.struct("event_id", "shift", "parent_roll", "operator", "event_ts", "length_ft")), ignorenulls=True).over(upto),
        "after_cut": F.lag(is_cut).over(w), "ends": F.lead(is_cut, 1, True).over(w)})
    own = F.col("roll").eqNullSafe(F.col("cut.parent_roll"))
    ev = ev.withColumn("rest", ~is_cut & own & since_cut(F.lit(True), ~own).isNull())
    ev = ev.withColumns({
        "first_len": since_cut(F.col("length_ft"), F.col("rest") & F.col("after_cut")),
        "fin": since_cut(F.struct("length_ft", F.trim("location").alias("loc")), F.col("rest")),
        "last_pos": since_cut(F.col("length_ft"), F.col("rest") & (F.col("length_ft") > 0))})
    # The last row before the next cut knows all about its cut, so no second sorting is needed.
    cuts = ev.where(F.col("ends") & F.col("cut").isNotNull())
    prev_p, next_p = F.lag("cut.parent_roll").over(w), F.lead("cut.parent_roll").over(w)
    j = cuts.withColumns({
        "position": F.when(prev_p.isNotNull() & prev_p.eqNullSafe(F.col("cut.parent_roll")), "SUBSEQUENT").otherwise("FIRST"),
        "is_last": ~(next_p.isNotNull() & next_p.eqNullSafe(F.col("cut.parent_roll"))),
    }).select(*part, "first_len", "fin", "last_pos", "position", "is_last", "cut.*")
    has = F.col("is_last") & F.col("first_len").isNotNull()
    def f(c):
        return F.when(has, c)

    outcome = F.when(F.col("fin.length_ft") == 0, "GIVEN_AWAY").when(F.col("fin.loc") == CUT_TABLE, "REMEASURED").otherwise("EJECTED")
    return j.select(
        "event_id", "machine_id", "production_day", "shift", "parent_roll", "position", "is_last",
        f((F.col("first_len") > 0) & (F.col("first_len") <= GIVEAWAY_FT)).alias("giveaway"),
        f((F.col("first_len") > 0) & (F.col("first_len") <= SHORT_FT)).alias("short"),
        f(outcome).alias("outcome"),
        f(F.when(F.col("fin.length_ft") == 0, F.coalesce(F.col("last_pos"), F.lit(0.0))).otherwise(F.lit(0.0))).alias("given_away_ft"),
        "operator", "event_ts", "length_ft")


def earned_minutes(classified: DataFrame, machines: DataFrame) -> DataFrame:
    """Per cut: setup (first or subsequent) + (feet + given away) / speed; a last cut adds eject minutes
    when the remainder was short but not given away, else measuring minutes + feet / speed. Cuts per roll on the run's last cut."""
    m = machines.select(F.trim("machine_id").alias("machine_id"), "first_min", "sub_min", "eject_min", "measure_min", "speed_fpm")
    j = classified.join(m, "machine_id", "left")
    speed = F.col("speed_fpm")
    setup = F.when(F.col("position") == "FIRST", F.col("first_min")).otherwise(F.col("sub_min"))
    run = F.try_divide(F.col("length_ft") + F.coalesce(F.col("given_away_ft"), F.lit(0.0)), speed)
    ejected = F.coalesce(F.col("short") & ~F.col("giveaway"), F.lit(False))
    tail = F.when(~F.col("is_last"), F.lit(0.0)).when(ejected, F.col("eject_min")) \
        .otherwise(F.col("measure_min") + F.try_divide(F.col("length_ft"), speed))
    part = ["machine_id", "production_day"]
    w = Window.partitionBy(*part).orderBy("event_ts", "event_id")
    j = j.withColumn("roll_run", F.sum((F.col("position") == "FIRST").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = Window.partitionBy(*part, "roll_run")
    j = j.withColumns({
        "setup_min": setup, "run_min": run,
        "eject_min_used": F.when(F.col("is_last") & ejected, F.col("eject_min")).otherwise(F.lit(0.0)),
        "measure_min_used": F.when(F.col("is_last") & ~ejected,
                                   F.col("measure_min") + F.try_divide(F.col("length_ft"), speed)).otherwise(F.lit(0.0)),
        "cuts_per_roll": F.when(F.col("is_last"), F.count(F.lit(1)).over(per_run)),
    })
    return j.select("event_id", "machine_id", "production_day", "shift", "operator", "parent_roll", "position", "is_last",
                    "length_ft", "given_away_ft", "giveaway", "short", "outcome", "setup_min", "run_min", "eject_min_used",
                    "measure_min_used", (setup + run + tail).alias("earned_min"), "cuts_per_roll", "event_ts")


def _day_stitched_previous(cuts: DataFrame, cols: list[str]) -> DataFrame:
    """Each CUT event with ``prev_<c>`` of the previous CUT on the same machine, across days.

    Within (machine, day) it is a lag; the first cut of a day takes the last cut of the machine's
    previous day with cuts, found through a per-day summary (one row per machine and day).
    """
    part = ["machine_id", "event_date"]
    w = Window.partitionBy(*part).orderBy("event_ts", "event_id")
    c = cuts.withColumns({f"prev_{x}": F.lag(x).over(w) for x in cols}).withColumn("__first", F.row_number().over(w) == 1)
    days = cuts.groupBy(*part).agg(F.max_by(F.struct(*cols), F.struct("event_ts", "event_id")).alias("__last"))
    wd = Window.partitionBy("machine_id").orderBy("event_date")
    days = days.select(*part, F.lag("__last").over(wd).alias("__prev_day_last"))
    c = c.join(days, part, "left")
    return c.withColumns({f"prev_{x}": F.when(F.col("__first"), F.col(f"__prev_day_last.{x}")).otherwise(F.col(f"prev_{x}"))
                          for x in cols}).drop("__first", "__prev_day_last")


def operator_cut_gaps(cut_events: DataFrame) -> DataFrame:
    """Minutes since the previous cut on the machine when that cut had the same (non-null) operator."""
    cuts = unique_events(cut_events, "CUT")
    c = _day_stitched_previous(cuts, ["event_ts", "operator"])
    gap = minutes_between("event_ts", "prev_event_ts")
    same = F.col("operator").isNotNull() & (F.col("prev_operator") == F.col("operator"))
    return c.select("event_id", "machine_id", "operator", "event_ts", F.when(same, gap).alias("gap_minutes"))


def cut_runs(cut_events: DataFrame) -> DataFrame:
    """Maximal runs of consecutive cuts with the same parent roll per machine (runs may cross midnight)."""
    cuts = unique_events(cut_events, "CUT")
    c = _day_stitched_previous(cuts, ["parent_roll", "event_id"])
    starts = ~(F.col("prev_event_id").isNotNull() & F.col("prev_parent_roll").eqNullSafe(F.col("parent_roll")))
    c = c.withColumn("__start", starts)
    # A run is identified by its first event. Within a day, carry the latest start forward; a day whose
    # first cut continues the previous day's run inherits that run's id through the day summary.
    part = ["machine_id", "event_date"]
    w = Window.partitionBy(*part).orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("__run_local", F.last(F.when(F.col("__start"), F.col("event_id")), ignorenulls=True).over(w))
    days = c.groupBy(*part).agg(
        F.max_by(F.struct(F.col("__run_local").alias("r")), F.struct("event_ts", "event_id")).alias("__last"),
        F.bool_or(F.col("__start")).alias("__has_start"))
    wd = Window.partitionBy("machine_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    # The run open at the end of the previous day: the last day-end run id among earlier days, which is
    # that day's own last run if it started one, else inherited further back.
    days = days.withColumn("__open", F.last(F.when(F.col("__has_start"), F.col("__last.r")), ignorenulls=True).over(wd))
    c = c.join(days.select(*part, "__open"), part, "left")
    c = c.withColumn("run_id", F.coalesce(F.col("__run_local"), F.col("__open")))
    g = c.groupBy("machine_id", "run_id").agg(
        F.min_by("parent_roll", F.struct("event_ts", "event_id")).alias("parent_roll"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("cuts"), F.sum("length_ft").alias("feet"))
    return g.select("machine_id", "parent_roll", F.col("run_id").alias("first_event_id"), "first_ts", "last_ts", "cuts", "feet")


def operator_shift_summary(earned: DataFrame) -> DataFrame:
    """Per day, cutter, shift and operator: hours between cuts, feet, cuts, rolls, subsequent cuts,
    giveaway and short counts, feet given away, ejected and measured rolls, and minute totals.

    Hours run from one cut to the next of the same operator on the machine and production day.
    """
    before = Window.partitionBy("machine_id", "production_day").orderBy("event_ts", "event_id")
    gap = F.when(F.lag("operator").over(before) == F.col("operator"), minutes_between("event_ts", F.lag("event_ts").over(before)))
    e = earned.withColumn("gap_minutes", gap)
    def b(c):
        return F.count_if(F.coalesce(c, F.lit(False)))

    return e.groupBy("production_day", "machine_id", "shift", "operator").agg(
        (F.coalesce(F.sum("gap_minutes"), F.lit(0.0)) / 60).alias("hours"), F.sum("length_ft").alias("feet"),
        F.count(F.lit(1)).alias("cuts"), b(F.col("is_last")).alias("rolls"),
        b(F.col("position") == "SUBSEQUENT").alias("subsequent_cuts"), b(F.col("giveaway")).alias("giveaways"),
        b(F.col("short")).alias("shorts"), F.coalesce(F.sum("given_away_ft"), F.lit(0.0)).alias("feet_given_away"),
        b(F.col("outcome") == "EJECTED").alias("ejected"), b(F.col("outcome") == "REMEASURED").alias("measured"),
        F.sum("setup_min").alias("setup_min"), F.sum("run_min").alias("run_min"),
        F.sum("eject_min_used").alias("eject_min"), F.sum("measure_min_used").alias("measure_min"))


def shift_hours(machines: DataFrame) -> DataFrame:
    """Length of each staffed shift per machine; one that doesn't end after its start runs past midnight."""
    def clock(c):
        return F.floor(F.col(c) / 100) + F.col(c) % 100 / 60

    s = machines.select(F.trim("machine_id").alias("machine_id"), F.inline("shifts")).where(F.coalesce("staffed", F.lit(False)))
    hours = clock("end_hhmm") - clock("start_hhmm")
    return s.select("machine_id", "shift", F.when(hours > 0, hours).otherwise(hours + 24).alias("hours"))


SHIFT = ["production_day", "machine_id", "shift"]


def shift_results(earned: DataFrame, machines: DataFrame) -> DataFrame:
    """Per day, machine and shift: parent rolls, cuts, cuts per roll and per hour, rolls cut into 1, 2, 3 to 5 and
    more pieces within the shift, earned minutes, and their share of the shift's length."""
    rolls = earned.groupBy(*SHIFT, "parent_roll").agg(F.count("*").alias("cuts"), F.sum("earned_min").alias("minutes"))
    pieces = {"rolls_1": (1, 1), "rolls_2": (2, 2), "rolls_3_to_5": (3, 5), "rolls_6_up": (6, 2**62)}
    totals = rolls.groupBy(*SHIFT).agg(
        F.count("parent_roll").alias("rolls"), F.sum("cuts").alias("cuts"), F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("earned_minutes"),
        *[F.count_if(F.col("cuts").between(low, high)).alias(name) for name, (low, high) in pieces.items()])
    return totals.join(shift_hours(machines), ["machine_id", "shift"], "left").select(
        *SHIFT, "hours", "rolls", "cuts", F.try_divide("cuts", "rolls").alias("cuts_per_roll"), F.try_divide("cuts", "hours").alias("cuts_per_hour"),
        *pieces, "earned_minutes", F.try_divide("earned_minutes", F.col("hours") * 60).alias("efficiency"))


def run_daily_cuts(earned: DataFrame, machines: DataFrame, folder: str) -> DataFrame:
    """The daily cutting run: put the shift results and the operators' summaries of the given cuts into their histories
    below ``folder``. Returns the operators' history, each row beside what its whole shift achieved."""
    shifts, _ = replace_rows(shift_results(earned, machines), f"{folder}/shifts", SHIFT)
    summaries = operator_shift_summary(earned.withColumn("operator", F.coalesce("operator", F.lit(""))))
    operators, _ = replace_rows(summaries, f"{folder}/operators", [*SHIFT, "operator"])
    whole = ["rolls", "cuts", "cuts_per_roll", "cuts_per_hour", "earned_minutes", "efficiency"]
    return operators.join(shifts.select(*SHIFT, *[F.col(c).alias(f"shift_{c}") for c in whole]), SHIFT)


def events_with_product_type(assigned: DataFrame, cut_events: DataFrame, products: DataFrame, item_types: DataFrame) -> DataFrame:
    """Cut and balance events with their product type.

    An event's item is the one of its SKU with the lowest number, obsolete ones last. Events without a known
    type stay, with null.
    """
    item = trim_sku(products).groupBy(*SKU).agg(F.min_by("item_no", F.struct(F.coalesce(F.col("status") == "OBSOLETE", F.lit(False)), F.col("item_no"))).alias("item_no"))
    types = item.join(item_types.select("item_no", F.nullif(F.trim("product_type"), F.lit("")).alias("product_type")), "item_no").drop("item_no")
    sku = trim_sku(cut_events.where("code in ('CUT', 'BAL')").select("event_id", *SKU)).dropDuplicates(["event_id"])
    return assigned.join(sku, "event_id").join(types, SKU, "left")


def cut_output_by_product_type(events: DataFrame) -> DataFrame:
    """Cuts, parent rolls and feet per production day, machine, shift and product type."""
    return events.where("code = 'CUT'").groupBy(*SHIFT, "product_type").agg(
        F.count("*").alias("cuts"), F.count_distinct("parent_roll").alias("rolls"), F.sum("length_ft").alias("feet"))


def cutting_waste_by_machine(cut_events: DataFrame) -> DataFrame:
    """Carpet scrapped at the cutting tables, each event charged to the machine on which its operator last worked.

    Scrap events carry the machine of the scrap station, not the one that made the scrap. All other events count as
    work, also those of earlier days. An event without an operator is charged to no machine.
    """
    e = unique_events(cut_events).withColumns({"operator": F.trim("operator"), "scrap": (F.trim("code") != "CUT") & F.coalesce(F.trim("location") == "WASTE", F.lit(False))})
    worked = F.when(~F.col("scrap") & (F.col("operator") != ""), F.struct("machine_id", "event_id"))
    e = last_known(e.select("event_id", "event_ts", "event_date", "operator", "length_ft", "scrap", worked.alias("work")),
                   ["operator"], "event_date", ["event_ts", "event_id"], "work", "source")
    return e.where("scrap").select("event_id", "event_ts", "operator", F.col("length_ft").alias("waste_ft"), "source.machine_id", F.col("source.event_id").alias("from_event_id"))
