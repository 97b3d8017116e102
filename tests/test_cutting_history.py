import datetime as dt

from pytest import approx

from millworks.plans import cutting
from millworks.sources.versions import latest, replace_rows

MONDAY, TUESDAY = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
EARNED = ("event_id long, machine_id string, production_day date, shift int, operator string, parent_roll string, position string, is_last boolean, "
          "length_ft double, given_away_ft double, giveaway boolean, short boolean, outcome string, setup_min double, run_min double, "
          "eject_min_used double, measure_min_used double, earned_min double, event_ts timestamp_ntz")


def cut(event, day, roll, minutes=30.0, operator="AL", shift=1, machine="K1"):
    return (event, machine, day, shift, operator, roll, "FIRST", True, 10.0, 0.0, False, False, "EJECTED", 1.0, 1.0, 0.0, 0.0, minutes,
            dt.datetime.combine(day, dt.time(8)) + dt.timedelta(minutes=event))


def machines(spark):
    shifts = [(1, 600, 1430, True), (2, 1430, 2300, None), (3, 2230, 600, True)]
    return spark.createDataFrame([("K1 ", shifts)], "machine_id string, shifts array<struct<shift int, start_hhmm int, end_hhmm int, staffed boolean>>")


def test_shift_results(spark):
    cuts = [cut(i, MONDAY, roll) for i, roll in enumerate("P" + "QQ" + "RRRR" + "SSSSSS" + "P")]
    cuts += [cut(20, MONDAY, "P", None, shift=3), cut(21, MONDAY, "P", shift=2)]
    rows = {r.shift: tuple(r)[3:] for r in cutting.shift_results(spark.createDataFrame(cuts, EARNED), machines(spark)).collect()}
    assert rows[1] == (8.5, 4, 14, 3.5, approx(14 / 8.5), 0, 2, 1, 1, 420.0, approx(420 / 510))  # the first roll came back for a second cut
    assert rows[3] == (7.5, 1, 1, 1.0, approx(1 / 7.5), 1, 0, 0, 0, 0.0, 0.0)
    assert rows[2][0] is None and rows[2][2:5] == (1, 1.0, None)


def test_history_is_the_same_whatever_the_order_of_days(spark, scratch):
    days = {day: cutting.shift_results(spark.createDataFrame([cut(i, day, "P", operator=o) for i, o in enumerate(["AL", None])], EARNED), machines(spark))
            for day in (MONDAY, TUESDAY)}
    counts = [replace_rows(days[d], f"{scratch}/a", cutting.SHIFT)[1] for d in (MONDAY, TUESDAY, MONDAY)]
    assert counts == [{"new": 1, "updated": 0}, {"new": 1, "updated": 0}, {"new": 0, "updated": 0}]
    replace_rows(days[TUESDAY].union(days[MONDAY]), f"{scratch}/b", cutting.SHIFT)
    a, b = (sorted(map(tuple, latest(spark, f"{scratch}/{x}").collect())) for x in "ab")
    assert a == b and len(a) == 2
    more = cutting.shift_results(spark.createDataFrame([cut(1, TUESDAY, "P")], EARNED), machines(spark))
    history, changed = replace_rows(more, f"{scratch}/a", cutting.SHIFT)
    assert changed == {"new": 0, "updated": 1} and {r.production_day: r.cuts for r in history.collect()} == {MONDAY: 2, TUESDAY: 1}


def test_daily_run_shows_operators_beside_their_shift(spark, scratch):
    earned = spark.createDataFrame([cut(1, MONDAY, "P"), cut(2, MONDAY, "Q", operator="BO"), cut(3, MONDAY, "Q", operator=None)], EARNED)
    for _ in range(2):
        rows = {r.operator: (r.cuts, r.shift_cuts, r.shift_rolls) for r in cutting.run_daily_cuts(earned, machines(spark), scratch).collect()}
        assert rows == {"AL": (1, 3, 2), "BO": (1, 3, 2), "": (1, 3, 2)}


def test_events_take_the_type_of_their_oldest_current_item(spark):
    sku = "style string, color string, size string, back string"
    assigned = spark.createDataFrame([(i, c, MONDAY, "K1", 1, "P", 5.0) for i, c in enumerate(["CUT", "CUT", "BAL", "CUT"])],
                                     "event_id long, code string, production_day date, machine_id string, shift int, parent_roll string, length_ft double")
    events = spark.createDataFrame([(0, "CUT", "S ", "c", "z", "b"), (0, "CUT", "S ", "c", "z", "b"), (1, "CUT", "T", "c", "z", "b"), (2, "BAL", "S", "c", "z", "b"),
                                    (3, "CUT", "none", "c", "z", "b")], f"event_id long, code string, {sku}")
    products = spark.createDataFrame([(1, "S", "c", "z", "b", "OBSOLETE"), (3, "S", "c", "z", "b", "ACTIVE"), (2, " S", "c", "z", "b", "DROPPING"), (4, "T", "c", "z", "b", "ACTIVE")],
                                     f"item_no long, {sku}, status string")
    types = spark.createDataFrame([(1, "TILE"), (2, "RUG "), (3, "TILE"), (4, " ")], "item_no long, product_type string")
    typed = cutting.events_with_product_type(assigned, events, products, types)
    assert sorted((r.event_id, r.product_type) for r in typed.collect()) == [(0, "RUG"), (1, None), (2, "RUG"), (3, None)]
    assert sorted((r.product_type or "", r.cuts, r.rolls, r.feet) for r in cutting.cut_output_by_product_type(typed).collect()) == [("", 2, 1, 10.0), ("RUG", 1, 1, 5.0)]
