"""Shift assignment and cut classification against plain loops over made-up events."""
import datetime as dt
import random
from collections import defaultdict
from itertools import takewhile

from pyspark.sql import functions as F
from pytest import approx

from millworks.plans import cutting

DAY0 = dt.datetime(1900, 12, 31)
EVENT = ("event_id long, machine_id string, code string, day_number int, hhmmss int, roll string, parent_roll string, operator string, location string, "
         "feet int, inches int")
SHIFTS = {"K1": [(1, 700, 1500, True), (2, 1500, 2300, True), (3, 2300, 700, True)], "K2": [(1, 600, 1800, True), (2, 1800, 600, True), (3, 0, 600, None)],
          "K3": [(1, 700, 1500, None)]}


def made_up_events(rng, n=900):
    rows = []
    for i in range(n):
        parent = f"P{rng.randrange(4)}"
        code = rng.choice(["CUT", "CUT", "BAL", "BAL", "MOV"])
        rows.append((i, rng.choice(["K1 ", "K2", "K3", "K4"]), code, 45000 + rng.randrange(5), rng.randrange(24) * 10000 + rng.randrange(60) * 100,
                     f"{parent}.{i}" if code == "CUT" else parent, parent, "AL", rng.choice(["CUTTBL", "A1 ", None]), rng.choice([0, 0, 3, 20, 90]), rng.choice([0, 6])))
    return rows


def assign(event):
    i, machine, code, day, clock, roll, parent, _, location, feet, inches = event
    date = DAY0 + dt.timedelta(days=day)
    ts = date + dt.timedelta(hours=clock // 10000, minutes=clock // 100 % 100, seconds=clock % 100)
    staffed = {s: (a, b) for s, a, b, on in SHIFTS.get(machine.strip(), []) if on}
    for offset, shift in ((0, 1), (0, 2), (0, 3), (1, 3), (-1, 2)):
        if shift in staffed:
            start, end = (date + dt.timedelta(days=offset, hours=t // 100 - 1, minutes=t % 100) for t in staffed[shift])
            start -= dt.timedelta(days=shift == 3 and staffed[3][0] > 1200)
            end += dt.timedelta(days=shift == 2 and staffed[2][1] < 1200)
            if start <= ts < end:
                return ts, (date + dt.timedelta(days=offset)).date(), shift
    return ts, date.date(), None


def classify(events):
    days, out = defaultdict(list), {}
    for e in events:
        ts, day, shift = assign(e)
        if e[2] in ("CUT", "BAL") and shift:
            days[e[1].strip(), day].append((ts, e[0], e))
    for rows in days.values():
        rows = [e for *_, e in sorted(rows)]
        cuts = [k for k, e in enumerate(rows) if e[2] == "CUT"]
        for n, k in enumerate(cuts):
            parent = rows[k][6]
            first = n == 0 or rows[cuts[n - 1]][6] != parent
            last = n == len(cuts) - 1 or rows[cuts[n + 1]][6] != parent
            rest = [(e[9] + e[10] / 12, (e[8] or "").strip()) for e in takewhile(lambda e: e[2] != "CUT" and e[5] == parent, rows[k + 1:])] if last else []
            fate = (None,) * 4
            if rest:
                end, place = rest[-1]
                kind = "GIVEN_AWAY" if end == 0 else "REMEASURED" if place == "CUTTBL" else "EJECTED"
                away = next((x for x, _ in reversed(rest) if x > 0), 0.0) if end == 0 else 0.0
                fate = 0 < rest[0][0] <= 5, 0 < rest[0][0] <= 30, kind, round(away, 6)
            out[rows[k][0]] = "FIRST" if first else "SUBSEQUENT", last, *fate
    return out


def test_shifts_and_cuts_equal_loops(spark):
    events = made_up_events(random.Random(12))
    machines = spark.createDataFrame(list(SHIFTS.items()), "machine_id string, shifts array<struct<shift int, start_hhmm int, end_hhmm int, staffed boolean>>")
    assigned = cutting.cut_shift_assignment(spark.createDataFrame(events + events[::7], EVENT), machines)
    got = {r.event_id: (r.event_ts, r.production_day, r.shift) for r in assigned.collect()}
    assert got == {e[0]: assign(e) for e in events if e[2] != "MOV"} and {s for *_, s in got.values()} == {1, 2, 3, None}
    classified = {r.event_id: (r.position, r.is_last, r.giveaway, r.short, r.outcome, None if r.given_away_ft is None else round(r.given_away_ft, 6))
                  for r in cutting.classify_cuts(assigned).collect()}
    assert classified == classify(events) and {"GIVEN_AWAY", "REMEASURED", "EJECTED"} < {r[4] for r in classified.values()}


def test_cuts_are_classified_with_one_exchange_of_the_events(spark, capsys):
    events = made_up_events(random.Random(5))
    machines = spark.createDataFrame(list(SHIFTS.items()), "machine_id string, shifts array<struct<shift int, start_hhmm int, end_hhmm int, staffed boolean>>")
    assigned = cutting.cut_shift_assignment(spark.createDataFrame(events + events[::3], EVENT), F.broadcast(machines), copies=True)
    cuts = cutting.classify_cuts(assigned)
    cuts.explain("simple")
    plan = capsys.readouterr().out
    assert (plan.count("Exchange hashpartitioning"), plan.count("- Sort ")) == (1, 1)
    found = [(r.event_id, (r.position, r.is_last, r.giveaway, r.short, r.outcome, None if r.given_away_ft is None else round(r.given_away_ft, 6))) for r in cuts.collect()]
    assert sorted(found) == sorted(classify(events).items())


def test_lengths_are_decimal_feet(spark):
    rows = [(1, "K1", "CUT", 45000, 80000, "r", "P", "AL", None, 7, 6)]
    assert cutting.unique_events(spark.createDataFrame(rows, EVENT)).first().length_ft == approx(7.5)
