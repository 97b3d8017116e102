import random

from millworks.plans.cutting import cutting_waste_by_machine

EVENT = ("event_id long, machine_id string, code string, day_number int, hhmmss int, operator string, location string, feet int, inches int")


def loop(events):
    out, last = {}, {}
    for i, machine, code, day, clock, operator, location, feet, inches in sorted(set(events), key=lambda e: (e[3], e[4], e[0])):
        operator = operator.strip() if operator else operator
        if code.strip() != "CUT" and location and location.strip() == "WASTE":
            out[i] = operator, round(feet + inches / 12, 6), *(last.get(operator, (None, None)) if operator else (None, None))
        else:
            last[operator] = machine.strip(), i
    return out


def test_waste_is_charged_to_the_last_machine_of_its_operator(spark):
    rng = random.Random(9)
    events = [(1, "K01 ", "CUT", 100, 200000, "AL", "CUTTBL", 30, 0), (2, "K09", "BAL", 101, 60000, "AL ", " WASTE", 4, 6), (3, "K09", "BAL", 104, 60000, "AL", "WASTE", 1, 0)]
    events += [(i, f"K{rng.randrange(4)}", rng.choice(["CUT", "BAL", "MOV "]), 105 + rng.randrange(9), rng.choice([10, 70000, 93000]), rng.choice(["AL", "bo", "BO ", "", None, " "]),
                rng.choice(["WASTE", "WASTE ", "A1", None]), rng.randrange(50), rng.randrange(12)) for i in range(4, 400)]
    df = spark.createDataFrame(events + events[::5], EVENT)
    got = {r.event_id: (r.operator, round(r.waste_ft, 6), r.machine_id, r.from_event_id) for r in cutting_waste_by_machine(df).collect()}
    assert got == loop(events) and got[2] == ("AL", 4.5, "K01", 1) and got[3][2:] == ("K01", 1)
