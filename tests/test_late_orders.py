import datetime as dt
import random
from collections import defaultdict

from millworks.plans.late_orders import late_order_forecast, tufting_yarn_check

SKU = "style string, color string, size string, back string"
TODAY = 45679


def loop(lines, planned, rolls, orders):
    """The same forecast line by line."""
    sizes = {p[:4]: p[4] for p in planned}
    supply, needs = defaultdict(lambda: defaultdict(float)), defaultdict(list)
    for r in rolls:
        supply[r[:4]][TODAY] += r[4]
    for o in orders:
        if o[4] == "TUFT" and o[5] and o[6] < "90":
            supply[o[:4]][max(TODAY, o[9] if o[9] is not None else o[10])] += max(o[7] - (o[8] or 0), 0)
    for ln in lines:
        sku, left = ln[2:6], ln[9] - (ln[10] or 0)
        if sku in sizes and ln[6:9] == ("SO", "OPEN", False) and left > 0:
            needs[sku].append((ln[12] is None, ln[12] or 0, ln[0], ln[1], left * (sizes[sku] or 0) if ln[11] == "RL" else left, ln[12]))
    out = {}
    for sku, some in needs.items():
        need = 0.0
        for *_, num, line, feet, promise in sorted(some):
            need += feet
            have, ready = 0.0, TODAY if need <= 0.001 else None
            for day in sorted(supply[sku]):
                have += supply[sku][day]
                if ready is None and have >= need - 0.001:
                    ready = day
            status = "SHORT" if ready is None else "LATE" if promise is not None and ready > promise else "ON TIME"
            out[num, line] = round(feet, 6), promise, ready, status
    return out


def test_forecast_equals_a_loop_over_the_lines(spark):
    rng = random.Random(1)
    skus = [("S" + str(i), "C", "Z", "B") for i in range(6)]
    planned = [(*s, rng.choice([None, 0.0, 50.0])) for s in skus[:5]]
    rolls = [(*rng.choice(skus[:4]), rng.choice([10.0, 33.3])) for _ in range(40)]
    orders = [(*rng.choice(skus[:4]), rng.choice(["TUFT", "TUFT", "DYE"]), rng.random() < .9, rng.choice(["10", "90"]), rng.choice([100.0, 250.0]),
               rng.choice([None, 0.0, 40.0, 300.0]), rng.choice([None, TODAY - 9, TODAY + rng.randrange(90)]), TODAY - 3) for _ in range(60)]
    lines = [(i // 3, i % 3, *rng.choice(skus), rng.choice(["SO", "SO", "SI"]), rng.choice(["OPEN", "OPEN", "CLOSED"]), rng.random() < .1,
              rng.choice([1.0, 7.7, 20.0]), rng.choice([None, 0.0, 7.7]), rng.choice(["LF", "LF", "RL"]), rng.choice([None, TODAY - 5, TODAY + rng.randrange(60)]))
             for i in range(900)]
    got = late_order_forecast(
        spark.createDataFrame(lines, f"ord_num long, ord_line int, {SKU}, doc_type string, status string, cancelled boolean, qty double, shipped double, "
                                     "uom string, promise_day int"),
        spark.createDataFrame(planned, f"{SKU}, roll_size double"), spark.createDataFrame(rolls, f"{SKU}, bal_feet double"),
        spark.createDataFrame(orders, f"{SKU}, process string, active boolean, status string, qty_ordered double, qty_done double, promise_day int, order_day int"))
    rows = {(r.ord_num, r.ord_line): (round(r.open_lf, 6), r.promise_day, r.ready_day, r.status) for r in got.collect()}
    assert rows == loop(lines, planned, rolls, orders)
    assert {r[3] for r in rows.values()} == {"SHORT", "LATE", "ON TIME"}


def test_tufting_orders_wait_for_their_last_yarn(spark):
    yarn, day = "yarn_type string, yarn_color string", dt.date(2026, 1, 23)
    later = [day + dt.timedelta(days=n) for n in (0, 10, 20, 30)]
    needs = [("W1", "S", later[0], "A", 400.0), ("W1", "S", later[0], "B", 100.0), ("W2", "S", later[1], "A", 300.0), ("W3", "S", later[2], "A", 1.0), ("W3", "S", later[2], "C", 5.0),
             ("W0", "S", later[3], "B", 50.0), ("W4", "S", later[3], "B", 0.0), ("W5", "T", day - dt.timedelta(days=9), "D", 7.0)]
    demand = spark.createDataFrame([(o, s, "c", "z", "b", d, y, "1", x) for o, s, d, y, x in needs], f"order_ref string, {SKU}, order_date date, {yarn}, lbs double")
    lots = spark.createDataFrame([("A", "1", 600.0, 0.0), ("A", "1", 499.0, 50.0), ("B", "1", 0.0, 100.0), ("D", "1", 0.0, 7.0)], f"{yarn}, finished double, wip double")
    purchases = spark.createDataFrame([("A", "1", 45000, 20.0), ("A", "1", TODAY + 15, 40.0), ("B", "1", TODAY + 25, 50.0)], f"{yarn}, due_day int, pending double")
    got = {r.order_ref: (r.yarns, r.ready_date, r.yarn_type, r.status) for r in tufting_yarn_check(demand, lots, purchases).collect()}
    assert got == {"W1": (2, day, "A", "ON TIME"), "W2": (1, day + dt.timedelta(days=15), "A", "LATE"), "W3": (2, None, "C", "SHORT"),
                   "W0": (1, day + dt.timedelta(days=25), "B", "ON TIME"), "W5": (1, day, "D", "ON TIME")}
