"""Round trips of upserts, partition reloads, evolving merges and streaming merges."""
import glob
import os
import shutil

from pyspark.sql import functions as F

from millworks import catalog
from millworks.plans import cutting, waste
from millworks.sources import table_io
from millworks.streaming import merge as streams

LINE_SCHEMA = "ord_num long, ord_line int, rev int, qty double, status string, updated_at timestamp_ntz"
WASTE_SCHEMA = ("entry_id long, ts timestamp_ntz, shift string, machine_id string, lot string, lbs double, reason_cat string, reason_code string, "
                "modified_at timestamp_ntz")


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _single_file(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "written"))
    written, = glob.glob(os.path.join(folder, "written", "part-*"))
    shutil.copy(written, os.path.join(folder, name))


def test_upsert_counts_and_rerun(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    target = _lines(spark, [(1, 1, 1, 10.0, "OPEN", t0), (1, 2, 1, 5.0, "OPEN", t0)])
    # a newer revision, a late older revision, a verbatim repeat and a new line
    updates = _lines(spark, [(1, 1, 2, 12.0, "OPEN", t0 + dt.timedelta(days=1)), (1, 2, 0, 99.0, "OPEN", t0 + dt.timedelta(days=5)),
                             (1, 2, 1, 5.0, "OPEN", t0), (2, 1, 1, 7.0, None, t0)])
    out1, c1 = table_io.upsert(spark, target, updates, ["ord_num", "ord_line"], ["rev", "updated_at"], os.path.join(scratch, "v1"))
    assert c1 == {"inserted": 1, "updated": 1}
    got = {(r["ord_num"], r["ord_line"]): (r["rev"], r["qty"]) for r in out1.collect()}
    assert got == {(1, 1): (2, 12.0), (1, 2): (1, 5.0), (2, 1): (1, 7.0)}
    out2, c2 = table_io.upsert(spark, out1, updates, ["ord_num", "ord_line"], ["rev", "updated_at"], os.path.join(scratch, "v2"))
    assert c2 == {"inserted": 0, "updated": 0}
    assert sorted(out2.collect()) == sorted(out1.collect())


def test_stream_merge_restart_equals_batch(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    src = os.path.join(scratch, "src")
    batches = [[(1, 1, 1, 1.0, "OPEN", t0), (1, 2, 1, 2.0, "OPEN", t0)],
               [(1, 1, 3, 3.0, "OPEN", t0 + dt.timedelta(hours=1)), (1, 1, 3, 3.0, "OPEN", t0 + dt.timedelta(hours=1))],
               [(1, 1, 2, 9.0, "LATE", t0 + dt.timedelta(days=9)), (2, 5, 1, 4.0, None, t0)]]
    for i, b in enumerate(batches[:2]):
        _lines(spark, b).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    schema = _lines(spark, batches[0]).schema
    streams.stream_merge(spark, os.path.join(src, "*"), schema, table, ckpt, ["ord_num", "ord_line"], ["rev", "updated_at"], files_per_batch=1)
    # stop, land another file, restart from the checkpoint
    _lines(spark, batches[2]).coalesce(1).write.parquet(os.path.join(src, "part2"))
    final = streams.stream_merge(spark, os.path.join(src, "*"), schema, table, ckpt, ["ord_num", "ord_line"], ["rev", "updated_at"],
                                 files_per_batch=1)
    every = _lines(spark, [r for b in batches for r in b])
    want = table_io.current_rows(every, ["ord_num", "ord_line"], ["rev", "updated_at"])
    assert sorted(final.collect()) == sorted(want.select(*final.columns).collect())
    streams.compact(spark, table, ["ord_num", "ord_line"], ["rev", "updated_at"])
    os.makedirs(os.path.join(table, "b=000000000009"))  # a batch whose write did not finish
    assert [os.path.basename(f) for f in streams.finished_folders(spark, table)] == ["c=000000000002"]
    again = streams.read_current(spark, table, ["ord_num", "ord_line"], ["rev", "updated_at"])
    assert sorted(again.collect()) == sorted(final.collect())


def test_order_lines_stream_from_a_folder_of_files_or_one_file(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, 1, 1, 1.0, "OPEN", t0), (1, 1, 2, 3.0, "OPEN", t0), (2, 5, 1, 4.0, None, t0)]
    _lines(spark, rows).repartition(3).write.parquet(os.path.join(scratch, "many", "order_lines.parquet"))
    _single_file(_lines(spark, rows), os.path.join(scratch, "one"), "order_lines.parquet")
    for folder in ("many", "one"):
        got = catalog.order_lines_stream_merge(spark, os.path.join(scratch, folder))
        assert sorted((r.ord_num, r.ord_line, r.rev, r.qty) for r in got.collect()) == [(1, 1, 2, 3.0), (2, 5, 1, 4.0)]


def test_redelivered_waste_entries_load_once(spark, scratch):
    import datetime as dt

    def entry(i, ts):
        return i, ts, "Shift 2", "K1 ", "L", 1.0, "SETUP", "S1", ts

    jan, mar = dt.datetime(2026, 1, 31, 23), dt.datetime(2026, 3, 1)
    machines = spark.createDataFrame([("K1", "CABLER")], "machine_id string, machine_type string")
    source, table = os.path.join(scratch, "feed"), os.path.join(scratch, "waste")
    for n, rows in enumerate([[entry(1, jan), entry(1, jan), entry(2, None)], [entry(1, jan), entry(2, None), entry(3, mar)], [entry(2, None)]]):
        batch = spark.createDataFrame(rows, WASTE_SCHEMA)
        batch.coalesce(1).write.parquet(os.path.join(source, f"part{n}"))
        got = streams.stream_waste_feed(spark, os.path.join(source, "*"), batch.schema, machines, table, os.path.join(scratch, "progress"))
    assert sorted((r.entry_id, r.shift, r.machine_type) for r in got.collect()) == [(i, "2", "CABLER") for i in (1, 2, 3)]


def test_waste_feed_streams_from_a_folder_of_files_or_one_file(spark, scratch):
    import datetime as dt
    ts = dt.datetime(2026, 1, 31)
    # made-up waste entries for the test, one of them delivered twice
    feed = spark.createDataFrame([(i, ts, " 2 ", "K1 ", "L", 1.0, "SETUP", "S1", ts) for i in (1, 2, 2, 3)], WASTE_SCHEMA)
    machines = spark.createDataFrame([("K1", "CABLER")], "machine_id string, machine_type string")
    feed.repartition(3).write.parquet(os.path.join(scratch, "many", "waste_log.parquet"))
    _single_file(feed, os.path.join(scratch, "one"), "waste_log.parquet")
    for folder in ("many", "one"):
        machines.write.parquet(os.path.join(scratch, folder, "machines.parquet"))
        got = catalog.waste_feed_stream_load(spark, os.path.join(scratch, folder))
        assert sorted((r.entry_id, r.shift, r.machine_type) for r in got.collect()) == [(i, "2", "CABLER") for i in (1, 2, 3)]


def test_reload_replaces_days_only(spark, scratch):
    import datetime as dt
    path = os.path.join(scratch, "events")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    s = "event_id long, event_date date, v int"
    table_io.reload_partitions(spark.createDataFrame([(1, d1, 1), (2, d2, 1)], s), path, "event_date")
    table_io.reload_partitions(spark.createDataFrame([(3, d2, 2)], s), path, "event_date")
    table_io.reload_partitions(spark.createDataFrame([(3, d2, 2)], s), path, "event_date")
    got = sorted((r["event_id"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1), (3, 2)]


def test_merge_evolving_is_idempotent(spark):
    import datetime as dt
    w1, w2 = dt.date(2025, 1, 4), dt.date(2025, 1, 11)
    old = spark.createDataFrame([(w1, 1.0, 2.0)], "week_ending date, SETUP double, YARN double")
    new = spark.createDataFrame([(w1, 5.0, 7.0), (w2, 1.0, None)], "week_ending date, SETUP double, MECH double")
    once = waste.merge_evolving(old, new, ["week_ending"])
    twice = waste.merge_evolving(once, new, ["week_ending"])
    rows = {r["week_ending"]: r.asDict() for r in twice.collect()}
    assert rows[w1] == {"week_ending": w1, "SETUP": 5.0, "YARN": 2.0, "MECH": 7.0}
    assert rows[w2]["YARN"] is None and rows[w2]["SETUP"] == 1.0
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def _events(spark, rows):
    # made-up cutting events for the test: (event_id, machine, day_number, hhmmss, parent_roll, operator)
    full = [(eid, f"{p}X", p, m, "CUT", day, hms, op, 10, 0, "CUTTBL", "01", "S", "C", "Z", "B", None) for eid, m, day, hms, p, op in rows]
    return spark.createDataFrame(full, "event_id long, roll string, parent_roll string, machine_id string, code string, day_number int, "
                                       "hhmmss int, operator string, feet int, inches int, location string, warehouse string, style string, "
                                       "color string, size string, back string, extracted_at timestamp_ntz")


def test_cut_runs_and_gaps_cross_midnight(spark):
    rows = [(1, "K1", 45000, 235500, "P1", "A"), (2, "K1", 45001, 1000, "P1", "A"), (3, "K1", 45001, 2000, "P2", "A"),
            (4, "K1", 45003, 100, "P2", None), (5, "K1", 45003, 200, "P2", None), (6, "K2", 45001, 1000, "P1", "B"),
            (6, "K2", 45001, 1000, "P1", "B")]  # event 6 is re-extracted
    ev = _events(spark, rows)
    runs = sorted((r["machine_id"], r["first_event_id"], r["cuts"]) for r in cutting.cut_runs(ev).collect())
    assert runs == [("K1", 1, 2), ("K1", 3, 3), ("K2", 6, 1)]
    gaps = {r["event_id"]: r["gap_minutes"] for r in cutting.operator_cut_gaps(ev).collect()}
    assert gaps[1] is None and abs(gaps[2] - 15.0) < 1e-9 and abs(gaps[3] - 10.0) < 1e-9 and gaps[4] is None and gaps[6] is None
