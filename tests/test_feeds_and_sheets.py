import datetime as dt
import json
import os

from millworks.plans.waste import FEED, waste_entries_for_period
from millworks.plans.yarn import yarn_spec_sheet
from millworks.sources.files import SHEET, export_csv, read_landed

DECEMBER = dt.date(2025, 12, 1), dt.date(2025, 12, 31)


def test_a_landed_json_feed_is_taken_by_whole_days(spark, scratch):
    stamps = ["2025-11-30T23:59:59.999999", "2025-12-01T00:00:00", "2025-12-31T23:59:59.999999", "2026-01-01T00:00:00", None]
    # made-up entries for the test; the field "extra" isn't declared
    rows = [{"entry_id": i, "ts": ts, "machine_id": " K1 " if i % 2 else "K9", "lbs": -2.5, "extra": 1} for i, ts in enumerate(stamps)]
    with open(os.path.join(scratch, "feed.json"), "w") as f:
        f.write("\n".join(map(json.dumps, rows + rows[:3])))
    machines = spark.createDataFrame([("K1", "CABLER")], "machine_id string, machine_type string")
    got = waste_entries_for_period(read_landed(spark, f"{scratch}/feed.json", FEED), machines, *DECEMBER)
    assert sorted((r.entry_id, r.entry_date, r.machine_id, r.machine_type, r.lbs, r.lot) for r in got.collect()) == [
        (1, DECEMBER[0], "K1", "CABLER", -2.5, None), (2, DECEMBER[1], "K9", None, -2.5, None)]
    missing = waste_entries_for_period(read_landed(spark, f"{scratch}/none.json", FEED), machines, *DECEMBER)
    assert missing.count() == 0 and missing.schema == got.schema


def test_csv_keeps_text_keys(spark, scratch):
    schema = "style string, lbs double"
    path = export_csv(spark.createDataFrame([("00310", 1.5), ("a,\"b\"", None)], schema), f"{scratch}/out")
    assert sorted(map(tuple, read_landed(spark, path, schema, "csv", **SHEET).collect())) == [("00310", 1.5), ("a,\"b\"", None)]


def test_spec_sheet_has_columns_for_every_slot_in_use(spark):
    part = "array<struct<beam int, comp_type string, comp_color string, pct double>>"
    specs = spark.createDataFrame([(1, "A ", "1", "CABLE", "ACTIVE", None, [(1, "X ", "7", 60.0), (2, "Y", "8", 40.0), (2, "Z", None, None)]), (2, "B", "1", "TWIST", "ACTIVE", "G", [])],
                                  f"spec_id long, yarn_type string, yarn_color string, process string, status string, planning_group string, components {part}")
    sheet = yarn_spec_sheet(specs).orderBy("spec_id")
    assert sheet.columns[6:] == ["id_1", "pct_1", "id_2", "pct_2", "id_3", "pct_3"]
    assert [tuple(r)[6:] for r in sheet.collect()] == [("X-7", 60.0, "Y-8", 40.0, None, None), (None,) * 6]
    assert yarn_spec_sheet(specs.where("spec_id = 2")).columns == sheet.columns[:6]
