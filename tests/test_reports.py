"""Worked examples of reports, on rows made up for each test."""
import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from millworks import catalog
from millworks.functions.dates import parse_mmddyy
from millworks.plans import cutting, planning, yarn
from millworks.sources.workbooks import ingest_folder

SKU = "style string, color string, size string, back string"


def test_yarn_groups_without_ledger_rows_get_orders_too(spark):
    specs = spark.createDataFrame([("A", "1", "G1"), ("B", "2", "G2"), ("C", "3", None)], "yarn_type string, yarn_color string, planning_group string")
    ledger = spark.createDataFrame([("A ", "1", "FIN", 900.0, None)], "yarn_type string, yarn_color string, source string, lbs double, lbs_done double")
    rows = yarn.yarn_order_recommendations(yarn.standin_group_balance(ledger, specs)).collect()
    assert {r.planning_group for r in rows} == {"G1", "G2"} and all(r.order_lbs == 0 for r in rows)


def cut(event, ts, operator, day):
    return event, "K1", day, 1, operator, "P", "FIRST", True, 10.0, 0.0, False, False, "EJECTED", 1.0, 1.0, 0.0, 0.0, ts


def test_operator_hours_leave_out_the_time_between_days(spark):
    d = dt.datetime
    rows = [cut(1, d(2026, 1, 5, 8), "AL", dt.date(2026, 1, 5)), cut(2, d(2026, 1, 5, 9, 30), "AL", dt.date(2026, 1, 5)),
            cut(3, d(2026, 1, 6, 8), "AL", dt.date(2026, 1, 6)), cut(4, d(2026, 1, 6, 9), "BO", dt.date(2026, 1, 6))]
    earned = spark.createDataFrame(rows, (
        "event_id long, machine_id string, production_day date, shift int, operator string, parent_roll string, position string, is_last boolean, "
        "length_ft double, given_away_ft double, giveaway boolean, short boolean, outcome string, setup_min double, run_min double, "
        "eject_min_used double, measure_min_used double, event_ts timestamp_ntz"))
    hours = {(r.production_day.day, r.operator): r.hours for r in cutting.operator_shift_summary(earned).collect()}
    assert hours == {(5, "AL"): 1.5, (6, "AL"): 0.0, (6, "BO"): 0.0}


def test_gaps_follow_the_clock_through_a_time_change(spark):
    day = (dt.date(2025, 3, 9) - dt.date(1900, 12, 31)).days
    rows = [(1, "r", "P", "K1", "CUT", day, 15000, "AL", 5, 0), (2, "r", "P", "K1", "CUT", day, 31000, "AL", 5, 0)]
    events = spark.createDataFrame(rows, "event_id long, roll string, parent_roll string, machine_id string, code string, day_number int, "
                                         "hhmmss int, operator string, feet int, inches int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gaps = {r.event_id: r.gap_minutes for r in cutting.operator_cut_gaps(events).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert gaps == {1: None, 2: 80.0}


def test_a_remainder_given_away_is_measured_not_ejected(spark):
    cuts = spark.createDataFrame([(i, "K1", dt.date(2026, 1, 5), 1, p, "FIRST", True, away, True, "EJECTED", 0.0, "AL", dt.datetime(2026, 1, 5, 8 + i), 100.0)
                                  for i, (p, away) in enumerate([("P", True), ("Q", False)])], (
        "event_id long, machine_id string, production_day date, shift int, parent_roll string, position string, is_last boolean, giveaway boolean, "
        "short boolean, outcome string, given_away_ft double, operator string, event_ts timestamp_ntz, length_ft double"))
    machines = spark.createDataFrame([("K1", 5.0, 3.0, 2.0, 4.0, 50.0)], "machine_id string, first_min double, sub_min double, eject_min double, "
                                                                        "measure_min double, speed_fpm double")
    got = {r.event_id: (r.eject_min_used, r.measure_min_used, r.earned_min) for r in cutting.earned_minutes(cuts, machines).collect()}
    assert got == {0: (0.0, 6.0, 13.0), 1: (2.0, 0.0, 9.0)}


def test_alike_yarns(spark):
    def part(name, pct, beam=1):
        return (beam, name, "c", pct)

    specs = spark.createDataFrame([(1, [part("A", 60.0), part("B", 40.0)]), (2, [part("C", 50.0), part("A ", 50.0)]), (3, [part("B", 40.0), part("A", 60.0)]), (4, [])],
                                  "spec_id long, components array<struct<beam int, comp_type string, comp_color string, pct double>>")
    got = {(r.spec_id, r.other_spec_id): (r.shared, r.overlap_pct, r.identical) for r in yarn.alike_yarns(specs).collect()}
    assert got == {(1, 2): (1, 50.0, False), (1, 3): (2, 100.0, True), (2, 3): (1, 50.0, False)}


def test_phased_stock(spark):
    k = ("S", "C", "Z", "B")
    position = spark.createDataFrame([(*k, 500.0)], SKU + ", stock_lf double")
    flows = spark.createDataFrame([(*k, "PRODUCTION", 2, 300.0), (*k, "OUTGOING", 3, 50.0)], SKU + ", flow string, week int, qty double")
    forecast = spark.createDataFrame([(*k, w, 100.0) for w in range(1, 5)], SKU + ", week int, forecast_lf double")
    got = planning.phased_stock_projection(position, flows, forecast, 5).orderBy("week").collect()
    assert [r.balance for r in got] == [400.0, 600.0, 450.0, 350.0, 350.0]


def test_malformed_dates_are_null(spark):
    df = spark.createDataFrame([("10226",), ("010226.0",), ("0102261",), ("1a",), (None,)], "d string")
    assert [r[0] for r in df.select(parse_mmddyy("d")).collect()] == [dt.date(2026, 1, 2)] * 2 + [None] * 3


def test_workbook_keeps_cells_beyond_the_header(spark, scratch):
    def cell(ref, text):
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rows = f'<row r="3">{cell("A3", "key")}{cell("B3", "n")}</row><row r="5">{cell("A5", "x")}{cell("C5", "far")}</row>'  # rows 1, 2 and 4 are blank
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{link}"><sheets><sheet name="old" state="hidden" r:id="r1"/><sheet name="s" r:id="r2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="r1" Target="worksheets/a.xml"/><Relationship Id="r2" Target="worksheets/b.xml"/></Relationships>')
        z.writestr("xl/worksheets/a.xml", f"<worksheet {ns}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/b.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")
    with open(f"{scratch}/book.xlsx", "wb") as f:
        f.write(data.getvalue())
    got = ingest_folder(spark, scratch, "key", skip=2).collect()
    assert [(r.row_number, r.fields) for r in got] == [(5, {"key": "x", "n": None, "column3": "far"})]


def test_changed_extracts_give_new_plans(spark, scratch, data_dir):
    for name in ("products", "machines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = catalog.product_specs(spark, scratch).count()
    spark.read.parquet(f"{data_dir}/sf0.001/products.parquet").where(F.col("item_no") % 2 == 0).write.mode("overwrite").parquet(f"{scratch}/products.parquet")
    assert 0 < catalog.product_specs(spark, scratch).count() < before
