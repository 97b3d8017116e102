"""Every report and job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw extracts as ``<name>.parquet``. Each function builds
its result lazily and returns a DataFrame; nothing is collected.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millworks.plans import planning as fg
from millworks.plans import yarn as yp
from millworks.plans import calendar, cover_policies, cutting, fiscal_sales, forecasting, late_orders, payroll, roll_activity, sales, stock, waste
from millworks.plans.extracts import current_order_lines
from millworks.plans.refresh import refresh_finished_goods_plan, refresh_yarn_plan
from millworks.sources import files, table_io
from millworks.sources.tables import MillTables
from millworks.sources.versions import publish, replace_rows
from millworks.streaming import merge as streams


#: Planners built so far. A key holds the application and the state of the extracts, so a changed file or a new
#: session never meets an old plan.
_PLANS: dict = {}


def _key(kind: str, spark: SparkSession, tables_dir: str) -> tuple:
    return kind, spark.sparkContext.applicationId, tables_dir, table_io.folder_state(spark, tables_dir)


def _tables(spark: SparkSession, tables_dir: str) -> MillTables:
    return MillTables(spark, tables_dir)


def _fg(spark: SparkSession, tables_dir: str) -> fg.FinishedGoodsPlan:
    """One lazily built planner per session and folder, so reports share the same lineage objects."""
    key = _key("fg", spark, tables_dir)
    if key not in _PLANS:
        _PLANS[key] = fg.FinishedGoodsPlan(_tables(spark, tables_dir))
    return _PLANS[key]


# finished-goods planning
def product_specs(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).specs


def available_rolls(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).available_rolls


def forecast_by_week(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).forecast_by_week


def forecast_match_audit(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    return fg.forecast_match_audit(p.t.forecast, p.planned)


def production_assignments(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).assignments


def roll_reservations(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).reservations.drop("roll_no")


def backorders(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).backorders


def outgoing_orders(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).outgoing


def open_production(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).open_production


def tufting_orders(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    return fg.tufting_orders(p.t.work_orders, p.planned)


def time_phased_flows(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    return fg.time_phased_flows(p.open_production, p.outgoing, p.horizon)


def inventory_position(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).position


def projected_inventory(spark, tables_dir) -> DataFrame:
    return fg.projected_inventory(_fg(spark, tables_dir).balances)


def phased_stock_projection(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    return fg.phased_stock_projection(p.position, fg.time_phased_flows(p.open_production, p.outgoing, p.horizon), p.forecast_by_week, p.horizon)


def run_sizes(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).run_sizes


def recommend_rolls(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).recommendations.drop("cover")


def schedule_recommended_orders(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).scheduled


def replenishment_plan(spark, tables_dir) -> DataFrame:
    return _fg(spark, tables_dir).projected


def cover_policy_comparison(spark, tables_dir) -> DataFrame:
    """Orders, stock and weeks out of stock per planning group under other minimum and target weeks of cover."""
    p = _fg(spark, tables_dir)
    return cover_policies.compare_cover_policies(p.balances, horizon=p.horizon)


def planner_report(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    return fg.planner_report(p.position, p.recommendations, p.run_sizes)


def late_order_forecast(spark, tables_dir) -> DataFrame:
    """Open order lines that will miss their promise day, given stock and the tufting orders still to come."""
    p = _fg(spark, tables_dir)
    return late_orders.late_order_forecast(p.current_lines, p.planned, p.available_rolls, p.t.work_orders, p.as_of)


HISTORY_COLUMNS = ["style", "color", "size", "back", "doc_type", "customer", "invoice_day", "qty"]


def tufting_yarn_check(spark, tables_dir) -> DataFrame:
    """Whether each planned tufting order has all its yarns in time, and which yarn holds it up."""
    return late_orders.tufting_yarn_check(tufting_yarn_demand(spark, tables_dir), yarn_lot_ledger(spark, tables_dir), pending_yarn_purchases(spark, tables_dir))


def order_history_26_weeks(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return fg.order_history_26_weeks(current_order_lines(t.order_lines, *HISTORY_COLUMNS), t.products)


def demand_forecast(spark, tables_dir) -> DataFrame:
    """Twenty weeks of demand per SKU, forecast from its order history, with the method's error on past weeks."""
    t = _tables(spark, tables_dir)
    return forecasting.demand_forecast(fg.weekly_yards(current_order_lines(t.order_lines, *HISTORY_COLUMNS), t.products))


def production_orders_at_max_seq(spark, tables_dir) -> DataFrame:
    return fg.production_orders_at_max_seq(MillTables(spark, tables_dir).work_orders)


def style_alias_expansion(spark, tables_dir) -> DataFrame:
    return fg.style_alias_expansion(MillTables(spark, tables_dir).products)


# yarn planning
def _yp(spark, tables_dir) -> yp.YarnPlan:
    key = _key("yarn", spark, tables_dir)
    if key not in _PLANS:
        _PLANS[key] = yp.YarnPlan(_fg(spark, tables_dir))
    return _PLANS[key]


def yarn_bom_primary(spark, tables_dir) -> DataFrame:
    return _yp(spark, tables_dir).bom


def tufting_yarn_demand(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    return yp.tufting_yarn_demand(p.open_production, p.projected, _yp(spark, tables_dir).bom, p.as_of)


def yarn_demand(spark, tables_dir) -> DataFrame:
    return _yp(spark, tables_dir).demand


def yarn_stock_by_lot(spark, tables_dir) -> DataFrame:
    return yp.yarn_stock_by_lot(_tables(spark, tables_dir).yarn_ledger)


def pending_yarn_purchases(spark, tables_dir) -> DataFrame:
    return yp.pending_yarn_purchases(_tables(spark, tables_dir).yarn_ledger)


def yarn_issue_adjustments(spark, tables_dir) -> DataFrame:
    return yp.yarn_issue_adjustments(_tables(spark, tables_dir).yarn_ledger)


def yarn_lot_ledger(spark, tables_dir) -> DataFrame:
    y = _yp(spark, tables_dir)
    return yp.yarn_lot_ledger(y.t.yarn_ledger, y.bom)


def blend_component_demand(spark, tables_dir) -> DataFrame:
    return _yp(spark, tables_dir).blend


def top_blend_demands(spark, tables_dir) -> DataFrame:
    return yp.top_blend_demands(_yp(spark, tables_dir).blend)


def yarn_weekly_balance(spark, tables_dir) -> DataFrame:
    return _yp(spark, tables_dir).balance


def yarn_order_recommendations(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return yp.yarn_order_recommendations(yp.standin_group_balance(t.yarn_ledger, t.yarn_specs))


def yarn_planner_report(spark, tables_dir) -> DataFrame:
    """Every planned yarn with stock, purchases, demand, weekly balance and what to order, with group and grand totals."""
    y = _yp(spark, tables_dir)
    return yp.yarn_planner_report(y.t.yarn_specs, y.bom, yarn_stock_by_lot(spark, tables_dir), pending_yarn_purchases(spark, tables_dir), y.demand, y.balance,
                                  yarn_order_recommendations(spark, tables_dir))


def yarn_production_by_sku(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return yp.yarn_production_by_sku(t.work_orders, t.yarn_specs)


def yarn_plan_refresh(spark, tables_dir) -> DataFrame:
    """Run the whole yarn plan, which writes its tables, and return the recommended orders."""
    return refresh_yarn_plan(_yp(spark, tables_dir), table_io.scratch_location(spark, "yarn_plan"))


def yarn_production_plan_refresh(spark, tables_dir) -> DataFrame:
    """Write the yarn production report as a CSV for planners, and return it as written."""
    report = _yp(spark, tables_dir).production_report
    path = files.export_csv(report, table_io.scratch_location(spark, "yarn_production"))
    return files.read_landed(spark, path, report.schema, "csv", **files.SHEET)


def yarn_spec_matrix(spark, tables_dir) -> DataFrame:
    return yp.yarn_spec_matrix(_tables(spark, tables_dir).yarn_specs)


def yarn_spec_sheet(spark, tables_dir) -> DataFrame:
    """Lookup sheet of yarn specs with a pair of columns for every component slot in use."""
    return yp.yarn_spec_sheet(_tables(spark, tables_dir).yarn_specs)


def alike_yarns(spark, tables_dir) -> DataFrame:
    return yp.alike_yarns(_tables(spark, tables_dir).yarn_specs)


# stock reports
def greige_inventory(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stock.greige_inventory(t.rolls, t.products)


def greige_planned(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stock.greige_planned(t.work_orders, t.products)


USAGE_COLUMNS = ["doc_type", "price", "customer", "warehouse", "invoice_day", "style", "color", "qty"]


def weekly_greige_usage(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stock.weekly_greige_usage(current_order_lines(t.order_lines, *USAGE_COLUMNS), t.products)


def style_machines(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stock.style_machines(t.products, t.machines)


def greige_cover_report(spark, tables_dir) -> DataFrame:
    p = _fg(spark, tables_dir)
    t = p.t
    return stock.greige_cover_report(
        stock.greige_inventory(t.rolls, t.products), weekly_greige_usage(spark, tables_dir),
        stock.greige_planned(t.work_orders, t.products), stock.greige_backorder_sy(p.backorders, t.products),
        stock.style_machines(t.products, t.machines))


STOCK_COLUMNS = ["style", "color", "size", "back", "warehouse", "doc_type", "status", "cancelled", "qty", "shipped", "invoice_day"]


def sku_stock_cover_by_warehouse(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stock.sku_stock_cover_by_warehouse(t.rolls, current_order_lines(t.order_lines, *STOCK_COLUMNS))


def discontinued_stock_report(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stock.discontinued_stock_report(t.products, t.rolls, current_order_lines(t.order_lines, *STOCK_COLUMNS), t.work_orders)


def unmanaged_styles_report(spark, tables_dir) -> DataFrame:
    """Greige styles in stock, production or sales that planners don't manage yet."""
    return stock.unmanaged_styles(_tables(spark, tables_dir).products, greige_inventory(spark, tables_dir), greige_planned(spark, tables_dir), weekly_greige_usage(spark, tables_dir))


# sales
def daily_sales(spark, tables_dir) -> DataFrame:
    return sales.daily_sales(current_order_lines(
        _tables(spark, tables_dir).order_lines, "doc_type", "invoice_day", "price", "size", "salesperson", "qty"))


def fiscal_sales_comparison(spark, tables_dir) -> DataFrame:
    """Net sales per fiscal week, month and quarter beside the same period of the year before."""
    return fiscal_sales.fiscal_sales_comparison(daily_sales(spark, tables_dir))


def rebate_statement(spark, tables_dir) -> DataFrame:
    return sales.rebate_statement(current_order_lines(
        _tables(spark, tables_dir).order_lines, "doc_type", "rebate_contract", "customer", "invoice_no", "invoice_day", "qty", "price", "rebate_rate"))


def monthly_budget(spark, tables_dir) -> DataFrame:
    return sales.monthly_budget(current_order_lines(
        _tables(spark, tables_dir).order_lines, "doc_type", "invoice_day", "warehouse", "qty", "price"))


# calendar
def fiscal_calendar(spark, tables_dir) -> DataFrame:
    return calendar.fiscal_calendar(calendar.calendar_bounds(_tables(spark, tables_dir).order_lines))


def relative_period_flags(spark, tables_dir) -> DataFrame:
    return calendar.relative_period_flags(fiscal_calendar(spark, tables_dir), fg.AS_OF)


# payroll and benefits
def overtime_premium(spark, tables_dir) -> DataFrame:
    return payroll.overtime_premium(_tables(spark, tables_dir).pay_lines)


def overtime_tax_statement(spark, tables_dir) -> DataFrame:
    pl = _tables(spark, tables_dir).pay_lines
    return payroll.overtime_tax_statement(payroll.overtime_premium(pl), pl)


def retirement_ytd(spark, tables_dir) -> DataFrame:
    return payroll.retirement_ytd(_tables(spark, tables_dir).pay_lines)


def benefit_deductions_summary(spark, tables_dir) -> DataFrame:
    return payroll.benefit_deductions_summary(_tables(spark, tables_dir).pay_lines)


def pay_rate_median_by_job(spark, tables_dir) -> DataFrame:
    return payroll.pay_rate_median_by_job(_tables(spark, tables_dir).pay_lines)


def pay_snapshot(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.pay_snapshot(t.pay_lines, t.establishments)


def pay_equity_report(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.pay_equity_report(t.pay_lines, t.establishments, t.pay_bands)


def enrollment_reconciliation(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.enrollment_reconciliation(t.carrier_roster, t.pay_lines)


def overtime_rate_audit(spark, tables_dir) -> DataFrame:
    return payroll.overtime_rate_audit(_tables(spark, tables_dir).pay_lines)


# waste
def waste_by_order(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return waste.waste_by_order(t.waste_log, t.machines)


def waste_variance_report(spark, tables_dir) -> DataFrame:
    return waste.waste_variance_report(waste_by_order(spark, tables_dir))


def weekly_waste_history(spark, tables_dir) -> DataFrame:
    """The weekly waste history, after merging all entries into its table."""
    facts = waste.weekly_waste(_tables(spark, tables_dir).waste_log)
    history = waste.merge_weekly_history(facts, table_io.scratch_location(spark, "weekly_waste"))
    return waste.every_week(waste.history_rows(history))


def waste_entries_for_period(spark, tables_dir, start: dt.date = dt.date(2025, 12, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Waste entries of a period with machine types, for the daily production charts; none if no feed has landed."""
    t = _tables(spark, tables_dir)
    feed = files.read_landed(spark, t.path("waste_log"), waste.FEED, "parquet")
    return waste.waste_entries_for_period(feed, t.machines, start, end)


def waste_cost_allocation(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return waste.waste_cost_allocation(t.work_orders, t.yarn_specs, t.machines, t.waste_log)


def waste_cost_categories(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return waste.waste_cost_categories(t.waste_log, t.machines)


# cutting table
def cut_shift_assignment(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cutting.cut_shift_assignment(t.cut_events, t.machines).drop("location")


def _classified(spark, tables_dir) -> DataFrame:
    """Classified cuts, checkpointed once per session and folder: four reports read them."""
    key = _key("cuts", spark, tables_dir)
    if key not in _PLANS:
        from millworks.session import cut_lineage
        t = _tables(spark, tables_dir)
        _PLANS[key] = cut_lineage(cutting.classify_cuts(cutting.cut_shift_assignment(t.cut_events, t.machines, copies=True)))
    return _PLANS[key]


def classify_cuts(spark, tables_dir) -> DataFrame:
    return _classified(spark, tables_dir).drop("operator", "event_ts", "length_ft")


def earned_minutes(spark, tables_dir) -> DataFrame:
    return cutting.earned_minutes(_classified(spark, tables_dir), _tables(spark, tables_dir).machines)


def operator_shift_summary(spark, tables_dir) -> DataFrame:
    return cutting.operator_shift_summary(earned_minutes(spark, tables_dir))


def cut_output_by_product_type(spark, tables_dir) -> DataFrame:
    """Cutting output by product type, from the table of typed events that it writes."""
    t = _tables(spark, tables_dir)
    events = cutting.events_with_product_type(cutting.cut_shift_assignment(t.cut_events, t.machines), t.cut_events, t.products, t.item_types)
    return cutting.cut_output_by_product_type(publish(events, table_io.scratch_location(spark, "typed_cut_events")))


def cutting_waste_by_machine(spark, tables_dir) -> DataFrame:
    """Carpet scrapped at the cutting tables, charged to the machine on which its operator last worked."""
    return cutting.cutting_waste_by_machine(_tables(spark, tables_dir).cut_events)


def cut_runs(spark, tables_dir) -> DataFrame:
    return cutting.cut_runs(_tables(spark, tables_dir).cut_events)


def operator_cut_gaps(spark, tables_dir) -> DataFrame:
    return cutting.operator_cut_gaps(_tables(spark, tables_dir).cut_events)


def daily_cuts_report(spark, tables_dir) -> DataFrame:
    """Run the daily cutting histories and return what each operator and their shift achieved."""
    return cutting.run_daily_cuts(earned_minutes(spark, tables_dir), _tables(spark, tables_dir).machines, table_io.scratch_location(spark, "daily_cuts"))


def shift_results_history(spark, tables_dir) -> DataFrame:
    """The history of shift results after all days at hand have been put into it."""
    results = cutting.shift_results(earned_minutes(spark, tables_dir), _tables(spark, tables_dir).machines)
    return replace_rows(results, table_io.scratch_location(spark, "shift_results"), cutting.SHIFT)[0]


# planner refresh and loads
def roll_activity_extract(spark, tables_dir, first_day: int = 45665) -> DataFrame:
    """What happened to rolls since a saved day, written as one table for each source."""
    t = _tables(spark, tables_dir)
    return roll_activity.extract_activity(spark, t.rolls, t.waste_log, t.cut_events, table_io.scratch_location(spark, "roll_activity"), first_day)


def finished_goods_plan_refresh(spark, tables_dir) -> DataFrame:
    """Run the whole planner refresh, which writes its tables, and return the planner orders written."""
    out = table_io.scratch_location(spark, "planner_refresh")
    refresh_finished_goods_plan(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/planner_orders")


ORDER_LINE_KEYS = ["ord_num", "ord_line"]
ORDER_LINE_ORDER = ["rev", "updated_at"]


def order_lines_upsert(spark, tables_dir) -> DataFrame:
    """Write the current order-line table, the newest revision of each line, and return it."""
    lines = _tables(spark, tables_dir).order_lines
    written, _ = table_io.upsert(spark, None, lines, ORDER_LINE_KEYS, ORDER_LINE_ORDER, table_io.scratch_location(spark, "order_lines"))
    return written


def order_lines_stream_merge(spark, tables_dir) -> DataFrame:
    """Order lines read as a stream and merged batch by batch into a current table (checkpointed)."""
    t = _tables(spark, tables_dir)
    base = table_io.scratch_location(spark, "order_lines_current")
    return streams.stream_merge(spark, schema=t.order_lines.schema, table_dir=f"{base}/table", checkpoint=f"{base}/_checkpoint",
                                keys=ORDER_LINE_KEYS, order=ORDER_LINE_ORDER, **streams.table_source(spark, t.path("order_lines")))


def waste_feed_stream_load(spark, tables_dir) -> DataFrame:
    """The waste feed read as a stream into a de-duplicated waste table with machine types."""
    t = _tables(spark, tables_dir)
    base = table_io.scratch_location(spark, "waste_feed")
    return streams.stream_waste_feed(spark, schema=t.waste_log.schema, machines=t.machines, table_dir=f"{base}/table",
                                     checkpoint=f"{base}/_checkpoint", **streams.table_source(spark, t.path("waste_log")))


def cut_events_daily_reload(spark, tables_dir) -> DataFrame:
    """All cut events loaded into a day-partitioned event table (whole days replaced on reload)."""
    e = cutting.unique_events(_tables(spark, tables_dir).cut_events).select(
        "event_id", "event_date", "event_ts", "machine_id", "code", "roll", "parent_roll", "operator", "length_ft", "location")
    path = table_io.scratch_location(spark, "cut_events")
    table_io.reload_partitions(e, path, "event_date")
    return spark.read.parquet(path).select(*e.columns)


def forecast_workbook_ingest(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    out = table_io.scratch_location(spark, "forecast")
    for name, rows in zip(("forecast", "quarantine"), files.ingest_forecast(t.forecast, t.products), strict=True):
        rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/forecast")
