"""Planner refresh job: runs the finished-goods planner from raw extracts and writes its tables.

Steps run in order; a failed step is recorded and the job carries on with the next, then fails
at the end if any step failed. Inputs are checked for required columns before anything is read.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.functions.keys import SKU
from millworks.plans import planning as fg
from millworks.plans import yarn as yp
from millworks.sources.tables import MillTables
from millworks.sources.versions import publish

REQUIRED = {
    "products": [*SKU, "item_no", "planning_group", "color_group", "override_style", "roll_size", "face_wt",
                 "machine_id", "status", "spec_status"],
    "forecast": [*SKU, *fg.FC_COLS],
    "rolls": [*SKU, "roll_id", "roll_no", "status", "quality", "lost", "bal_feet", "ord_num", "ord_line", "warehouse"],
    "order_lines": [*SKU, "ord_num", "ord_line", "rev", "updated_at", "doc_type", "status", "cancelled", "qty", "shipped",
                    "allocated", "uom", "prod_order", "asg_qty", "promise_day"],
    "work_orders": [*SKU, "wo_no", "seq", "process", "status", "active", "qty_ordered", "qty_done", "promise_day", "order_day"],
    "machines": ["machine_id", "description"],
}


class StepFailed(RuntimeError):
    pass


def validate(tables: MillTables) -> None:
    for name, cols in REQUIRED.items():
        missing = [c for c in cols if c not in tables[name].columns]
        if missing:
            raise ValueError(f"{name} lacks required columns: {missing}")


def refresh_finished_goods_plan(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write position, adjusted weekly balances, planner orders and the yarn-demand hand-off to ``out_dir``."""
    tables = MillTables(spark, tables_dir)
    plan = fg.FinishedGoodsPlan(tables)
    out = out_dir.rstrip("/")

    def balances():
        b = plan.adjusted.select(*SKU, *fg.GROUP, F.posexplode("balance").alias("p", "balance"))
        return b.select(*SKU, *fg.GROUP, (F.col("p") + 1).alias("week"), "balance")

    steps: list[tuple[str, Callable[[], None]]] = [
        ("validate required input columns", lambda: validate(tables)),
        ("write inventory position", lambda: plan.position.write.mode("overwrite").parquet(f"{out}/inventory_position")),
        ("write adjusted weekly balances", lambda: balances().write.mode("overwrite").parquet(f"{out}/weekly_balances")),
        ("write planner orders", lambda: plan.orders.write.mode("overwrite").parquet(f"{out}/planner_orders")),
        ("write yarn demand hand-off", lambda: yp.YarnPlan(plan).demand.write.mode("overwrite").parquet(f"{out}/yarn_demand")),
    ]
    status: dict[str, str] = {}
    for name, step in steps:
        try:
            step()
            status[name] = "ok"
        except Exception as exc:
            status[name] = f"failed: {type(exc).__name__}: {exc}"
    failed = [k for k, v in status.items() if v != "ok"]
    if failed:
        raise StepFailed(f"planner refresh failed in {failed}: {status}")
    return status


def refresh_yarn_plan(plan: yp.YarnPlan, out_dir: str) -> DataFrame:
    """Write the yarn lot ledger, the weekly balance and the recommended yarn orders; return the orders as written."""
    publish(yp.yarn_lot_ledger(plan.t.yarn_ledger, plan.bom), f"{out_dir}/lot_ledger")
    balance = publish(plan.balance, f"{out_dir}/weekly_balance")
    return publish(yp.yarn_order_recommendations(yp.group_balance(balance, plan.horizon)), f"{out_dir}/orders")
