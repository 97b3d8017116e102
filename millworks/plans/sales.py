"""Sales reporting: daily net sales, rebate statements with customer totals, and the monthly budget."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millworks.functions.dates import from_day_number

TILE_SIZE = "0024"
# Fiscal periods 1..12 and their month names; periods 13 and 14 are closing adjustments.
PERIOD_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
                 "October", "November", "December"]


def daily_sales(current_lines: DataFrame) -> DataFrame:
    """Net sales by product category, salesperson and invoice day (priced invoice and credit lines)."""
    l = current_lines.where(F.col("doc_type").isin("SI", "CR") & F.col("invoice_day").isNotNull()
                            & F.col("price").isNotNull())
    cat = F.when(F.trim("size") == TILE_SIZE, "TILE").otherwise("BROADLOOM")
    return l.groupBy(cat.alias("category"), F.trim("salesperson").alias("salesperson"),
                     from_day_number("invoice_day").alias("invoice_date")).agg(
        F.sum(F.col("qty") * F.col("price")).alias("net_sales"))


def split_customer(col: str = "customer"):
    """Customer text 'NUMBER - NAME' split at the first ' - ' (no separator: all of it is the number)."""
    pos = F.instr(F.col(col), " - ")
    no = F.when(pos > 0, F.trim(F.substring(F.col(col), F.lit(1), pos - 1))).otherwise(F.trim(col))
    name = F.when(pos > 0, F.trim(F.expr(f"substring({col}, instr({col}, ' - ') + 3)")))
    return no, name


def rebate_statement(current_lines: DataFrame) -> DataFrame:
    """Rebate invoice lines per contract and customer, plus customer totals with a plain mean rate."""
    l = current_lines.where(F.col("doc_type").isin("SI", "CR") & F.col("rebate_contract").isNotNull())
    no, name = split_customer()
    sales = F.col("qty") * F.coalesce(F.col("price"), F.lit(0.0))
    d = l.select("rebate_contract", no.alias("customer_no"), name.alias("customer_name"), "invoice_no",
                 from_day_number("invoice_day").alias("invoice_date"), F.col("qty").alias("units"),
                 sales.alias("sales"), F.col("rebate_rate").alias("rate"), (sales * F.col("rebate_rate")).alias("accrual"))
    lines = d.select(F.lit("LINE").alias("row_type"), *d.columns)
    tot = d.groupBy("rebate_contract", "customer_no").agg(
        F.min("customer_name").alias("customer_name"), F.sum("units").alias("units"), F.sum("sales").alias("sales"),
        F.avg("rate").alias("rate"), F.sum("accrual").alias("accrual"))
    totals = tot.select(F.lit("TOTAL").alias("row_type"), "rebate_contract", "customer_no", "customer_name",
                        F.lit(None).cast("string").alias("invoice_no"), F.lit(None).cast("date").alias("invoice_date"),
                        "units", "sales", "rate", "accrual")
    return lines.unionByName(totals)


def monthly_budget(current_lines: DataFrame) -> DataFrame:
    """Budget rows per territory, fiscal year and period with typed net postings; periods named as months.

    Postings are invoice and credit lines; territory is the selling warehouse; the period is the
    calendar month of the invoice date. Periods 13 and 14 (year-end adjustments) are dropped.
    """
    l = current_lines.where(F.col("doc_type").isin("SI", "CR") & F.col("invoice_day").isNotNull())
    d = from_day_number("invoice_day")
    g = l.groupBy(F.trim("warehouse").alias("territory"), F.year(d).alias("fiscal_year"), F.month(d).alias("period")).agg(
        F.sum(F.col("qty") * F.coalesce(F.col("price"), F.lit(0.0))).cast("decimal(19,4)").alias("net_amount"),
        F.sum("qty").alias("units"))
    names = F.element_at(F.array(*[F.lit(m) for m in PERIOD_MONTHS]), F.col("period"))
    return g.where(F.col("period").between(1, 12)).select(
        "territory", "fiscal_year", "period", names.alias("month_name"), "net_amount", "units")


def territory_sales(current_lines: DataFrame) -> DataFrame:
    """Net sales per territory, the selling warehouse's number, and calendar month; null where it isn't a number."""
    lines = current_lines.where(F.col("doc_type").isin("SI", "CR") & F.col("invoice_day").isNotNull() & F.col("price").isNotNull())
    day, warehouse = from_day_number("invoice_day"), F.trim("warehouse")
    return lines.groupBy(F.when(warehouse.rlike("^[0-9]+$"), warehouse.try_cast("int")).alias("territory"), F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.sum(F.col("qty") * F.col("price")).alias("net_sales"))


def sales_against_budget(sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Net sales beside the budget for every month of each territory's years, with both so far and their ratio.

    ``sales`` and ``budget`` have the columns territory, year and month, and ``net_sales`` or ``budget``.
    """
    keys = ["territory", "year", "month"]
    both = sales.select(*keys, "net_sales", F.lit(0.0).alias("budget")).unionByName(budget.select(*keys, F.lit(0.0).alias("net_sales"), "budget"))
    months = [F.struct(F.lit(m).alias("month"), *[F.coalesce(F.sum(F.when(F.col("month") == m, F.col(c))), F.lit(0.0)).alias(c) for c in ("budget", "net_sales")])
              for m in range(1, 13)]
    rows = both.groupBy("territory", "year").agg(F.array(*months).alias("months"))

    def so_far(column: str, month):
        return F.aggregate(F.slice("months", 1, month), F.lit(0.0), lambda total, m: total + m[column])

    rows = rows.select("territory", "year", "months", F.inline("months"))
    rows = rows.withColumns({"budget_to_date": so_far("budget", F.col("month")), "sales_to_date": so_far("net_sales", F.col("month"))})
    attained = F.when(F.col("budget_to_date") >= 0.01, F.col("sales_to_date") / F.col("budget_to_date"))
    return rows.select(*keys, "budget", "net_sales", "budget_to_date", "sales_to_date", attained.alias("attainment"))
