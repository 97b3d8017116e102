"""Each report with reference SQL equals the DuckDB result over the same extracts."""
import os

import duckdb
import pytest

from millworks import catalog
from millworks.plans import reference_sql

from compare import assert_same_rows, rows_of_pandas, rows_of_spark

TABLES = ["products", "forecast", "rolls", "order_lines", "work_orders", "yarn_bom", "yarn_specs", "yarn_ledger",
          "machines", "pay_lines", "waste_log", "cut_events"]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    folder = os.path.join(data_dir, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(name, spark, duck, data_dir):
    df = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.01"))
    expected = duck.execute(reference_sql.sql(name)).df()
    cols = df.columns
    assert sorted(cols) == sorted(expected.columns), f"columns differ: {cols} vs {list(expected.columns)}"
    assert_same_rows(rows_of_spark(df, cols), rows_of_pandas(expected, cols), cols)
