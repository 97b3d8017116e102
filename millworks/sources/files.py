"""File sources and sinks: landed feeds that may be absent, CSV export with a fallback path, JDBC reads, and a
validated forecast-workbook ingest."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millworks.functions.keys import SKU, normalize_key
from millworks.sources.table_io import path_exists


def read_landed(spark: SparkSession, path: str, schema: str | T.StructType, kind: str = "json", **options) -> DataFrame:
    """Files that another system has landed at ``path``, read by a declared schema; an empty table if there are none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(kind).options(**options).load(path)


#: As spreadsheets read and write it: a first row of names, and a quote within quotes doubled.
SHEET = {"header": True, "escape": '"'}


def export_csv(df: DataFrame, path: str, fallback: bool = True) -> str:
    """Overwrite a CSV for spreadsheets at ``path``; on failure write beside it under a timestamped name."""
    try:
        df.write.mode("overwrite").options(**SHEET).csv(path)
        return path
    except Exception:
        if not fallback:
            raise
        alt = f"{path.rstrip('/')}_{dt.datetime.now():%Y%m%d_%H%M%S}"
        df.write.mode("overwrite").options(**SHEET).csv(alt)
        return alt


def read_sql(spark: SparkSession, url: str, query: str, properties: dict | None = None,
             partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
             num_partitions: int = 8) -> DataFrame:
    """A database query as a table, read in parallel ranges of ``partition_column`` when given."""
    r = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        r = (r.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
             .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", num_partitions))
    else:
        r = r.option("query", query)
    return r.load()


WEEK_COLUMNS = [f"fc_w{w:02d}" for w in range(1, 21)]


def ingest_forecast(forecast: DataFrame, products: DataFrame, weeks: int = 20) -> tuple[DataFrame, DataFrame]:
    """Validate the forecast workbook and turn its week columns into long rows.

    Returns (long forecast per normalized SKU and week, quarantined rows with unknown SKUs and
    their raw keys). Fails before reading when a key or week column is missing.
    """
    cols = [f"fc_w{w:02d}" for w in range(1, weeks + 1)]
    missing = [c for c in [*SKU, *cols] if c not in forecast.columns]
    if missing:
        raise ValueError(f"forecast workbook lacks required columns: {missing}")
    f = forecast.select(*[F.col(c).alias(f"raw_{c}") for c in SKU], *[normalize_key(c).alias(c) for c in SKU], *cols)
    known = products.select(*[normalize_key(c).alias(c) for c in SKU]).distinct()
    good = f.join(known, SKU, "left_semi")
    quarantine = f.join(known, SKU, "left_anti").select(*[f"raw_{c}" for c in SKU], *SKU, *cols)
    tot = good.groupBy(*SKU).agg(*[F.sum(c).alias(c) for c in cols])
    long = tot.select(*SKU, F.inline(F.arrays_zip(F.sequence(F.lit(1), F.lit(weeks)).alias("week"),
                                                  F.array(*cols).alias("forecast_sy"))))
    return long, quarantine
