"""Tables that are replaced as a whole. Each write is a new version in the table's folder, and readers take the newest
finished one, so they never meet half a write. One job at a time may write to a table; old versions stay."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.sources.table_io import list_dirs, path_exists


def latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest finished version of the table in ``folder``, or None before the first."""
    for name in reversed(_versions(spark, folder)):
        if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{name}")
    return None


def publish(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as the next version and return it as written. It may be derived from earlier versions."""
    spark = table.sparkSession
    number = max((int(n[2:]) for n in _versions(spark, folder)), default=0) + 1
    table.write.parquet(f"{folder}/v={number:09d}")
    return spark.read.parquet(f"{folder}/v={number:09d}")


def replace_rows(rows: DataFrame, folder: str, keys: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Put ``rows`` into the table in ``folder``, in place of those with the same ``keys`` (unique and never null).

    Returns the new version and how many rows are new and how many have changed. The same rows again change nothing.
    """
    old = latest(rows.sparkSession, folder)
    if old is None:
        table = publish(rows, folder)
        return table, {"new": table.count(), "updated": 0}
    table = publish(old.join(rows.select(*keys), list(keys), "left_anti").select(*old.columns).unionByName(rows), folder)
    before = old.select(*keys, F.struct(*old.columns).alias("__before"))
    counts = table.select(*keys, F.struct(*old.columns).alias("__after")).join(before, list(keys), "left").agg(
        F.count_if(F.col("__before").isNull()).alias("new"), F.count_if(F.col("__before") != F.col("__after")).alias("updated")).first()
    return table, counts.asDict()


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_dirs(spark, folder) if n.startswith("v=")]
