"""Window operators, all partitioned by a key (never a single global partition)."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millworks.operators.joins import join_null_safe


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], take: Sequence[str] = ()) -> DataFrame:
    """One row per key: the highest by ``order``, with the columns ``take`` (all, if none is named)."""
    rest = [c for c in take or df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("__r")).select(
        *keys, *[F.col("__r")[c].alias(c) for c in rest])


def rows_at_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """All rows equal to their key's maximum of ``col`` (ties kept)."""
    mx = df.groupBy(*keys).agg(F.max(col).alias("__max"))
    return df.join(mx, list(keys), "inner").where(F.col(col) == F.col("__max")).drop("__max")


def cumulative(arr: Column) -> Column:
    """Running sums of an array column (element i = sum of elements 1..i)."""
    return F.transform(arr, lambda x, i: F.aggregate(F.slice(arr, 1, i + 1), F.lit(0.0), lambda a, y: a + y))


def suffix_max(arr: Column) -> Column:
    """Element i = max of elements i..n."""
    return F.transform(arr, lambda x, i: F.array_max(F.slice(arr, i + 1, F.size(arr))))


def last_known(df: DataFrame, by: Sequence[str], day: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Each row gets as ``out`` the last ``value`` that isn't null among the earlier rows of its ``by`` group.

    Rows are put in order within one ``day`` only. The value known at a day's start comes from a table with one row per
    group and day, so a group with very many rows is spread over its days.
    """
    today = Window.partitionBy(*by, day).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(*by, day).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("__last"))
    days = days.withColumn("__before", F.last("__last", ignorenulls=True).over(before)).drop("__last")
    rows = join_null_safe(df.withColumn("__today", F.last(value, ignorenulls=True).over(today)), days, [*by, day])
    return rows.withColumn(out, F.coalesce("__today", "__before")).drop("__today", "__before")
