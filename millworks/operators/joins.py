"""Join operators: joins where null matches null, band lookups, override keys, alias expansion and match audits.

All are equi-joins or equi-joins with a residual predicate, so Catalyst and adaptive execution
choose the algorithm at run time (broadcast only when the measured side is small).
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; output keeps one copy of each key."""
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("full", "full_outer", "outer", "right"):
        out = out.withColumns({k: F.coalesce(F.col(k), F.col(f"__r_{k}")) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])


def band_lookup(value: Column, bands: Sequence[tuple[float, float, Column]]) -> Column:
    """The result of the first band ``(low, high, result)`` that holds ``value``, else of the last band."""
    out = bands[-1][2]
    for low, high, result in reversed(bands):
        out = F.when(value.between(low, high), result).otherwise(out)
    return out


def override_key(key: str, override: str) -> Column:
    """The override key when it is not blank, else the key."""
    return F.coalesce(F.nullif(F.trim(F.col(override)), F.lit("")), F.col(key))


def expand_aliases(df: DataFrame, key: str, alias_cols: Sequence[str]) -> DataFrame:
    """(key, alias) pairs: each key maps to itself and to its distinct non-blank aliases."""
    base = df.select(F.trim(F.col(key)).alias(key))
    parts = [base.select(key, F.col(key).alias("alias"))]
    for a in alias_cols:
        parts.append(df.select(F.trim(F.col(key)).alias(key), F.nullif(F.trim(F.col(a)), F.lit("")).alias("alias"))
                     .where(F.col("alias").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().withColumn("self", F.col("alias") == F.col(key))


def attach_scalar(df: DataFrame, table: DataFrame, *aggregates: Column) -> DataFrame:
    """Put aggregates of a whole table, which are one row, on every row of ``df``."""
    return df.crossJoin(F.broadcast(table.agg(*aggregates)))


def match_audit(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct left keys with ``matched`` and the matched/unmatched counts on every row."""
    marks = right.select(*keys).distinct().withColumn("__m", F.lit(True))
    k = left.select(*keys).distinct().join(marks, list(keys), "left").select(
        *keys, F.coalesce(F.col("__m"), F.lit(False)).alias("matched"))
    return attach_scalar(k, k, F.count_if(F.col("matched")).alias("n_matched"), F.count_if(~F.col("matched")).alias("n_unmatched"))
