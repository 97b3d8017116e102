"""Derived inputs shared by many reports: planned SKUs, current order lines, normalized keys."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millworks.functions.keys import SKU, is_blank, normalize_key
from millworks.operators.windows import latest_per_key

HOUSE_ACCOUNT = "C00077 - HOUSE ACCOUNT INTERCOMPANY"


def normalize_sku(df: DataFrame) -> DataFrame:
    """SKU columns with null as "", trimmed, one trailing ".0" dropped."""
    return df.withColumns({c: normalize_key(c) for c in SKU})


def trim_sku(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.trim(F.col(c)) for c in SKU})


def planned_skus(products: DataFrame) -> DataFrame:
    """One row per planned SKU (non-blank planning_group), from its non-OBSOLETE row with the smallest item_no.

    A ``min_by`` aggregate keeps it one partial-aggregated shuffle on the SKU key.
    """
    cols = ["item_no", "planning_group", "color_group", "override_style", "greige_style", "style_name",
            "color_name", "roll_size", "face_wt", "width_in", "machine_id", "status", "spec_status"]
    p = normalize_sku(products).where(~is_blank("planning_group"))
    return p.groupBy(*SKU).agg(
        F.min_by(F.struct(*cols), F.struct((F.col("status") == "OBSOLETE").alias("o"), F.col("item_no"))).alias("r")
    ).select(*SKU, *[F.col("r")[c].alias(c) for c in cols])


def current_order_lines(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Per (ord_num, ord_line) the row with the highest rev, then the latest updated_at.

    Only the named ``columns`` are read and carried beside the key (all, if none is named).
    """
    return latest_per_key(order_lines, ["ord_num", "ord_line"], [F.col("rev"), F.col("updated_at")], columns)


def first_product_by(products: DataFrame, keys: list[str], take: list[str], where=None) -> DataFrame:
    """Per trimmed ``keys``, the products row with the smallest item_no."""
    p = products.withColumns({k: F.trim(F.col(k)) for k in keys})
    if where is not None:
        p = p.where(where)
    return p.groupBy(*keys).agg(F.min_by(F.struct(*take), F.col("item_no")).alias("r")).select(
        *keys, *[F.col("r")[c].alias(c) for c in take])
