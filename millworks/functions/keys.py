"""Text-key cleanup.

Keys are text with significant leading zeros ("00310", "08"). Extracts pad them with blanks,
and spreadsheets turn numeric-looking keys into "123.0".
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A SKU is (style, color, size, back); a yarn is (yarn_type, yarn_color).
SKU = ["style", "color", "size", "back"]
YARN = ["yarn_type", "yarn_color"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: str | Column) -> Column:
    """Trim blanks; null stays null."""
    return F.trim(_col(c))


def normalize_key(c: str | Column) -> Column:
    """Null to "", trim, drop one trailing ".0"; leading zeros and case are kept."""
    return F.regexp_replace(F.trim(F.coalesce(_col(c), F.lit(""))), r"\.0$", "")


def is_blank(c: str | Column) -> Column:
    """True for null or all-blank text."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when blank."""
    return F.nullif(F.trim(_col(c)), F.lit(""))
