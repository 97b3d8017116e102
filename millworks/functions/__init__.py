"""Column expressions shared by every report: key cleanup, mill dates and unit conversions.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""
from millworks.functions.keys import SKU, YARN, blank_to_null, is_blank, normalize_key, trim_key
from millworks.functions.dates import (
    EPOCH_M,
    EPOCH_PY,
    day_number,
    from_day_number,
    from_hhmmss,
    next_workday,
    parse_mmddyy,
    parse_yyyymmdd,
    plan_week,
    position_to_week,
    week_ending_saturday,
    week_of_year,
    week_start,
    week_to_date,
    weeks_out,
)
from millworks.functions.units import lf_to_lbs, lf_to_sy, safe_div, sy_to_lf

__all__ = [
    "SKU", "YARN", "blank_to_null", "is_blank", "normalize_key", "trim_key",
    "EPOCH_M", "EPOCH_PY", "day_number", "from_day_number", "from_hhmmss", "next_workday",
    "parse_mmddyy", "parse_yyyymmdd", "plan_week", "position_to_week", "week_ending_saturday",
    "week_of_year", "week_start", "week_to_date", "weeks_out",
    "lf_to_lbs", "lf_to_sy", "safe_div", "sy_to_lf",
]
