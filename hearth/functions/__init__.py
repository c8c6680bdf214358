"""Column expressions shared by the operators.

Every function here maps Columns to a Column and stays inside Spark's
generated code: no Python UDFs.
"""

from hearth.functions.columns import (
    band_label,
    band_order,
    code_prefix,
    flag_to_int,
    haversine_km,
    is_missing,
    month_file_month,
    month_file_reason,
    month_start,
    nan_to_null,
    nearest_point_km,
    number_label,
    recode_by_priority,
    safe_name,
    to_number,
)

__all__ = [
    "band_label",
    "band_order",
    "code_prefix",
    "flag_to_int",
    "haversine_km",
    "is_missing",
    "month_file_month",
    "month_file_reason",
    "month_start",
    "nan_to_null",
    "nearest_point_km",
    "number_label",
    "recode_by_priority",
    "safe_name",
    "to_number",
]
