"""Column expressions shared by the operators. All are built-in Spark functions, so they stay inside codegen."""

from stockyard.functions.scalars import (
    feed_timestamp, first_year, json_double, json_is_object, json_long_rounded, json_present, json_text,
    json_array_size, nan_to_null, not_missing, period_end, safe_gt, utc_date, parse_json,
)

__all__ = [
    "feed_timestamp", "first_year", "json_double", "json_is_object", "json_long_rounded", "json_present",
    "json_array_size", "json_text", "nan_to_null", "not_missing", "period_end", "safe_gt", "utc_date", "parse_json",
]
