"""Scalar column expressions: text parsing, calendar parts and name sanitising."""

from gridlens.functions.calendar import (
    hour_of,
    hours_in_year,
    micros_between,
    month_of,
    month_start,
    year_of,
    year_start,
)
from gridlens.functions.text import (
    is_blank,
    is_decimal_text,
    is_utc_time_text,
    parse_date_text,
    parse_measure,
    parse_utc_time,
    sanitize_name,
    sanitized_names,
    strip_space,
)

__all__ = [
    "hour_of",
    "hours_in_year",
    "is_blank",
    "is_decimal_text",
    "is_utc_time_text",
    "micros_between",
    "month_of",
    "month_start",
    "parse_date_text",
    "parse_measure",
    "parse_utc_time",
    "sanitize_name",
    "sanitized_names",
    "strip_space",
    "year_of",
    "year_start",
]
