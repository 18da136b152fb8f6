"""Column expressions shared by the jobs (dates, whole numbers, clamping)."""

from dailydiff.functions.values import (
    readable_date,
    parse_date_strict,
    whole_number_text_ok,
    whole_number_value,
    whole_number_or_fail,
    non_negative_delta,
    week_start,
    DEFAULT_START,
)

__all__ = [
    "readable_date",
    "parse_date_strict",
    "whole_number_text_ok",
    "whole_number_value",
    "whole_number_or_fail",
    "non_negative_delta",
    "week_start",
    "DEFAULT_START",
]
