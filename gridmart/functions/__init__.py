"""Column builders used by every job."""

from gridmart.functions.columns import (
    era_of,
    era_or_fail,
    in_box,
    in_month,
    is_fill,
    is_negative_zero,
    is_number,
    is_valid,
    same_value,
    target_month,
    timestamp_text,
    valid_or_null,
    wind_direction,
    wind_speed,
)

__all__ = [
    "era_of",
    "era_or_fail",
    "in_box",
    "in_month",
    "is_fill",
    "is_negative_zero",
    "is_number",
    "is_valid",
    "same_value",
    "target_month",
    "timestamp_text",
    "valid_or_null",
    "wind_direction",
    "wind_speed",
]
