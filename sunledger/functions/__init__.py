"""Column-level building blocks: time parsing, status labels, the power model."""

from sunledger.functions.columns import (
    is_missing_text,
    nan_to_null,
    parse_reading_time,
    ratio,
    reading_status,
    round_half_up,
    text_to_double,
    unit_output,
)

__all__ = [
    "is_missing_text",
    "nan_to_null",
    "parse_reading_time",
    "ratio",
    "reading_status",
    "round_half_up",
    "text_to_double",
    "unit_output",
]
