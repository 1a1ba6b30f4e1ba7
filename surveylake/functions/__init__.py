"""Column expressions shared by the operators and analyses."""

from surveylake.functions.text import (
    col_ref,
    strip_spaces,
    is_blank,
    is_filled,
    normal_form,
    contains_any,
    is_high_pay,
    genai_status,
    choice_pieces,
    HIGH_PAY_MARKERS,
    HIGH_PAY_MARKERS_LOWER,
    GENAI_NON_USE_MARKER,
)
from surveylake.functions.format import format_percent, format_count, share_label
from surveylake.functions.time import hour_of, parse_submission_time, seconds_between

__all__ = [
    "col_ref",
    "strip_spaces",
    "is_blank",
    "is_filled",
    "normal_form",
    "contains_any",
    "is_high_pay",
    "genai_status",
    "choice_pieces",
    "HIGH_PAY_MARKERS",
    "HIGH_PAY_MARKERS_LOWER",
    "GENAI_NON_USE_MARKER",
    "format_percent",
    "format_count",
    "share_label",
    "parse_submission_time",
    "hour_of",
    "seconds_between",
]
