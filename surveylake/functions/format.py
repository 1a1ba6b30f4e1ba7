"""Chart labels for report values.

``format_number`` rounds the exact binary value half to even, as the labels
require; the decimal point is then swapped for a comma and grouping is
dropped (percentages) or shown with dots (counts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shares below this percentage get an empty label on stacked charts.
SHARE_LABEL_MIN_PCT = 6.0


def format_percent(v: Column, decimals: int = 1) -> Column:
    """28.571 -> '28,6%': decimal comma, no grouping, a trailing '%'."""
    return F.concat(F.translate(F.format_number(v, decimals), ".,", ","), F.lit("%"))


def format_count(v: Column) -> Column:
    """1234567.5 -> '1.234.568': rounded to an integer, dots between thousands."""
    return F.translate(F.format_number(v, 0), ",", ".")


def share_label(pct: Column, min_pct: float = SHARE_LABEL_MIN_PCT) -> Column:
    """Whole-percent label ('12%') when the unrounded share is at least ``min_pct``, else ''."""
    return F.when(pct >= F.lit(min_pct), format_percent(pct, 0)).otherwise(F.lit(""))
