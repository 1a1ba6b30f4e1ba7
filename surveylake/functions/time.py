"""Time expressions that do not depend on the session time zone where it matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the submission time written by the survey tool, as patterns
# whose groups are (year, month, day, hour, minute[, second]).
SUBMISSION_TIME_LAYOUTS = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z", (1, 2, 3, 4, 5, 6)),
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z", (3, 2, 1, 4, 5, None)),
)


def parse_submission_time(c: Column) -> Column:
    """Text submission time as a timestamp without time zone; null when null,
    in no known layout, or not a real date and time.

    The fields are taken from the text and assembled as they are, so the
    result (and the calendar day of it) never depends on the session time zone.
    """
    parsed = []
    for pattern, groups in SUBMISSION_TIME_LAYOUTS:
        part = [F.regexp_extract(c, pattern, g).try_cast("int") if g else F.lit(0) for g in groups]
        second = part[5]
        ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], second.cast("decimal(16,6)"))
        parsed.append(F.when(c.rlike(pattern) & (second < F.lit(60)), ts))
    return F.coalesce(*parsed)


def hour_of(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)
