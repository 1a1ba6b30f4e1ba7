"""Text predicates and transforms over answer columns.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen and are pushed towards the scan where Catalyst can.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of a high salary band: a band containing the first text, or whose
# lower-case form contains the second, counts as "above 16k a month".
HIGH_PAY_MARKERS = ("16.001",)
HIGH_PAY_MARKERS_LOWER = ("acima de",)

# Marker of a generative-AI answer that means "does not use it" (case- and
# accent-sensitive), and the two status labels it yields.
GENAI_NON_USE_MARKER = "Não utilizo"
GENAI_NON_USER = "Não usa"
GENAI_USER = "Usa IA"

# A multi-select answer is split at each comma together with the ASCII
# whitespace (tab, line feed, vertical tab, form feed, carriage return,
# space) after it.
CHOICE_DELIMITER = ",[\t\n\x0B\f\r ]*"

_SPACE = " "


def col_ref(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _as_col(c: Column | str) -> Column:
    return col_ref(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces (other whitespace is kept)."""
    return F.trim(_as_col(c), F.lit(_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty once outer spaces are removed."""
    c = _as_col(c)
    return c.isNotNull() & (strip_spaces(c) == F.lit(""))


def is_filled(c: Column | str) -> Column:
    """True for a value that is neither null nor blank."""
    c = _as_col(c)
    return c.isNotNull() & (strip_spaces(c) != F.lit(""))


def normal_form(c: Column | str) -> Column:
    """Outer spaces removed, then Unicode lower-case: folds spelling variants."""
    return F.lower(strip_spaces(c))


def contains_any(
    c: Column | str,
    markers: Iterable[str] = (),
    lower_markers: Iterable[str] = (),
) -> Column:
    """True if the value contains any marker; ``lower_markers`` match the lower-cased value.

    A null value gives null, so a filter on it drops the row and a ``count_if``
    leaves it out of the hits.
    """
    c = _as_col(c)
    tests = [c.contains(m) for m in markers]
    tests += [F.lower(c).contains(m) for m in lower_markers]
    if not tests:
        raise ValueError("contains_any needs at least one marker")
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_high_pay(
    band: Column | str = "salary_band",
    markers: Iterable[str] = HIGH_PAY_MARKERS,
    lower_markers: Iterable[str] = HIGH_PAY_MARKERS_LOWER,
) -> Column:
    """High-pay test on a salary band; null for a null band."""
    return contains_any(band, markers, lower_markers)


def genai_status(c: Column | str = "genai_usage", marker: str = GENAI_NON_USE_MARKER) -> Column:
    """'Não usa' when the answer holds the non-use marker, 'Usa IA' for any other
    non-null answer (blank included), null for null."""
    c = _as_col(c)
    return F.when(c.contains(marker), F.lit(GENAI_NON_USER)).when(c.isNotNull(), F.lit(GENAI_USER))


def choice_pieces(c: Column | str, delimiter: str = CHOICE_DELIMITER) -> Column:
    """Array of the pieces of a multi-select answer, each with outer spaces removed.

    Every piece is kept: '' pieces (from a trailing comma or an empty answer)
    and repeats. A null answer gives null.
    """
    return F.transform(F.split(_as_col(c), delimiter, -1), lambda x: strip_spaces(x))
