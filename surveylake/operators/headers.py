"""Header cleaning for raw edition exports.

Header names are schema metadata: cleaning computes a new name list on the
driver from ``df.columns`` and applies it with one positional ``toDF``, so the
rows never leave the executors.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

_NOT_ALNUM = re.compile(r"[^A-Za-z0-9]+")

PLAIN = "plain"
TUPLE = "tuple"


def clean_name(raw: str) -> str:
    """Each run of characters other than ASCII letters and digits becomes one
    '_', the result is lower-cased and stripped of outer '_'.

    Accented letters are not transliterated: 'Você' becomes 'voc'. A header
    without any ASCII letter or digit becomes the empty name.
    """
    return _NOT_ALNUM.sub("_", str(raw)).lower().strip("_")


def tuple_header_text(raw: str) -> str:
    """The second item of a header written as a Python tuple literal of two or
    more items, as text; otherwise, or when it does not parse, the whole header."""
    try:
        parsed = ast.literal_eval(raw)
    except Exception:
        return raw
    if isinstance(parsed, tuple) and len(parsed) >= 2:
        return str(parsed[1])
    return raw


def dedupe_names(names: Sequence[str]) -> list[str]:
    """Make names unique, left to right.

    The first use of a name keeps it. A name already taken becomes ``name_j``,
    with ``j`` the smallest free number not below the count of earlier columns
    that had that name (at least 1), so a generated suffix never collides.
    """
    taken: set[str] = set()
    seen: dict[str, int] = {}
    out: list[str] = []
    for name in names:
        earlier = seen.get(name, 0)
        if name in taken:
            j = max(earlier, 1)
            while f"{name}_{j}" in taken:
                j += 1
            new = f"{name}_{j}"
        else:
            new = name
        seen[name] = earlier + 1
        taken.add(new)
        out.append(new)
    return out


def cleaned_names(raw_headers: Sequence[str], style: str = PLAIN) -> list[str]:
    """Cleaned, unique names for a header row in the given style ('plain' or 'tuple')."""
    if style not in (PLAIN, TUPLE):
        raise ValueError(f"unknown header style {style!r}; expected 'plain' or 'tuple'")
    texts = [tuple_header_text(h) if style == TUPLE else h for h in raw_headers]
    return dedupe_names([clean_name(t) for t in texts])


def normalize_headers(df: DataFrame, style: str = PLAIN) -> DataFrame:
    """Rename every column of ``df`` to its cleaned, unique name (by position)."""
    return df.toDF(*cleaned_names(df.columns, style))
