"""Schema operators: lineage stamps, conformance to the unified schema, unions
and numeric coercion reports."""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.text import col_ref

EDITION_STAMP = "ano_pesquisa"
INGESTED_AT_STAMP = "data_ingestao_silver"

# The unified schema: one row per respondent and edition, in this column order.
UNIFIED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("respondent_id", "string"),
    ("age", "int"),
    ("gender", "string"),
    ("ethnicity", "string"),
    ("state", "string"),
    ("region", "string"),
    ("education", "string"),
    ("job_role", "string"),
    ("seniority", "string"),
    ("salary_band", "string"),
    ("work_model", "string"),
    ("genai_usage", "string"),
    ("languages", "string"),
    ("clouds", "string"),
    ("edition", "string"),
)
UNIFIED_NAMES: tuple[str, ...] = tuple(n for n, _ in UNIFIED_COLUMNS)

UNIFIED_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if t == "int" else T.StringType(), True) for n, t in UNIFIED_COLUMNS]
)


@dataclass(frozen=True)
class Target:
    """One unified column: its name, Spark type name and the source column
    that feeds it in one edition (None when that edition has none)."""

    name: str
    type_name: str
    source: str | None


def stamp_lineage(
    df: DataFrame,
    edition: str,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Set the edition label and the ingestion time.

    Same-named source columns are replaced in place; otherwise the two stamps
    are appended in that order. ``ingested_at`` pins the time (for reruns and
    tests); by default it is the query's current timestamp.
    """
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({EDITION_STAMP: F.lit(edition).cast("string"), INGESTED_AT_STAMP: ts})


def strict_cast(c: Column, type_name: str, what: str) -> Column:
    """Cast that fails the query, instead of giving null, when a non-null value
    does not fit the target type (whatever the session's ANSI setting)."""
    if type_name == "string":
        return c.cast("string")
    casted = c.try_cast(type_name)
    return F.when(
        c.isNotNull() & casted.isNull(),
        F.raise_error(F.concat(F.lit(f"value does not fit {type_name} in {what}: "), c.cast("string"))),
    ).otherwise(casted)


def conform_schema(
    df: DataFrame,
    targets: Sequence[Target],
    strict: bool = False,
    edition: str = "",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Select, rename, cast and order ``df``'s columns into the target schema.

    A target without source, or whose source is not a column of ``df``
    (exact, case-sensitive match), becomes a typed null; ``strict=True``
    raises for an absent source instead. Other columns are dropped;
    ``extra`` expressions are carried after the targets.
    """
    present = set(df.columns)
    out = []
    missing = []
    for t in targets:
        if t.source is not None and t.source in present:
            out.append(strict_cast(col_ref(t.source), t.type_name, f"{edition}.{t.source}").alias(t.name))
        else:
            if t.source is not None:
                missing.append(t.source)
            out.append(F.lit(None).cast(t.type_name).alias(t.name))
    if strict and missing:
        raise ValueError(f"edition {edition!r}: mapped source columns are absent: {missing}")
    return df.select(*out, *extra)


def union_editions(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack conformed editions by column name, keeping every row (bag union)."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_editions needs at least one frame")
    return functools.reduce(DataFrame.unionByName, frames)


# A value counts as an integer or as a decimal number by these patterns
# (\z, not $, so that a trailing line break makes a value non-numeric).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def coerce_numeric_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per string column: the numeric type the whole column could take.

    Values that are null or '' are ignored. 'bigint' when every other value is
    an optional sign and digits, else 'double' when every one is a decimal
    number, else 'string' (also when nothing is left). One aggregate pass over
    ``df`` computes the flags for all columns at once.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, coerced_type string")
    aggs = []
    for i, name in enumerate(columns):
        c = col_ref(name)
        considered = c.isNotNull() & (c != F.lit(""))
        aggs += [
            F.count_if(considered).alias(f"n{i}"),
            F.count_if(considered & ~c.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(considered & ~c.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
        ]
    flags = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(f"n{i}") == 0, F.lit("string"))
            .when(F.col(f"i{i}") == 0, F.lit("bigint"))
            .when(F.col(f"d{i}") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
            .alias("coerced_type"),
        )
        for i, name in enumerate(columns)
    ]
    return flags.select(F.inline(F.array(*per_column)))


def apply_numeric_coercion(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns named in ``types`` to their coerced type, in which '' is null, and decimal ones to double."""
    out = []
    for name in df.columns:
        t = types.get(name)
        c = col_ref(name)
        if isinstance(df.schema[name].dataType, T.DecimalType):
            out.append(c.cast("double").alias(name))
            continue
        if t in ("bigint", "double"):
            out.append(F.when(c == F.lit(""), F.lit(None)).otherwise(c).cast(t).alias(name))
        else:
            out.append(c)
    return df.select(*out)
