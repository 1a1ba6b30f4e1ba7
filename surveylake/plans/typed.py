"""Exports with numbers as numbers, for tools that don't read them from text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.text import col_ref
from surveylake.operators.schema import EDITION_STAMP, apply_numeric_coercion, coerce_numeric_types, union_editions
from surveylake.plans.concurrency import run_concurrently
from surveylake.sources.parquet import parquet_scan, parquet_sink

#: Columns that identify rows and editions; they stay text even if they look like numbers.
KEY_COLUMNS = ("id", "p0_a_token", "respondent_token", EDITION_STAMP)


def numeric_types(table: DataFrame) -> dict[str, str]:
    """The text columns that hold only numbers, each with the type that holds all of them."""
    text = [f.name for f in table.schema if isinstance(f.dataType, T.StringType) and f.name not in KEY_COLUMNS]
    # One row per column.
    types = {r.column_name: r.coerced_type for r in coerce_numeric_types(table, text).collect() if r.coerced_type != "string"}
    whole = [c for c, t in types.items() if t == "bigint"]
    if whole:
        too_large = table.agg(*[F.count_if((col_ref(c) != "") & col_ref(c).try_cast("bigint").isNull()) for c in whole]).first()
        types |= {c: "double" for c, n in zip(whole, too_large, strict=True) if n}
    return types


def column_summary(edition: str, table: DataFrame) -> DataFrame:
    """One row per column: its type, the rows that fill it and, for numbers, the lowest, highest and mean."""
    measures, cells = [], []
    for i, f in enumerate(table.schema):
        c = col_ref(f.name)
        number = c.cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
        measures += [F.count(c).alias(f"n{i}"), F.min(number).alias(f"l{i}"), F.max(number).alias(f"h{i}"), F.avg(number).alias(f"m{i}")]
        named = {"edition": F.lit(edition), "column_name": F.lit(f.name), "data_type": F.lit(f.dataType.simpleString())}
        named |= {"filled": F.col(f"n{i}"), "lowest": F.col(f"l{i}"), "highest": F.col(f"h{i}"), "mean": F.col(f"m{i}")}
        cells.append(F.struct(*[v.alias(k) for k, v in named.items()]))
    return table.agg(*measures).select(F.inline(F.array(*cells)))


def write_typed(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Writes each edition's table below ``root`` with its numbers as numbers, and summarises the written columns.

    All rows stay. In a converted column '' is null.
    """

    def write(edition: str) -> DataFrame:
        table, path = tables[edition], f"{root}/{edition}"
        parquet_sink(apply_numeric_coercion(table, numeric_types(table)), path)
        return column_summary(edition, parquet_scan(table.sparkSession, path))

    return union_editions(run_concurrently(write, list(tables)))
