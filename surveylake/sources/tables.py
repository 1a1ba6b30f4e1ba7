"""Readers for the survey's source tables and its configuration tables.

The edition manifest and the column map are configuration: one row per
edition and one per (edition, unified column). Their size is fixed by the
questionnaire, not by the number of respondents, so they are read to the
driver to build the plan (a projection per edition). Answer tables are only
ever read as DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from surveylake.operators.schema import UNIFIED_COLUMNS, Target


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return root.rstrip("/") + "/" + name + ".parquet"


# Declared schemas of the configuration tables and the answer log: reading
# with them skips the footer-reading job that schema inference would run.
MANIFEST_SCHEMA = "edition string, source_table string, header_style string, field_opened date, field_closed date"
COLUMN_MAP_SCHEMA = (
    "edition string, source_column string, target_column string, target_position int, target_type string"
)
QUESTIONS_SCHEMA = "question_code string, label string, kind string, options array<string>, position int"


def read_table(spark: SparkSession, root: str, name: str, schema: str | T.StructType | None = None) -> DataFrame:
    """A Parquet table of the source folder, with its stored schema or ``schema`` when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


# Formats an edition export may be stored in; CSV is read with inferred types or as plain text.
PARQUET, CSV, CSV_TEXT = "parquet", "csv", "csv_text"


def read_export(spark: SparkSession, root: str, name: str, source_format: str = PARQUET) -> DataFrame:
    """An edition export: ``<root>/<name>.parquet``, or for CSV the file or
    folder of files ``<root>/<name>`` read as the survey tool writes them."""
    if source_format == PARQUET:
        return read_table(spark, root, name)
    if source_format in (CSV, CSV_TEXT):
        from surveylake.sources.csv import csv_scan

        return csv_scan(spark, root.rstrip("/") + "/" + name, infer_types=source_format == CSV)
    raise ValueError(f"unknown export format {source_format!r}; expected 'parquet', 'csv' or 'csv_text'")


@dataclass(frozen=True)
class Edition:
    """One survey edition: its label, where its export lives and how its header is written."""

    edition: str
    source_table: str
    header_style: str
    field_opened: object = None
    field_closed: object = None


def read_manifest(spark: SparkSession, root: str, name: str = "edition_manifest") -> list[Edition]:
    """The editions listed in the manifest, ordered by label."""
    df = read_table(spark, root, name, MANIFEST_SCHEMA).select(
        "edition", "source_table", "header_style", "field_opened", "field_closed"
    )
    rows = df.collect()
    return sorted(
        (Edition(r.edition, r.source_table, r.header_style, r.field_opened, r.field_closed) for r in rows),
        key=lambda e: e.edition,
    )


def read_column_map(
    spark: SparkSession,
    root: str,
    name: str = "column_map",
    targets: Sequence[tuple[str, str]] = UNIFIED_COLUMNS,
) -> dict[str, list[Target]]:
    """Per edition, the unified columns in order with the source column feeding each.

    A target without a map row for an edition gets ``source=None``. When several
    rows name the same target for one edition, the first in source order wins.
    """
    df = read_table(spark, root, name, COLUMN_MAP_SCHEMA).select("edition", "source_column", "target_column", "target_type")
    rows = df.collect()
    by_edition: dict[str, dict[str, tuple[str, str]]] = {}
    for r in rows:
        by_edition.setdefault(r.edition, {}).setdefault(r.target_column, (r.source_column, r.target_type))
    out: dict[str, list[Target]] = {}
    for edition, entries in by_edition.items():
        out[edition] = [
            Target(t, entries.get(t, (None, ty))[1] or ty, entries.get(t, (None, ty))[0]) for t, ty in targets
        ]
    return out


def targets_for(column_map: dict[str, list[Target]], edition: str) -> list[Target]:
    """The edition's targets; an edition absent from the map gets all-null targets."""
    return column_map.get(edition) or [Target(t, ty, None) for t, ty in UNIFIED_COLUMNS]
