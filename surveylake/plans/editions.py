"""Landing and harmonising survey editions.

* ``ingest_editions``: each edition export listed in the manifest becomes a
  cleaned table (headers cleaned in the edition's style, edition and ingestion
  time stamped), one Parquet table per edition.
* ``harmonize_editions``: every cleaned edition is projected onto the unified
  schema with the column map, the editions are stacked and written
  partitioned by edition.
* ``unified_view``: the same unified rows, computed lazily from the exports,
  for analyses that need no written copy. Its edition column is a literal per
  union branch, so an edition filter removes whole branches at planning time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.operators.headers import cleaned_names
from surveylake.plans.concurrency import run_concurrently
from surveylake.operators.schema import (
    EDITION_STAMP,
    INGESTED_AT_STAMP,
    UNIFIED_NAMES,
    UNIFIED_SCHEMA,
    conform_schema,
    stamp_lineage,
    union_editions,
)
from surveylake.sources.parquet import parquet_scan, parquet_sink, partitioned_scan, partitioned_sink
from surveylake.sources.tables import CSV_TEXT, PARQUET, Edition, read_column_map, read_export, read_manifest, targets_for

CLEANED_COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("edition", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("raw_header", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def clean_edition(
    raw: DataFrame,
    edition: str,
    header_style: str,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Cleaned table of one edition: every row and value kept, headers cleaned,
    lineage stamped."""
    return stamp_lineage(raw.toDF(*cleaned_names(raw.columns, header_style)), edition, ingested_at)


def cleaned_column_list(raw_headers: Sequence[str], header_style: str) -> list[tuple[str | None, str]]:
    """(raw header, cleaned name) per column of the cleaned table, stamps included."""
    names = cleaned_names(raw_headers, header_style)
    out: list[tuple[str | None, str]] = list(zip(raw_headers, names))
    for stamp in (EDITION_STAMP, INGESTED_AT_STAMP):
        if stamp not in names:
            out.append((None, stamp))
    return out


def cleaned_sources(
    spark: SparkSession,
    source_root: str,
    editions: Sequence[Edition] | None = None,
    ingested_at: _dt.datetime | None = None,
    source_format: str = PARQUET,
) -> dict[str, DataFrame]:
    """Cleaned DataFrame per edition, computed lazily from the exports."""
    editions = read_manifest(spark, source_root) if editions is None else editions
    return {
        e.edition: clean_edition(
            read_export(spark, source_root, e.source_table, source_format), e.edition, e.header_style, ingested_at
        )
        for e in editions
    }


def ingest_editions(
    spark: SparkSession,
    source_root: str,
    cleaned_root: str,
    only: Sequence[str] | None = None,
    ingested_at: _dt.datetime | None = None,
    source_format: str = PARQUET,
) -> DataFrame:
    """Write one cleaned Parquet table per edition to ``<cleaned_root>/<edition>``.

    Each table is replaced as a whole. Returns one row per column of each
    written table: edition, position, raw header (null for an appended stamp),
    cleaned name, Spark type name and the row count of the written table.
    ``only`` restricts the run to some editions; ``source_format`` says how
    the exports are stored ('parquet', 'csv' or 'csv_text').
    """
    editions = read_manifest(spark, source_root)
    if only is not None:
        unknown = set(only) - {e.edition for e in editions}
        if unknown:
            raise ValueError(f"editions not in the manifest: {sorted(unknown)}")
        editions = [e for e in editions if e.edition in set(only)]

    def land(e: Edition) -> list[tuple]:
        raw = read_export(spark, source_root, e.source_table, source_format)
        raw_headers = list(raw.columns)
        path = f"{cleaned_root}/{e.edition}"
        parquet_sink(clean_edition(raw, e.edition, e.header_style, ingested_at), path)
        written = parquet_scan(spark, path)
        rows = written.count()
        types = {f.name: f.dataType.simpleString() for f in written.schema.fields}
        return [
            (e.edition, pos, raw_header, name, types[name], rows)
            for pos, (raw_header, name) in enumerate(cleaned_column_list(raw_headers, e.header_style), start=1)
        ]

    # Editions are independent: their write jobs are submitted together so
    # that small editions do not leave the cluster idle.
    meta = [row for rows in run_concurrently(land, editions) for row in rows]
    return spark.createDataFrame(meta, CLEANED_COLUMNS_SCHEMA)


def read_cleaned(spark: SparkSession, cleaned_root: str, editions: Sequence[str]) -> dict[str, DataFrame]:
    """The cleaned tables written by ``ingest_editions``."""
    return {e: parquet_scan(spark, f"{cleaned_root}/{e}") for e in editions}


def conform_editions(
    cleaned: dict[str, DataFrame],
    column_map: dict,
    strict: bool = False,
) -> DataFrame:
    """Unified rows of the cleaned editions: each projected onto the unified
    schema with its column-map entries, then stacked (repeats kept)."""
    return union_editions(
        conform_schema(df, targets_for(column_map, edition), strict=strict, edition=edition)
        for edition, df in sorted(cleaned.items())
    )


def unified_view(spark: SparkSession, source_root: str, strict: bool = False) -> DataFrame:
    """The unified table computed lazily from the edition exports."""
    column_map = read_column_map(spark, source_root)
    return conform_editions(cleaned_sources(spark, source_root), column_map, strict)


def harmonize_editions(
    spark: SparkSession,
    source_root: str,
    cleaned_root: str,
    unified_path: str,
    strict: bool = False,
) -> DataFrame:
    """Map the cleaned editions onto the unified schema, stack them and replace
    the unified table at ``unified_path`` (partitioned by edition).

    Returns the written table read back under the declared unified schema.
    """
    editions = [e.edition for e in read_manifest(spark, source_root)]
    column_map = read_column_map(spark, source_root)
    unified = conform_editions(read_cleaned(spark, cleaned_root, editions), column_map, strict)
    partitioned_sink(unified, unified_path, "edition", replace="all")
    return partitioned_scan(spark, unified_path, UNIFIED_SCHEMA)


def land_csv_exports(spark: SparkSession, source_root: str, root: str) -> DataFrame:
    """Takes every edition from its CSV export to the unified table, both tables below ``root``.

    Values are read as text and get their types from the column map, so that no
    guess at a column's type can change an answer: leading zeros, spaces and
    case stay. An empty field is null. Returns the unified table read back.
    """
    ingest_editions(spark, source_root, f"{root}/cleaned", source_format=CSV_TEXT)
    return harmonize_editions(spark, source_root, f"{root}/cleaned", f"{root}/unified").select(*UNIFIED_NAMES)


def refresh_edition(
    spark: SparkSession,
    source_root: str,
    cleaned_root: str,
    unified_path: str,
    edition: str,
    strict: bool = False,
) -> DataFrame:
    """Re-land one edition and replace only its partition of the unified table.

    The edition's cleaned table is rewritten from its export, projected onto
    the unified schema and written with dynamic partition overwrite, so the
    other editions' directories are not touched. Returns the whole unified
    table read back.
    """
    ingest_editions(spark, source_root, cleaned_root, only=[edition])
    column_map = read_column_map(spark, source_root)
    part = conform_editions(read_cleaned(spark, cleaned_root, [edition]), column_map, strict)
    partitioned_sink(part.where(F.col("edition") == F.lit(edition)), unified_path, "edition", replace="present")
    return partitioned_scan(spark, unified_path, UNIFIED_SCHEMA)
