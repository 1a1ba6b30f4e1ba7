"""Jobs that run one building block over the source tables.

Each job applies a single operator to the whole edition exports or to the
unified rows built from them, so the operator can be run and inspected on
its own: the result is what the operator returns for that input. Jobs that
write use the session's warehouse folder (see ``surveylake.session``).
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.format import format_count, format_percent, share_label
from surveylake.functions.text import col_ref, genai_status, is_filled, is_high_pay
from surveylake.operators.aggregate import (
    conditional_count,
    count_by,
    count_by_pair,
    crosstab,
    incidence_rate,
    select_categories,
    share_within,
)
from surveylake.operators.choices import explode_choices
from surveylake.operators.headers import PLAIN, TUPLE, cleaned_names, dedupe_names, normalize_headers
from surveylake.operators.rank import top_k
from surveylake.operators.schema import conform_schema, union_editions
from surveylake.plans.analyses import GENDERS, LATEST_PREFIX, SHOWN_LEVELS, latest
from surveylake.plans.editions import cleaned_sources, conform_editions, unified_view
from surveylake.plans.report import labelled
from surveylake.session import job_root
from surveylake.sources.parquet import parquet_scan, parquet_sink, partitioned_scan, partitioned_sink
from surveylake.sources.tables import read_column_map, read_manifest, read_table, table_path, targets_for

# The edition whose export the single-table jobs work on.
EXAMPLE_EDITION = "2024"


def _edition(spark: SparkSession, source_root: str, edition: str = EXAMPLE_EDITION):
    for e in read_manifest(spark, source_root):
        if e.edition == edition:
            return e
    raise ValueError(f"edition {edition!r} is not in the manifest")


# --- storage ---------------------------------------------------------------


def parquet_sink_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Replace one edition's cleaned table and return it read back."""
    path = job_root(spark, "parquet_sink", source_root) + f"/cleaned/{EXAMPLE_EDITION}"
    parquet_sink(cleaned_sources(spark, source_root)[EXAMPLE_EDITION], path)
    return parquet_scan(spark, path)


def parquet_scan_job(spark: SparkSession, source_root: str) -> DataFrame:
    """One edition's export read with its stored schema."""
    return parquet_scan(spark, table_path(source_root, _edition(spark, source_root).source_table))


def partitioned_sink_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Replace the unified table (one directory per edition); rows per edition read back."""
    path = job_root(spark, "partitioned_sink", source_root) + "/unified"
    partitioned_sink(unified_view(spark, source_root), path)
    return partitioned_scan(spark, path).groupBy("edition").agg(F.count(F.lit(1)).alias("rows"))


def partitioned_scan_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The latest edition's rows of the written unified table (a partition filter)."""
    path = job_root(spark, "partitioned_scan", source_root) + "/unified"
    partitioned_sink(unified_view(spark, source_root), path)
    return latest(partitioned_scan(spark, path))


def report_sink_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish one labelled result table under a report root and read it back."""
    path = job_root(spark, "report_sink", source_root) + "/report/top_roles"
    labelled("top_roles", unified_view(spark, source_root)).write.mode("overwrite").parquet(path)
    return parquet_scan(spark, path)


# --- headers and schema ----------------------------------------------------


def _stacked(frames: dict[str, DataFrame]) -> DataFrame:
    """The rows of all editions by column name, their edition first.

    Columns that an edition lacks are null there. Columns whose types differ
    between editions become strings, unless all are numbers.
    """
    types = defaultdict(set)
    for df in frames.values():
        for f in df.schema:
            types[f.name.lower()].add(f.dataType)
    mixed = {c for c, own in types.items() if len(own) > 1 and not all(isinstance(t, T.NumericType) for t in own)}

    def aligned(edition: str, df: DataFrame) -> DataFrame:
        columns = [col_ref(c).cast("string").alias(c) if c.lower() in mixed else col_ref(c) for c in df.columns]
        return df.select(F.lit(edition).alias("edition"), *columns)

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [aligned(*x) for x in sorted(frames.items())])


def _exports(spark: SparkSession, source_root: str) -> dict[str, DataFrame]:
    return {e.edition: read_table(spark, source_root, e.source_table) for e in read_manifest(spark, source_root)}


def normalize_headers_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every edition's export with plain-style cleaned, unique column names, stacked."""
    return _stacked({e: normalize_headers(raw, PLAIN) for e, raw in _exports(spark, source_root).items()})


def dedupe_headers_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every export's columns side by side with a copy of themselves, the copies
    renamed apart by the unique-name rule (``name_1``), stacked."""

    def doubled(raw: DataFrame) -> DataFrame:
        both = raw.select(*[col_ref(c) for c in raw.columns], *[col_ref(c) for c in raw.columns])
        return both.toDF(*dedupe_names(list(raw.columns) * 2))

    return _stacked({e: doubled(raw) for e, raw in _exports(spark, source_root).items()})


def tuple_headers_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Each edition whose manifest header style is 'tuple', cleaned in that style, stacked."""
    frames = {
        e.edition: read_table(spark, source_root, e.source_table)
        for e in read_manifest(spark, source_root)
        if e.header_style == TUPLE
    }
    if not frames:
        raise ValueError("no edition with tuple-style headers in the manifest")
    return _stacked({e: raw.toDF(*cleaned_names(raw.columns, TUPLE)) for e, raw in frames.items()})


def stamp_lineage_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every edition's cleaned export with its edition label and ingestion time set, stacked."""
    return _stacked(cleaned_sources(spark, source_root))


def conform_schema_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every cleaned edition projected onto the unified schema with the column map, stacked."""
    column_map = read_column_map(spark, source_root)
    return union_editions(
        conform_schema(cleaned, targets_for(column_map, edition), edition=edition)
        for edition, cleaned in sorted(cleaned_sources(spark, source_root).items())
    )


def union_editions_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every conformed edition stacked by column name, repeats kept."""
    return conform_editions(cleaned_sources(spark, source_root), read_column_map(spark, source_root))


# --- predicates and expressions --------------------------------------------


def classify_answer_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Each answered generative-AI question with its use / non-use label."""
    u = unified_view(spark, source_root)
    return u.where(F.col("genai_usage").isNotNull()).select(
        "edition", "respondent_id", "genai_usage", genai_status("genai_usage").alias("status")
    )


def filter_edition_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Unified rows whose edition label starts with the latest prefix."""
    return unified_view(spark, source_root).where(F.col("edition").startswith(LATEST_PREFIX))


def filter_answered_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Unified rows with a job role answer (blank answers kept)."""
    return unified_view(spark, source_root).where(F.col("job_role").isNotNull())


def filter_non_blank_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Unified rows whose job role is neither null nor blank (kept untrimmed)."""
    return unified_view(spark, source_root).where(is_filled("job_role"))


def filter_categories_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Unified rows whose gender is exactly one of the two compared answers."""
    return unified_view(spark, source_root).where(F.col("gender").isin(list(GENDERS)))


def filter_markers_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Unified rows in a high salary band (marker substrings)."""
    return unified_view(spark, source_root).where(is_high_pay("salary_band"))


def filter_min_support_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Roles with at least 10 respondents and one high-pay answer, all editions."""
    counts = conditional_count(unified_view(spark, source_root).where(F.col("job_role").isNotNull()), ["job_role"], is_high_pay("salary_band"))
    return counts.where((F.col("n") >= 10) & (F.col("hits") > 0))


def explode_choices_job(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per cloud mention of every edition."""
    u = unified_view(spark, source_root).where(F.col("clouds").isNotNull())
    return explode_choices(u, "clouds", "piece", keep=("edition", "respondent_id"))


def format_percent_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Region shares within each edition with one-decimal percent labels."""
    shares = share_within(unified_view(spark, source_root).where(is_filled("region")), "edition", "region")
    return shares.withColumn("label", format_percent(F.col("pct"), 1))


def format_count_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents per edition with thousands-separated labels."""
    counts = count_by(unified_view(spark, source_root), "edition", "edition")
    return counts.withColumn("label", format_count(F.col("n")))


def share_labels_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Seniority shares within each edition with stacked-chart labels."""
    shares = share_within(unified_view(spark, source_root).where(is_filled("seniority")), "edition", "seniority")
    return shares.withColumn("label", share_label(F.col("pct")))


# --- aggregation and ranking -----------------------------------------------


def count_by_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows per job role answer, all editions."""
    return count_by(unified_view(spark, source_root), "job_role")


def count_by_pair_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows per edition and seniority answer."""
    return count_by_pair(unified_view(spark, source_root), "edition", "seniority")


def conditional_count_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows and high-pay rows per edition and job role."""
    u = unified_view(spark, source_root).where(F.col("job_role").isNotNull())
    return conditional_count(u, ["edition", "job_role"], is_high_pay("salary_band"))


def incidence_rate_job(spark: SparkSession, source_root: str) -> DataFrame:
    """High-pay percentage per edition and seniority (at least 10 rows and one hit)."""
    u = unified_view(spark, source_root).where(F.col("seniority").isNotNull())
    return incidence_rate(u, ["edition", "seniority"], is_high_pay("salary_band"), min_size=10, min_hits=1)


def crosstab_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Work-model answers per edition as columns (sorted by name, absent cells 0).

    The answers that occur become the columns.
    """
    u = unified_view(spark, source_root).where(is_filled("work_model"))
    values = [
        r[0]
        for r in u.select("work_model").distinct().orderBy("work_model").collect()
    ]
    return crosstab(u, "edition", "work_model", values, index_name="edition")


def share_within_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Dense education shares within each edition."""
    return share_within(unified_view(spark, source_root).where(is_filled("education")), "edition", "education")


def select_categories_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Seniority shares within each region, shown levels only, with their display position."""
    u = unified_view(spark, source_root).where(is_filled("region") & is_filled("seniority"))
    return select_categories(share_within(u, "region", "seniority"), SHOWN_LEVELS)


def top_k_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten states with most respondents over all editions."""
    return top_k(count_by(unified_view(spark, source_root).where(F.col("state").isNotNull()), "state"), "n").select(
        "rank", "label", "n"
    )


def rank_highlight_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten most common education answers of the latest edition, top three highlighted."""
    rows = latest(unified_view(spark, source_root)).where(is_filled("education"))
    return top_k(count_by(rows, "education"), "n", highlight=3).select("rank", "label", "n", "highlighted")
