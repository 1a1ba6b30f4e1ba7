"""Data-quality checks over the edition exports and the unified table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.text import choice_pieces, col_ref, is_blank, is_filled
from surveylake.functions.time import parse_submission_time
from surveylake.operators.schema import (
    EDITION_STAMP,
    UNIFIED_COLUMNS,
    UNIFIED_NAMES,
    coerce_numeric_types,
    conform_schema,
    union_editions,
)
from surveylake.sources.tables import Edition, read_column_map, read_manifest, read_table, targets_for
from surveylake.plans.editions import cleaned_sources

# Plausible respondent ages, inclusive.
MIN_PLAUSIBLE_AGE = 16
MAX_PLAUSIBLE_AGE = 80

# Cleaned-name endings of the submission-time and free-comment columns.
SUBMISSION_TIME_SUFFIXES = ("data_hora_de_envio", "d_envio")
COMMENT_SUFFIX = "comentarios_finais"


def raw_editions(spark: SparkSession, source_root: str) -> list[tuple[Edition, DataFrame]]:
    """Each manifest edition with its export as stored."""
    return [(e, read_table(spark, source_root, e.source_table)) for e in read_manifest(spark, source_root)]


def find_column(columns: Sequence[str], suffixes: Sequence[str]) -> str | None:
    """The first column whose name ends with one of ``suffixes``."""
    for c in columns:
        if any(c.endswith(s) for s in suffixes):
            return c
    return None


# --- exports ---------------------------------------------------------------


def _row_groups(raw: DataFrame) -> DataFrame:
    """Identical rows (nulls equal to nulls) with their first column as ``_id`` and their count.

    Rows are compared by a digest of all their values, so that only it and the
    id are shuffled, not the answers.
    """
    return raw.groupBy(col_ref(raw.columns[0]).alias("_id"), _row_digest(raw).alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies")
    )


def _row_digest(raw: DataFrame) -> Column:
    """SHA-256 of a row's values as a JSON array of strings, in which a null differs from every text."""
    return F.sha2(F.to_json(F.array(*[col_ref(c).cast("string") for c in raw.columns])), 256)


def export_profile(edition: str, raw: DataFrame) -> DataFrame:
    """rows, distinct ids, ids on more than one row and exact repeated rows of one export.

    One scan: rows are first grouped by their digest, those groups by id, and
    the id groups into one row, so each stage works on already-reduced data.
    """
    per_id = _row_groups(raw).groupBy("_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return per_id.agg(
        F.lit(edition).alias("edition"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("_id").alias("distinct_ids"),
        F.count_if(F.col("_id").isNotNull() & (F.col("_rows") > 1)).alias("shared_ids"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct_rows")), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def respondents_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Per edition export: rows, distinct respondent ids, shared ids and exact repeated rows."""
    return union_editions(export_profile(e.edition, raw) for e, raw in raw_editions(spark, source_root))


def repeated_row_groups(edition: str, raw: DataFrame) -> DataFrame:
    """Groups of at least two identical export rows: edition, first-column id, extra copies."""
    groups = _row_groups(raw).where(F.col("_copies") >= 2)
    return groups.select(
        F.lit(edition).alias("edition"),
        F.col("_id").cast("string").alias("respondent_id"),
        (F.col("_copies") - 1).cast("bigint").alias("copies"),
    )


def extra_copies(table: DataFrame) -> DataFrame:
    """The rows of a table stored as Parquet that repeat another one, with all their columns.

    Of identical rows, the first by file and place in it is not an extra copy.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    rows = table.withColumns({"_row": _row_digest(table), "_place": place})
    groups = rows.groupBy("_row").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_copies"))
    repeated = groups.where("_copies > 1").select("_row", "_first")
    return rows.join(repeated, "_row").where("_place != _first").select(*[col_ref(c) for c in table.columns])


def duplicate_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Repeated row groups of every edition export."""
    return union_editions(repeated_row_groups(e.edition, raw) for e, raw in raw_editions(spark, source_root))


def daily_submissions(spark: SparkSession, source_root: str) -> DataFrame:
    """Submissions per edition and calendar day of the submission time (null day when unreadable)."""
    frames = []
    for edition, cleaned in cleaned_sources(spark, source_root).items():
        ts_col = find_column(cleaned.columns, SUBMISSION_TIME_SUFFIXES)
        day = F.to_date(parse_submission_time(col_ref(ts_col))) if ts_col else F.lit(None).cast("date")
        frames.append(
            cleaned.groupBy(F.lit(edition).alias("edition"), day.alias("day")).agg(
                F.count(F.lit(1)).alias("submissions")
            )
        )
    return union_editions(frames)


# --- cleaned editions ------------------------------------------------------


def mapping_coverage(spark: SparkSession, source_root: str, strict: bool = False) -> DataFrame:
    """For every edition and unified column: the mapped source, whether it is a
    cleaned column of the edition and how many rows fill it.

    One aggregate pass per edition counts every present source at once.
    ``strict=True`` fails when a mapped source is absent.
    """
    column_map = read_column_map(spark, source_root)
    frames = []
    for edition, cleaned in cleaned_sources(spark, source_root).items():
        targets = targets_for(column_map, edition)
        present = set(cleaned.columns)
        missing = [t.source for t in targets if t.source is not None and t.source not in present]
        if strict and missing:
            raise ValueError(f"edition {edition!r}: mapped source columns are absent: {missing}")
        counts = [
            F.count(col_ref(t.source)).alias(f"f{i}") if t.source in present else F.lit(0).cast("bigint").alias(f"f{i}")
            for i, t in enumerate(targets)
        ]
        cells = F.array(
            *[
                F.struct(
                    F.lit(edition).alias("edition"),
                    F.lit(t.name).alias("target_column"),
                    F.lit(t.source).cast("string").alias("source_column"),
                    F.lit(t.source is not None and t.source in present).alias("present"),
                    F.col(f"f{i}").cast("bigint").alias("filled"),
                )
                for i, t in enumerate(targets)
            ]
        )
        frames.append(cleaned.agg(*counts).select(F.inline(cells)))
    return union_editions(frames)


def coerce_numeric(spark: SparkSession, source_root: str) -> DataFrame:
    """For each edition and string column of its cleaned table (the edition stamp
    aside): the numeric type the whole column could take."""
    frames = []
    for edition, cleaned in cleaned_sources(spark, source_root).items():
        cols = [
            f.name
            for f in cleaned.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name != EDITION_STAMP
        ]
        frames.append(
            coerce_numeric_types(cleaned, cols).select(F.lit(edition).alias("edition"), "column_name", "coerced_type")
        )
    return union_editions(frames)


def dedupe_respondents(spark: SparkSession, source_root: str) -> DataFrame:
    """One unified row per edition and respondent id, the latest submission winning.

    The submission time comes from the export's time column (unreadable counts
    as earliest); equal times are settled by the 15 columns compared as text
    left to right, nulls lowest. The choice is a ``max`` over a struct, so it
    is a partial+final aggregate: a respondent id repeated on a third of all
    rows is reduced inside each task before the shuffle.
    """
    column_map = read_column_map(spark, source_root)
    frames = []
    for edition, cleaned in cleaned_sources(spark, source_root).items():
        ts_col = find_column(cleaned.columns, SUBMISSION_TIME_SUFFIXES)
        ts = parse_submission_time(col_ref(ts_col)) if ts_col else F.lit(None).cast("timestamp")
        conformed = conform_schema(
            cleaned, targets_for(column_map, edition), edition=edition, extra=[ts.alias("_submitted_at")]
        )
        frames.append(conformed)
    unified = union_editions(frames).where(F.col("respondent_id").isNotNull())
    key = F.struct(F.col("_submitted_at"), *[F.col(c).cast("string").alias(c) for c in UNIFIED_NAMES])
    best = unified.groupBy("edition", "respondent_id").agg(F.max(key).alias("_best"))
    types = dict(UNIFIED_COLUMNS)
    return best.select(*[F.col(f"_best.{c}").cast(types[c]).alias(c) for c in UNIFIED_NAMES])


# --- unified table ---------------------------------------------------------


def null_profile(unified: DataFrame) -> DataFrame:
    """Per edition and unified column: rows, nulls and blanks (strings only).

    One aggregate pass computes every column's counts; the wide row is then
    turned into one row per column.
    """
    columns = [(n, t) for n, t in UNIFIED_COLUMNS if n != "edition"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, type_name) in enumerate(columns):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"z{i}"))
        aggs.append(F.count_if(is_blank(name)).alias(f"b{i}") if type_name == "string" else F.lit(0).cast("bigint").alias(f"b{i}"))
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"z{i}").alias("nulls"),
                F.col(f"b{i}").alias("blanks"),
            )
            for i, (name, _) in enumerate(columns)
        ]
    )
    wide = unified.groupBy("edition").agg(*aggs)
    return wide.select("edition", F.col("_rows").alias("rows"), F.inline(cells)).select(
        "edition", "column_name", "rows", "nulls", "blanks"
    )


def age_band(age: F.Column, low: int = MIN_PLAUSIBLE_AGE, high: int = MAX_PLAUSIBLE_AGE) -> F.Column:
    """'missing', 'too_young', 'too_old' or 'plausible'."""
    return (
        F.when(age.isNull(), F.lit("missing"))
        .when(age < F.lit(low), F.lit("too_young"))
        .when(age > F.lit(high), F.lit("too_old"))
        .otherwise(F.lit("plausible"))
    )


def implausible_ages(unified: DataFrame) -> DataFrame:
    """Unified rows whose age is outside the plausible range (missing ages are not implausible)."""
    return unified.where(age_band(F.col("age")).isin("too_young", "too_old"))


def age_outliers(unified: DataFrame) -> DataFrame:
    """Per edition: rows, missing ages, ages below and above the plausible range, plausible ages."""
    band = age_band(F.col("age"))
    return unified.groupBy("edition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(band == "missing").alias("null_age"),
        F.count_if(band == "too_young").alias("too_young"),
        F.count_if(band == "too_old").alias("too_old"),
        F.count_if(band == "plausible").alias("plausible"),
    )


def age_profile(unified: DataFrame) -> DataFrame:
    """Per edition over plausible ages: count, min, max, mean and the lower median.

    Ages are first reduced to a histogram (edition, age, count); the median is
    the smallest age whose running count reaches half of the edition's ages,
    found with a window over the histogram, never over the rows.
    """
    rows = unified.where(F.col("age").between(MIN_PLAUSIBLE_AGE, MAX_PLAUSIBLE_AGE))
    hist = rows.groupBy("edition", "age").agg(F.count(F.lit(1)).alias("_k"))
    w_all = Window.partitionBy("edition")
    w_run = w_all.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_n", F.sum("_k").over(w_all)).withColumn("_run", F.sum("_k").over(w_run))
    return hist.groupBy("edition").agg(
        F.first("_n").alias("n"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        (F.sum(F.col("age").cast("double") * F.col("_k")) / F.sum("_k")).alias("mean_age"),
        F.min(F.when(F.col("_run") * 2 >= F.col("_n"), F.col("age"))).alias("median_age"),
    )


def majority_region(unified: DataFrame) -> DataFrame:
    """Each state's most frequent non-blank region (ties: smallest), as (state, majority_region).

    Computed from (state, region) counts, so the window runs over one row per
    pair, not over respondents.
    """
    counts = unified.where(F.col("state").isNotNull() & is_filled("region")).groupBy("state", "region").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("state").orderBy(F.col("n").desc(), F.col("region").asc())
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("state", F.col("region").alias("majority_region"))
    )


def state_region_conflicts(unified: DataFrame) -> DataFrame:
    """(state, region) answers whose region differs from the state's majority region."""
    rows = unified.where(is_filled("state") & is_filled("region"))
    counts = rows.groupBy("state", "region").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("state").orderBy(F.col("n").desc(), F.col("region").asc())
    ranked = counts.withColumn("majority_region", F.first("region").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return ranked.where(F.col("region") != F.col("majority_region")).select("state", "region", "n", "majority_region")


def impute_region(unified: DataFrame) -> DataFrame:
    """Respondents per edition and region after filling missing or blank regions
    from the state's majority region; ``imputed`` counts the filled rows.

    Respondents are counted by state and region first, so the join with the
    majority regions works on those few counts.
    """
    counts = unified.groupBy("edition", "state", "region").agg(F.count(F.lit(1)).alias("n")).alias("_u")
    majority = majority_region(unified).alias("_m")
    needs = ~is_filled(F.col("_u.region"))
    on = (F.col("_u.state") == F.col("_m.state")) & needs & is_filled(F.col("_u.state"))
    joined = counts.join(majority, on=on, how="left")
    filled = F.when(needs, F.col("_m.majority_region")).otherwise(F.col("_u.region"))
    imputed = F.when(needs & F.col("_m.majority_region").isNotNull(), F.col("_u.n")).otherwise(F.lit(0))
    return joined.groupBy(F.col("_u.edition").alias("edition"), filled.alias("region")).agg(
        F.sum("_u.n").alias("n"), F.sum(imputed).alias("imputed")
    )


# Multi-select columns of the unified table.
MULTI_SELECT_COLUMNS = ("languages", "clouds", "genai_usage")


def multi_select_audit(unified: DataFrame, columns: Sequence[str] = MULTI_SELECT_COLUMNS) -> DataFrame:
    """Per edition and multi-select column: answers, answers with an empty piece,
    answers with a repeated piece and the mean number of pieces."""
    aggs = []
    for i, c in enumerate(columns):
        p = choice_pieces(c)
        aggs += [
            F.count(c).alias(f"a{i}"),
            F.count_if(F.exists(p, lambda x: x == F.lit(""))).alias(f"e{i}"),
            F.count_if(F.size(F.array_distinct(p)) < F.size(p)).alias(f"r{i}"),
            F.avg(F.when(F.col(c).isNotNull(), F.size(p))).alias(f"m{i}"),
        ]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"a{i}").alias("answers"),
                F.col(f"e{i}").alias("empty_piece"),
                F.col(f"r{i}").alias("repeated_piece"),
                F.col(f"m{i}").alias("mean_pieces"),
            )
            for i, c in enumerate(columns)
        ]
    )
    out = unified.groupBy("edition").agg(*aggs).select("edition", F.inline(cells))
    return out.where(F.col("answers") > 0)
