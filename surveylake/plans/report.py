"""The chart report: twelve analyses, labelled for charts, one table each.

Results are published under a report root of their own, never inside the
unified table's folder: a stray directory there would break the next
partition discovery of the unified table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import StorageLevel

from surveylake.functions.format import format_count, format_percent, share_label
from surveylake.functions.text import choice_pieces, genai_status, is_filled, is_high_pay
from surveylake.operators.aggregate import select_categories, share_within
from surveylake.operators.rank import top_k
from surveylake.operators.schema import union_editions
from surveylake.plans import analyses as A
from surveylake.plans.concurrency import run_concurrently

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("grp", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("pct", T.DoubleType()),
        T.StructField("highlighted", T.BooleanType()),
        T.StructField("value_label", T.StringType()),
    ]
)

# Analyses whose result is a count ranking, a rate ranking or a share table.
COUNT_RANKINGS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_roles": A.top_roles,
    "high_pay_volume": A.high_pay_volume,
    "top_languages": A.top_languages,
    "top_clouds": A.top_clouds,
}
RATE_RANKINGS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "high_pay_rate": A.high_pay_rate,
}
SHARES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "seniority_by_edition": A.seniority_by_edition,
    "gender_by_edition": A.gender_by_edition,
    "gender_by_seniority": A.gender_by_seniority,
    "genai_by_edition": A.genai_by_edition,
    "genai_by_seniority": A.genai_by_seniority,
    "region_by_edition": A.region_by_edition,
    "work_model_by_edition": A.work_model_by_edition,
}
REPORT_ANALYSES = (
    "top_roles",
    "seniority_by_edition",
    "high_pay_volume",
    "high_pay_rate",
    "gender_by_edition",
    "gender_by_seniority",
    "top_languages",
    "top_clouds",
    "genai_by_edition",
    "genai_by_seniority",
    "region_by_edition",
    "work_model_by_edition",
)


def label_result(name: str, r: DataFrame) -> DataFrame:
    """One analysis's result ``r`` in the common report shape, with its chart label."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    if name in COUNT_RANKINGS:
        cols = [null_s, F.col("label"), F.col("rank"), F.col("n"), null_l, F.lit(None).cast("double"),
                F.col("highlighted"), format_count(F.col("n"))]
    elif name in RATE_RANKINGS:
        cols = [null_s, F.col("label"), F.col("rank"), F.col("n"), F.col("hits"), F.col("pct"),
                F.col("highlighted"), format_percent(F.col("pct"), 1)]
    elif name in SHARES:
        position = F.col("position") if "position" in r.columns else F.lit(None).cast("int")
        cols = [F.col("grp"), F.col("category"), position, F.col("n"), null_l, F.col("pct"),
                F.lit(None).cast("boolean"), share_label(F.col("pct"))]
    else:
        raise KeyError(f"unknown report analysis {name!r}")
    typed = [c.cast(f.dataType).alias(f.name) for c, f in zip([F.lit(name)] + cols, REPORT_SCHEMA.fields)]
    return r.select(*typed)


def labelled(name: str, unified: DataFrame) -> DataFrame:
    """One analysis computed from the unified rows, labelled for charts."""
    fn = {**COUNT_RANKINGS, **RATE_RANKINGS, **SHARES}.get(name)
    if fn is None:
        raise KeyError(f"unknown report analysis {name!r}")
    return label_result(name, fn(unified))


def report_results(unified: DataFrame) -> dict[str, DataFrame]:
    """Every report analysis, labelled, by name, each computed on its own."""
    return {name: labelled(name, unified) for name in REPORT_ANALYSES}


# --- one scan for the whole report -----------------------------------------

_CELL = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("g", T.StringType()),
        T.StructField("c", T.StringType()),
        T.StructField("h", T.BooleanType()),
    ]
)


def _cell_specs() -> dict[str, tuple]:
    """Per analysis: row filter, group, category (or multi-select column) and hit test."""
    latest = F.col("edition").startswith(A.LATEST_PREFIX)
    role, level, gender = F.col("job_role"), F.col("seniority"), F.col("gender")
    two = gender.isin(list(A.GENDERS))
    genai = F.col("genai_usage")
    none = F.lit(None).cast("string")
    return {
        "top_roles": (latest & is_filled("job_role"), none, role, None, False),
        "seniority_by_edition": (is_filled("seniority"), F.col("edition"), level, None, False),
        "high_pay_volume": (latest & role.isNotNull() & is_high_pay("salary_band"), none, role, None, False),
        "high_pay_rate": (latest & role.isNotNull(), none, role, is_high_pay("salary_band"), False),
        "gender_by_edition": (two, F.col("edition"), gender, None, False),
        "gender_by_seniority": (latest & two & level.isNotNull(), level, gender, None, False),
        "top_languages": (latest & F.col("languages").isNotNull(), none, "languages", None, True),
        "top_clouds": (latest & F.col("clouds").isNotNull(), none, "clouds", None, True),
        "genai_by_edition": (genai.isNotNull(), F.col("edition"), genai_status("genai_usage"), None, False),
        "genai_by_seniority": (latest & level.isNotNull() & genai.isNotNull(), level, genai_status("genai_usage"), None, False),
        "region_by_edition": (is_filled("region"), F.col("edition"), F.col("region"), None, False),
        "work_model_by_edition": (is_filled("work_model"), F.col("edition"), F.col("work_model"), None, False),
    }


def _piece_cell(name: str, grp: F.Column, hit: F.Column):
    """The cell of one multi-select piece."""
    return lambda p: F.struct(F.lit(name).alias("a"), grp.alias("g"), p.alias("c"), hit.alias("h"))


def report_cells(unified: DataFrame, names: Sequence[str] = REPORT_ANALYSES) -> DataFrame:
    """Counts behind the analyses ``names`` from one scan of the unified rows.

    Each row contributes one cell per analysis whose filter it passes (one
    per piece for the multi-select analyses): (analysis, group, category,
    hit). One partial+final aggregate reduces them to (analysis, group,
    category, n, hits) -- a table whose size is the number of distinct
    answers, not the number of respondents.
    """
    empty = F.array().cast(T.ArrayType(_CELL))
    arrays = []
    specs = _cell_specs()
    for name, (cond, grp, cat, hit, multi) in ((name, specs[name]) for name in names):
        h = F.lit(None).cast("boolean") if hit is None else hit
        if multi:
            cells = F.transform(choice_pieces(cat), _piece_cell(name, grp, h))
        else:
            cells = F.array(F.struct(F.lit(name).alias("a"), grp.cast("string").alias("g"), cat.cast("string").alias("c"), h.alias("h")))
        arrays.append(F.when(cond, cells).otherwise(empty))
    exploded = unified.select(F.explode(F.flatten(F.array(*arrays))).alias("_cell")).select("_cell.*")
    return exploded.groupBy("a", "g", "c").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("h")).alias("hits"))


def result_from_cells(name: str, cells: DataFrame) -> DataFrame:
    """One analysis's result derived from the shared report counts."""
    mine = cells.where(F.col("a") == F.lit(name))
    if name in COUNT_RANKINGS:
        highlight = 2 if name == "high_pay_volume" else 3
        return top_k(mine.select(F.col("c").alias("label"), "n"), "n", "label", k=10, highlight=highlight).select(
            *A.RANKING_COLUMNS
        )
    if name in RATE_RANKINGS:
        rates = mine.where((F.col("n") >= A.MIN_ROLE_SUPPORT) & (F.col("hits") >= 1)).select(
            F.col("c").alias("label"), "n", "hits", (F.lit(100.0) * F.col("hits") / F.col("n")).alias("pct")
        )
        return top_k(rates, "pct", "label", k=10, highlight=3).select("rank", "label", "n", "hits", "pct", "highlighted")
    shares = share_within(mine, "g", "c", weight=F.col("n"))
    if name == "seniority_by_edition":
        return select_categories(shares, A.SHOWN_LEVELS)
    return shares


def publish_report(spark: SparkSession, unified: DataFrame, report_root: str) -> DataFrame:
    """Write one result table per analysis to ``<report_root>/<analysis>``,
    replacing earlier ones, and return all of them read back and stacked.

    The unified rows are scanned once: the counts behind all analyses are
    aggregated together and kept (memory, spilling to disk) while the twelve
    small results are derived and written side by side.
    """
    cells = report_cells(unified).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Materialise the shared counts once, before the writes start side by side.
        cells.count()
        results = {name: label_result(name, result_from_cells(name, cells)) for name in REPORT_ANALYSES}

        def publish(name: str) -> None:
            results[name].coalesce(1).write.mode("overwrite").parquet(f"{report_root}/{name}")

        run_concurrently(publish, list(REPORT_ANALYSES))
    finally:
        cells.unpersist()
    return union_editions(
        spark.read.schema(REPORT_SCHEMA).parquet(f"{report_root}/{name}") for name in REPORT_ANALYSES
    )
