"""Analyses of answers that the unified schema does not carry.

The edition exports hold more questions than the fifteen unified columns
(experience band, disability, preferred work model). These analyses read
them from the cleaned editions, finding each answer by the ending of its
cleaned column name, and the unified answers they are crossed with by the
column map. Each edition contributes only its own columns, so a question an
edition did not ask simply gives no rows for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.text import col_ref, is_filled
from surveylake.operators.aggregate import share_within
from surveylake.operators.schema import union_editions
from surveylake.plans.analyses import LATEST_PREFIX
from surveylake.plans.editions import cleaned_sources
from surveylake.plans.quality import find_column
from surveylake.sources.tables import read_column_map, targets_for

# Cleaned-name endings of the extra questions.
EXPERIENCE_SUFFIXES = ("tempo_de_experiencia", "tempo_de_experiencia_na_area_de_dados")
DISABILITY_SUFFIXES = ("pcd",)
IDEAL_WORK_MODEL_SUFFIXES = ("modelo_de_trabalho_ideal",)


def _answers(
    spark: SparkSession,
    source_root: str,
    extra_suffixes: Sequence[str],
    unified_targets: Sequence[str],
) -> DataFrame:
    """Per edition: the edition label, the mapped unified answers named in
    ``unified_targets`` and the extra answer found by ``extra_suffixes``
    (as ``answer``); editions without the extra question are left out."""
    column_map = read_column_map(spark, source_root)
    frames = []
    for edition, cleaned in cleaned_sources(spark, source_root).items():
        extra = find_column(cleaned.columns, extra_suffixes)
        if extra is None:
            continue
        sources = {t.name: t.source for t in targets_for(column_map, edition)}
        mapped = [
            (col_ref(sources[t]) if sources.get(t) in cleaned.columns else F.lit(None)).cast("string").alias(t)
            for t in unified_targets
        ]
        frames.append(cleaned.select(F.lit(edition).alias("edition"), *mapped, col_ref(extra).cast("string").alias("answer")))
    if not frames:
        raise ValueError(f"no edition has a column ending in {list(extra_suffixes)}")
    return union_editions(frames)


def experience_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each experience band within each edition and seniority level.

    Rows: seniority and experience band both non-blank. Dense within each
    (edition, seniority) group: every band occurring anywhere gets a row,
    with 0 where absent.
    """
    rows = _answers(spark, source_root, EXPERIENCE_SUFFIXES, ["seniority"]).where(
        is_filled("seniority") & is_filled("answer")
    )
    shares = share_within(rows, F.struct("edition", "seniority"), "answer", names=("grp", "experience"))
    return shares.select(
        F.col("grp.edition").alias("edition"), F.col("grp.seniority").alias("seniority"), "experience", "n", "pct"
    )


def disability_share_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each disability answer within each edition (blank answers left out)."""
    rows = _answers(spark, source_root, DISABILITY_SUFFIXES, []).where(is_filled("answer"))
    return share_within(rows, "edition", "answer")


def ideal_vs_current_work_model(spark: SparkSession, source_root: str) -> DataFrame:
    """For the latest edition: within each current work model, the share of
    each preferred work model (both answers non-blank)."""
    rows = _answers(spark, source_root, IDEAL_WORK_MODEL_SUFFIXES, ["work_model"]).where(
        F.col("edition").startswith(LATEST_PREFIX) & is_filled("work_model") & is_filled("answer")
    )
    shares = share_within(rows, "work_model", "answer", names=("current", "ideal"))
    return shares.select("current", "ideal", "n", "pct")
