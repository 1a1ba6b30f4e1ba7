"""Proposing the column map of a new edition.

A question keeps much of its wording and most of its answers from one edition to
the next, while its code and column name change. Both are compared with what the
previous edition's map says, and every column is proposed at most once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from difflib import SequenceMatcher

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.text import col_ref
from surveylake.operators.schema import INGESTED_AT_STAMP
from surveylake.plans.editions import cleaned_sources
from surveylake.sources.tables import read_column_map, read_manifest, targets_for

#: A question's code at the start of a column name, such as ``p2_f_``.
QUESTION_CODE = r"^p[0-9]+_[a-z]_([0-9]+_)?"
#: Weight of the answers against that of the name, and the least score for a proposal.
ANSWERS_WEIGHT, LEAST = 0.5, 0.3


def name_likeness(a: str, b: str) -> float:
    """0 to 1: how much of two column names is the same, question codes aside."""
    a, b = (re.sub(QUESTION_CODE, "", name) for name in (a, b))
    words = set(a.split("_")), set(b.split("_"))
    shared = len(words[0] & words[1]) / min(map(len, words))
    return (SequenceMatcher(None, a, b).ratio() + shared) / 2


def answer_likeness(old: DataFrame, old_columns: Sequence[str], new: DataFrame, new_columns: Sequence[str]) -> dict[tuple[str, str], float]:
    """0 to 1 for each pair of columns: how many of the different answers to either are common to both.

    Each table is read once, into a sketch per column of fixed size.
    """

    def sketches(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        one = df.agg(*[F.theta_sketch_agg(col_ref(c).cast("string")).alias(f"c{i}") for i, c in enumerate(columns)])
        return one.select(F.posexplode(F.array(*[f"c{i}" for i in range(len(columns))])).alias(f"{name}_at", name))

    theirs = sketches(new, new_columns, "new").agg(F.collect_list(F.struct("new_at", "new")).alias("all")).scalar()
    pairs = sketches(old, old_columns, "old").select("old_at", "old", F.inline(theirs))
    common = F.theta_sketch_estimate(F.theta_intersection("old", "new"))
    either = F.theta_sketch_estimate(F.theta_union("old", "new"))
    rows = pairs.select("old_at", "new_at", (common / F.nullif(either, F.lit(0))).alias("likeness")).collect()
    return {(old_columns[r.old_at], new_columns[r.new_at]): r.likeness or 0.0 for r in rows}


def assign(scores: dict[tuple[str, str], float]) -> dict[str, str]:
    """Pairs the first names with the second, each at most once, best scores first."""
    pairs: dict[str, str] = {}
    for (old, new), score in sorted(scores.items(), key=lambda x: (-x[1], x[0])):
        if score >= LEAST and old not in pairs and new not in pairs.values():
            pairs[old] = new
    return pairs


def suggest_column_map(spark: SparkSession, source_root: str) -> DataFrame:
    """For each edition but the first, the column proposed for every unified column
    that the previous edition's map has, next to the one its own map names."""
    column_map, cleaned = read_column_map(spark, source_root), cleaned_sources(spark, source_root)
    editions = [e.edition for e in read_manifest(spark, source_root)]
    rows = []
    for previous, edition in zip(editions, editions[1:], strict=False):
        old = {t.source: t.name for t in targets_for(column_map, previous) if t.source in cleaned[previous].columns}
        new_columns = [c for c in cleaned[edition].columns if c != INGESTED_AT_STAMP]
        answers = answer_likeness(cleaned[previous], list(old), cleaned[edition], new_columns)
        scores = {(o, n): ANSWERS_WEIGHT * a + (1 - ANSWERS_WEIGHT) * name_likeness(o, n) for (o, n), a in answers.items()}
        proposed = {old[o]: n for o, n in assign(scores).items()}
        mapped = {t.name: t.source for t in targets_for(column_map, edition)}
        wanted = [t.name for t in targets_for(column_map, previous) if t.source]
        rows += [(edition, t, proposed.get(t), mapped.get(t), proposed.get(t) == mapped.get(t)) for t in wanted]
    return spark.createDataFrame(rows, "edition string, target_column string, proposed_column string, mapped_column string, correct boolean")
