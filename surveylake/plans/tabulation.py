"""The survey's reference tables: every answer to every question, in total and by group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.text import choice_pieces, col_ref, is_filled
from surveylake.operators.schema import EDITION_STAMP, Target, union_editions
from surveylake.plans.quality import MULTI_SELECT_COLUMNS
from surveylake.sources.tables import targets_for

BREAKDOWNS = ("gender", "region", "job_role", "seniority")
TOTAL = "total"
#: Endings of the text columns that are no questions to tabulate: submission times and free comments.
NOT_TABULATED = ("_envio", "comentarios_finais")


def tabulate_edition(edition: str, cleaned: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Counts and percentages of one edition's answers by question and group.

    Rows are first counted by answer and all groups at once; each breakdown then
    adds up those counts. A null answer stands for all rows that answer the
    question at all, which is the base of the percentages.
    """
    source = {t.name: t.source for t in targets if t.source in cleaned.columns}
    several = {source.get(c) for c in MULTI_SELECT_COLUMNS}
    questions = [
        f.name
        for f in cleaned.schema.fields[1:]
        if isinstance(f.dataType, T.StringType) and f.name != EDITION_STAMP and not f.name.endswith(NOT_TABULATED)
    ]
    cells = []
    for q in questions:
        one = F.when(is_filled(q), F.array(col_ref(q)))
        given = F.array_distinct(F.filter(choice_pieces(q), lambda p: p != "")) if q in several else one
        cells.append(F.struct(F.lit(q).alias("question"), given.alias("given")))
    groups = [(F.when(is_filled(source[b]), col_ref(source[b])) if b in source else F.lit(None).cast("string")).alias(b) for b in BREAKDOWNS]
    no_question = F.array().cast("array<struct<question: string, given: array<string>>>")
    given = cleaned.select(*groups, F.inline(F.array(*cells) if cells else no_question)).where(F.size("given") > 0)
    answers = given.select(*BREAKDOWNS, "question", F.explode(F.concat("given", F.array(F.lit(None).cast("string")))).alias("answer"))
    counts = answers.groupBy(*BREAKDOWNS, "question", "answer").agg(F.count(F.lit(1)).alias("n"))

    names = {TOTAL: F.lit(TOTAL)} | {b: F.col(b) for b in BREAKDOWNS}
    each = F.array(*[F.struct(F.lit(b).alias("breakdown"), g.alias("grp")) for b, g in names.items()])
    keys = ["question", "breakdown", "grp"]
    tables = counts.select("question", "answer", "n", F.inline(each)).where("grp is not null").groupBy(*keys, "answer").agg(F.sum("n").alias("n"))
    base = tables.where("answer is null").select(*keys, F.col("n").alias("base"))
    return tables.where("answer is not null").join(base, keys).select(
        F.lit(edition).alias("edition"), *keys, "answer", "n", "base", (100 * F.col("n") / F.col("base")).alias("pct")
    )


def tabulation_book(cleaned: Mapping[str, DataFrame], column_map: dict) -> DataFrame:
    """The tables of all editions."""
    return union_editions(tabulate_edition(e, df, targets_for(column_map, e)) for e, df in cleaned.items())
