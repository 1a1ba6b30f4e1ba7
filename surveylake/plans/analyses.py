"""Report analyses over the unified survey table.

Each function takes the unified rows (one per respondent and edition,
repeats counted) and returns a small, report-ready DataFrame. Group keys are
compared exactly: nothing is trimmed or case-folded unless the analysis says
so. Every plan aggregates first (partial aggregation before the shuffle), and
windows only ever run over aggregated rows.

Output shapes:

* ranking -- ``rank, label, n, highlighted``;
* rate    -- ranking plus ``hits`` and ``pct``;
* share   -- dense ``grp, category, n, pct`` (every category occurring in the
  filtered rows, for every group, with 0 where absent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.text import (
    GENAI_USER,
    genai_status,
    is_filled,
    is_high_pay,
    normal_form,
)
from surveylake.operators.aggregate import (
    conditional_count,
    count_by,
    crosstab,
    incidence_rate,
    select_categories,
    share_within,
)
from surveylake.operators.choices import choice_pairs, distinct_choices, explode_choices
from surveylake.operators.rank import competition_rank, top_k, top_k_per_group

# The latest edition is the one whose label starts with this prefix.
LATEST_PREFIX = "2025"

# The two gender answers the gender analyses compare.
GENDERS = ("Feminino", "Masculino")

# Seniority levels shown on the seniority chart, in display order.
SHOWN_LEVELS = ("Júnior", "Pleno", "Sênior", "Especialista/Staff+")

# Minimum respondents for a role to enter a rate ranking.
MIN_ROLE_SUPPORT = 10

RANKING_COLUMNS = ("rank", "label", "n", "highlighted")


def latest(unified: DataFrame, prefix: str = LATEST_PREFIX) -> DataFrame:
    """Rows of the latest edition (label starting with ``prefix``).

    On a table partitioned by edition this is a partition filter; on the lazy
    union it removes the other editions' branches at planning time.
    """
    return unified.where(F.col("edition").startswith(prefix))


def _ranking(counts: DataFrame, k: int = 10, highlight: int = 3) -> DataFrame:
    return top_k(counts, "n", "label", k=k, highlight=highlight).select(*RANKING_COLUMNS)


def _mentions_ranking(rows: DataFrame, column: str, k: int = 10, highlight: int = 3) -> DataFrame:
    pieces = explode_choices(rows.where(F.col(column).isNotNull()), column, "label")
    return _ranking(count_by(pieces, "label"), k, highlight)


# --- the twelve chart analyses ---------------------------------------------


def top_roles(unified: DataFrame, k: int = 10, highlight: int = 3) -> DataFrame:
    """The most common job roles of the latest edition (blank and null roles left out)."""
    rows = latest(unified).where(is_filled("job_role"))
    return _ranking(count_by(rows, "job_role"), k, highlight)


def seniority_by_edition(unified: DataFrame, levels: Sequence[str] = SHOWN_LEVELS) -> DataFrame:
    """Seniority share within each edition, for the shown levels, numbered by ``position``.

    Shares are over all non-blank levels of the edition, so the shown ones may
    total under 100; a shown level absent from every edition is left out.
    """
    rows = unified.where(is_filled("seniority"))
    shares = share_within(rows, "edition", "seniority")
    return select_categories(shares, levels).select("grp", "category", "n", "pct", "position")


def high_pay_volume(unified: DataFrame, k: int = 10, highlight: int = 2) -> DataFrame:
    """Roles of the latest edition with most respondents in a high salary band.

    Blank roles are kept as their own label; null roles are left out.
    """
    rows = latest(unified).where(F.col("job_role").isNotNull() & is_high_pay("salary_band"))
    return _ranking(count_by(rows, "job_role"), k, highlight)


def high_pay_rate(
    unified: DataFrame,
    k: int = 10,
    highlight: int = 3,
    min_support: int = MIN_ROLE_SUPPORT,
) -> DataFrame:
    """Roles of the latest edition with the highest high-pay percentage.

    Roles need ``min_support`` respondents and at least one hit; a null salary
    band counts in the respondents but not in the hits.
    """
    rows = latest(unified).where(F.col("job_role").isNotNull())
    rates = incidence_rate(rows, [F.col("job_role").alias("label")], is_high_pay("salary_band"), min_support, 1)
    return top_k(rates, "pct", "label", k=k, highlight=highlight).select(
        "rank", "label", "n", "hits", "pct", "highlighted"
    )


def gender_by_edition(unified: DataFrame) -> DataFrame:
    """Share of women and men within each edition (other answers leave the denominator)."""
    rows = unified.where(F.col("gender").isin(list(GENDERS)))
    return share_within(rows, "edition", "gender")


def gender_by_seniority(unified: DataFrame) -> DataFrame:
    """Share of women and men within each seniority level of the latest edition."""
    rows = latest(unified).where(F.col("gender").isin(list(GENDERS)) & F.col("seniority").isNotNull())
    return share_within(rows, "seniority", "gender")


def top_languages(unified: DataFrame, k: int = 10, highlight: int = 3) -> DataFrame:
    """Most mentioned languages of the latest edition (mentions, not people)."""
    return _mentions_ranking(latest(unified), "languages", k, highlight)


def top_clouds(unified: DataFrame, k: int = 10, highlight: int = 3) -> DataFrame:
    """Most mentioned clouds of the latest edition (mentions, not people)."""
    return _mentions_ranking(latest(unified), "clouds", k, highlight)


def genai_by_edition(unified: DataFrame) -> DataFrame:
    """Share of generative-AI users and non-users within each edition that asked."""
    rows = unified.where(F.col("genai_usage").isNotNull())
    return share_within(rows, "edition", genai_status("genai_usage"))


def genai_by_seniority(unified: DataFrame) -> DataFrame:
    """Share of generative-AI users and non-users within each seniority level of the latest edition."""
    rows = latest(unified).where(F.col("seniority").isNotNull() & F.col("genai_usage").isNotNull())
    return share_within(rows, "seniority", genai_status("genai_usage"))


def region_by_edition(unified: DataFrame) -> DataFrame:
    """Share of each region within each edition (blank regions left out)."""
    return share_within(unified.where(is_filled("region")), "edition", "region")


def work_model_by_edition(unified: DataFrame) -> DataFrame:
    """Share of each current work model within each edition that asked about it."""
    return share_within(unified.where(is_filled("work_model")), "edition", "work_model")


# --- further cuts of the same table ----------------------------------------


def gender_crosstab(unified: DataFrame) -> DataFrame:
    """One row per edition with the counts of women and men as columns."""
    rows = unified.where(F.col("gender").isin(list(GENDERS)))
    names = [g.lower() for g in sorted(GENDERS)]
    return crosstab(rows, "edition", "gender", sorted(GENDERS), index_name="edition", column_names=names)


def salary_band_share(unified: DataFrame) -> DataFrame:
    """Share of each salary band within each edition."""
    return share_within(unified.where(is_filled("salary_band")), "edition", "salary_band")


def high_pay_gap_by_seniority(unified: DataFrame) -> DataFrame:
    """High-pay rate of women and of men within each seniority level of the latest edition."""
    rows = latest(unified).where(F.col("gender").isin(list(GENDERS)) & F.col("seniority").isNotNull())
    return incidence_rate(rows, ["seniority", "gender"], is_high_pay("salary_band")).select(
        "seniority", "gender", "n", "hits", "pct"
    )


def high_pay_rate_by_region(unified: DataFrame) -> DataFrame:
    """High-pay rate per edition and region."""
    rows = unified.where(is_filled("region"))
    return incidence_rate(rows, ["edition", "region"], is_high_pay("salary_band")).select(
        "edition", "region", "n", "hits", "pct"
    )


def language_reach(unified: DataFrame) -> DataFrame:
    """Share of respondents mentioning each language at least once, per edition.

    One scan and one aggregate: each answer contributes one marker row (null
    language) that counts respondents, plus one row per distinct non-empty
    language; the respondent count is then spread over the edition's
    languages by a window over the aggregated rows.
    """
    rows = unified.where(F.col("languages").isNotNull())
    marked = F.concat(F.array(F.lit(None).cast("string")), distinct_choices("languages"))
    counts = (
        rows.select("edition", F.explode(marked).alias("language"))
        .groupBy("edition", "language")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    w = Window.partitionBy("edition")
    with_total = counts.withColumn(
        "respondents", F.max(F.when(F.col("language").isNull(), F.col("people"))).over(w)
    )
    return with_total.where(F.col("language").isNotNull()).select(
        "edition",
        "language",
        "people",
        "respondents",
        (F.lit(100.0) * F.col("people") / F.col("respondents")).alias("pct"),
    )


def top_languages_by_edition(unified: DataFrame, k: int = 10) -> DataFrame:
    """The most mentioned languages of every edition, ranked within the edition."""
    rows = unified.where(F.col("languages").isNotNull())
    pieces = explode_choices(rows, "languages", "label", keep=("edition",))
    counts = pieces.groupBy("edition", "label").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["edition"], "n", "label", k).select("edition", "rank", "label", "n")


def language_pairs(unified: DataFrame, k: int = 20) -> DataFrame:
    """Pairs of languages most often named together in one answer of the latest edition."""
    rows = latest(unified).where(F.col("languages").isNotNull())
    pairs = rows.select(F.inline(choice_pairs(distinct_choices("languages"))))
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("together"))
    return top_k(counts, "together", tie_breakers=["first", "second"], k=k).select(
        "rank", "first", "second", "together"
    )


def cloud_by_role(unified: DataFrame) -> DataFrame:
    """Mix of cloud mentions within each job role of the latest edition."""
    rows = latest(unified).where(is_filled("job_role") & F.col("clouds").isNotNull())
    pieces = explode_choices(rows, "clouds", "piece", keep=("job_role",))
    return share_within(pieces, "job_role", "piece")


def genai_by_role(unified: DataFrame, min_support: int = MIN_ROLE_SUPPORT) -> DataFrame:
    """Generative-AI adoption rate per job role of the latest edition."""
    rows = latest(unified).where(is_filled("job_role") & F.col("genai_usage").isNotNull())
    return (
        conditional_count(rows, ["job_role"], genai_status("genai_usage") == F.lit(GENAI_USER), "n", "users")
        .where(F.col("n") >= F.lit(min_support))
        .withColumn("pct", F.lit(100.0) * F.col("users") / F.col("n"))
    )


def work_model_by_seniority(unified: DataFrame) -> DataFrame:
    """Mix of current work models within each seniority level of the latest edition."""
    rows = latest(unified).where(is_filled("seniority") & is_filled("work_model"))
    return share_within(rows, "seniority", "work_model")


def seniority_by_region(unified: DataFrame) -> DataFrame:
    """Mix of seniority levels within each region, over all editions."""
    rows = unified.where(is_filled("region") & is_filled("seniority"))
    return share_within(rows, "region", "seniority")


def ethnicity_by_edition(unified: DataFrame) -> DataFrame:
    """Share of each ethnicity answer within each edition."""
    return share_within(unified.where(is_filled("ethnicity")), "edition", "ethnicity")


def education_by_seniority(unified: DataFrame) -> DataFrame:
    """Education mix within each seniority level of the latest edition."""
    rows = latest(unified).where(is_filled("seniority") & is_filled("education"))
    return share_within(rows, "seniority", "education")


def gender_by_seniority_by_edition(unified: DataFrame) -> DataFrame:
    """Share of women and men within each seniority level of every edition.

    Both genders get a row in every (edition, seniority) group, 0 when absent.
    """
    rows = unified.where(F.col("gender").isin(list(GENDERS)) & F.col("seniority").isNotNull())
    wide = rows.groupBy("edition", "seniority").agg(
        *[F.count_if(F.col("gender") == F.lit(g)).alias(f"n{i}") for i, g in enumerate(GENDERS)]
    )
    total = sum((F.col(f"n{i}") for i in range(1, len(GENDERS))), F.col("n0"))
    cells = F.array(
        *[F.struct(F.lit(g).alias("gender"), F.col(f"n{i}").alias("n")) for i, g in enumerate(GENDERS)]
    )
    return wide.select("edition", "seniority", total.alias("_total"), F.inline(cells)).select(
        "edition", "seniority", "gender", "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct")
    )


def _previous_edition(editions: DataFrame) -> DataFrame:
    """Map each edition label to the label just before it (null for the first).

    Runs over the distinct edition labels only: one row per edition.
    """
    return editions.select(
        "edition", F.lag("edition").over(Window.orderBy("edition")).alias("previous_edition")
    )


def seniority_share_change(unified: DataFrame) -> DataFrame:
    """Change in percentage points of each level's share from one edition to the next."""
    rows = unified.where(is_filled("seniority"))
    shares = share_within(rows, "edition", "seniority", names=("edition", "seniority"))
    w = Window.partitionBy("seniority").orderBy("edition")
    return shares.select(
        "edition",
        "seniority",
        "n",
        "pct",
        F.lag("edition").over(w).alias("previous_edition"),
        F.lag("pct").over(w).alias("previous_pct"),
    ).withColumn("delta_pp", F.col("pct") - F.col("previous_pct"))


def role_rank_by_edition(unified: DataFrame) -> DataFrame:
    """Rank of every role by respondents in each edition and its move since the previous edition."""
    rows = unified.where(is_filled("job_role"))
    counts = rows.groupBy("edition", "job_role").agg(F.count(F.lit(1)).alias("n"))
    ranked = competition_rank(counts, ["edition"], "n")
    prev = _previous_edition(ranked.select("edition").distinct())
    before = ranked.select(
        F.col("edition").alias("previous_edition"), "job_role", F.col("rank").alias("previous_rank")
    )
    out = ranked.join(prev, "edition").join(before, ["previous_edition", "job_role"], "left")
    return out.select(
        "edition",
        "job_role",
        "n",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def normalized_top_roles(unified: DataFrame, k: int = 10, highlight: int = 3) -> DataFrame:
    """Most common roles of the latest edition after folding case and outer spaces."""
    rows = latest(unified).where(F.col("job_role").isNotNull())
    labels = rows.select(normal_form("job_role").alias("label")).where(F.col("label") != F.lit(""))
    return _ranking(count_by(labels, "label"), k, highlight)


# Category columns whose spelling variants are audited.
VARIANT_COLUMNS = ("gender", "region", "job_role", "seniority", "work_model")


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., column_name, value)``: one row per row and listed column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(cells))


def answer_variants(unified: DataFrame, columns: Sequence[str] = VARIANT_COLUMNS) -> DataFrame:
    """Answers that differ only in case or outer spaces, per audited column."""
    cells = stack_columns(unified, columns).where(F.col("value").isNotNull())
    cells = cells.withColumn("normalized", normal_form("value")).where(F.col("normalized") != F.lit(""))
    counts = cells.groupBy("column_name", "normalized", F.col("value").alias("variant")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name", "normalized")
    return (
        counts.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= F.lit(2))
        .select("column_name", "normalized", "variant", "n")
    )


def respondents_cube(unified: DataFrame) -> DataFrame:
    """Respondents for every combination of edition, region and seniority, with
    all subtotals; ``level`` tells a rolled-up column (bit set) from a real null."""
    return unified.cube("edition", "region", "seniority").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("n")
    ).select("edition", "region", "seniority", "level", "n")
