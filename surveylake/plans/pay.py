"""Salaries from bands, and what the pay gap between men and women is made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.text import is_filled, is_high_pay, normal_form
from surveylake.plans.analyses import GENDERS

#: Groups with fewer readable answers have no median.
MIN_ANSWERS = 10
DIMENSIONS = ("job_role", "seniority", "region", "gender")

# How bands are written, in lower case: up to an amount, between two, and from an amount on.
_AMOUNT = r"r\$ ([0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)"
BELOW = rf"^menos de {_AMOUNT} por mês\z"
BETWEEN = rf"^de {_AMOUNT} a {_AMOUNT} por mês\z"
ABOVE = rf"^acima de {_AMOUNT} por mês\z"


def band_limits(band: Column | str) -> Column:
    """Lower and upper monthly amount of a salary band; no upper one for an open band, null for other texts."""
    text = normal_form(band)

    def amount(pattern: str, group: int) -> Column:
        return F.replace(F.regexp_extract(text, pattern, group), F.lit("."), F.lit("")).cast("double")

    def limits(lower: Column, upper: Column) -> Column:
        return F.struct(lower.alias("lower"), upper.alias("upper"))

    return (
        F.when(text.rlike(BELOW), limits(F.lit(0.0), amount(BELOW, 1)))
        .when(text.rlike(BETWEEN), limits(amount(BETWEEN, 1), amount(BETWEEN, 2)))
        .when(text.rlike(ABOVE), limits(amount(ABOVE, 1), F.lit(None).cast("double")))
    )


def salary_report(unified: DataFrame) -> DataFrame:
    """Median monthly salary per edition and category of each of ``DIMENSIONS``.

    Within the band that holds the median, salaries are taken to be spread
    evenly. If that band is open, its lower limit is given and ``open_ended`` is true.
    Rows are counted per band first; only these counts are ordered.
    """
    dimensions = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in DIMENSIONS])
    readable = unified.withColumn("band", band_limits("salary_band")).where("band is not null")
    rows = readable.select("edition", "band", F.inline(dimensions)).where(is_filled("category"))
    bands = rows.groupBy("edition", "dimension", "category", "band.lower", "band.upper").agg(F.count(F.lit(1)).alias("in_band"))
    group = Window.partitionBy("edition", "dimension", "category")
    ordered = group.orderBy("lower", F.col("upper").asc_nulls_last())
    bands = bands.withColumn("n", F.sum("in_band").over(group)).withColumn("up_to", F.sum("in_band").over(ordered))
    half = F.col("n") / 2
    inside = (half - (F.col("up_to") - F.col("in_band"))) / F.col("in_band") * (F.col("upper") - F.col("lower"))
    median = bands.where((F.col("n") >= MIN_ANSWERS) & (F.col("up_to") >= half) & (F.col("up_to") - F.col("in_band") < half))
    return median.select(
        "edition",
        "dimension",
        "category",
        "n",
        (F.col("lower") + F.coalesce(inside, F.lit(0.0))).alias("median_salary"),
        F.col("upper").isNull().alias("open_ended"),
    )


def pay_gap_decomposition(unified: DataFrame) -> DataFrame:
    """The gap between men's and women's high-pay rates in each edition, split in two.

    Men and women are compared within the same job and level (a cell); cells with
    only one of them are left out and counted. ``mix_pp`` is what different shares
    in the cells explain, ``within_pp`` what remains at equal job and level; they
    add up to ``gap_pp``.
    """
    man, woman = (F.col("gender") == g for g in ("Masculino", "Feminino"))
    high = is_high_pay("salary_band")
    rows = unified.where(F.col("gender").isin(list(GENDERS)) & F.col("job_role").isNotNull() & F.col("seniority").isNotNull())
    cells = rows.groupBy("edition", "job_role", "seniority").agg(
        F.count_if(man).alias("m"), F.count_if(woman).alias("w"), F.count_if(man & high).alias("mh"), F.count_if(woman & high).alias("wh")
    )
    both = (F.col("m") > 0) & (F.col("w") > 0)
    edition = Window.partitionBy("edition")

    def total(c: str) -> Column:
        return F.sum(F.when(both, F.col(c)).otherwise(0)).over(edition)

    cells = cells.withColumns({"men": total("m"), "women": total("w")}).withColumn("both", both)
    share = F.col("m") / F.nullif("men", F.lit(0)), F.col("w") / F.nullif("women", F.lit(0))
    rate = 100 * F.col("mh") / F.nullif("m", F.lit(0)), 100 * F.col("wh") / F.nullif("w", F.lit(0))
    return (
        cells.groupBy("edition", "men", "women")
        .agg(
            F.sum(F.when(~F.col("both"), F.col("m") + F.col("w")).otherwise(0)).alias("left_out"),
            (100 * F.sum(F.when(F.col("both"), F.col("mh"))) / F.nullif("men", F.lit(0))).alias("men_pct"),
            (100 * F.sum(F.when(F.col("both"), F.col("wh"))) / F.nullif("women", F.lit(0))).alias("women_pct"),
            F.sum(F.when(F.col("both"), (share[0] - share[1]) * (rate[0] + rate[1]) / 2)).alias("mix_pp"),
            F.sum(F.when(F.col("both"), (rate[0] - rate[1]) * (share[0] + share[1]) / 2)).alias("within_pp"),
        )
        .where("men > 0")
        .select(
            "edition", "men", "women", "left_out", "men_pct", "women_pct",
            (F.col("men_pct") - F.col("women_pct")).alias("gap_pp"), "mix_pp", "within_pp",
        )
    )
