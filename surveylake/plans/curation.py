"""One clean row per respondent, with one spelling per answer.

Answers are repaired once per different text, not once per respondent: the
repairs form a table of the texts that change, and rows look theirs up in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.text import choice_pieces, normal_form, strip_spaces
from surveylake.operators.schema import UNIFIED_COLUMNS, UNIFIED_NAMES, UNIFIED_SCHEMA
from surveylake.plans.quality import MULTI_SELECT_COLUMNS, age_band, dedupe_respondents
from surveylake.sources.parquet import parquet_scan, parquet_sink, partitioned_scan, partitioned_sink

#: The columns that hold answers in words.
ANSWER_COLUMNS = tuple(n for n, t in UNIFIED_COLUMNS if t == "string" and n not in ("respondent_id", "edition"))


def answer_repairs(rows: DataFrame) -> DataFrame:
    """The answers that need a repair: ``question``, ``answer`` and the ``clean`` text, null if nothing is left.

    Outer spaces go. Of the spellings that differ only in case, all become the
    most frequent one of their column (ties: the smallest). In multi-select
    answers that holds for every piece, empty and repeated pieces go, and the
    others keep their order.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("question"), F.col(c).alias("answer")) for c in ANSWER_COLUMNS])
    answers = rows.select(F.inline(cells)).where("answer is not null").groupBy("question", "answer").agg(F.count(F.lit(1)).alias("n"))
    pieces = F.when(F.col("question").isin(*MULTI_SELECT_COLUMNS), choice_pieces("answer")).otherwise(F.array(strip_spaces("answer")))
    split = answers.select("question", "answer", "n", F.posexplode_outer(F.filter(pieces, lambda p: p != "")).alias("at", "piece"))
    split = split.withColumn("folded", normal_form("piece"))
    spellings = split.where("piece is not null").groupBy("question", "folded", "piece").agg(F.sum("n").alias("n"))
    best = spellings.groupBy("question", "folded").agg(F.min(F.struct(-F.col("n"), F.col("piece").alias("spelling")))["spelling"].alias("spelling"))
    # Gathers the pieces of a single answer.
    in_order = F.array_sort(F.collect_list(F.when(F.col("spelling").isNotNull(), F.struct("at", "spelling"))))
    clean = F.array_distinct(F.transform(in_order, lambda p: p["spelling"]))
    whole = split.join(best, ["question", "folded"], "left").groupBy("question", "answer").agg(clean.alias("clean"))
    repaired = whole.withColumn("clean", F.when(F.size("clean") > 0, F.array_join("clean", ", ")))
    return repaired.where(~F.col("clean").eqNullSafe(F.col("answer")))


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The unified rows with their answers repaired and implausible ages removed."""
    for c in ANSWER_COLUMNS:
        own = repairs.where(F.col("question") == c).select(F.col("answer").alias(c), F.col("clean").alias("_clean"), F.lit(True).alias("_found"))
        rows = rows.join(own, c, "left").withColumn(c, F.when(F.col("_found"), F.col("_clean")).otherwise(F.col(c))).drop("_clean", "_found")
    return rows.withColumn("age", F.when(age_band(F.col("age")) == "plausible", F.col("age"))).select(*UNIFIED_NAMES)


def one_region_per_state(rows: DataFrame) -> DataFrame:
    """Gives all rows of a state its most frequent region; null counts as one, and comes last of equally frequent ones."""
    counts = rows.where("state is not null").groupBy("state", "region").agg(F.count(F.lit(1)).alias("n"))

    def order(region: Column) -> Column:
        return F.struct(-F.col("n"), region.isNull(), region.alias("region"))

    usual = counts.groupBy("state").agg(F.min(order(F.col("region")))["region"].alias("_region"))
    region = F.when(F.col("state").isNull(), F.col("region")).otherwise(F.col("_region"))
    return rows.join(usual, "state", "left").withColumn("region", region).select(*UNIFIED_NAMES)


def curate_unified(spark: SparkSession, source_root: str, root: str) -> DataFrame:
    """Writes the clean rows below ``root``, partitioned by edition, and reads them back.

    What each step decides is written before the next one uses it, so that rows
    are cleaned once and a lost executor costs no more than its own step.
    """
    parquet_sink(dedupe_respondents(spark, source_root), f"{root}/respondents")
    rows = parquet_scan(spark, f"{root}/respondents", UNIFIED_SCHEMA)
    parquet_sink(answer_repairs(rows), f"{root}/repairs")
    parquet_sink(apply_repairs(rows, parquet_scan(spark, f"{root}/repairs")), f"{root}/repaired")
    partitioned_sink(one_region_per_state(parquet_scan(spark, f"{root}/repaired", UNIFIED_SCHEMA)), f"{root}/curated")
    return partitioned_scan(spark, f"{root}/curated").select(*UNIFIED_NAMES)
