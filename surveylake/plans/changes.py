"""Telling changes between editions from chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.plans.analyses import SHOWN_LEVELS
from surveylake.plans.report import report_cells

#: The report's analyses that follow shares from edition to edition.
TRENDS = ("seniority_by_edition", "gender_by_edition", "genai_by_edition", "region_by_edition", "work_model_by_edition")
#: Half the width of a 95 % interval, in standard errors.
WIDTH = 1.96


def edition_changes(unified: DataFrame) -> DataFrame:
    """Every share of ``TRENDS`` next to the edition before, with a 95 % interval for the difference.

    ``changed`` says that the interval does not hold zero. An edition is compared
    with the last one before it that has answers to the question; a category
    missing from one of the two has share 0 there.
    """
    cells = report_cells(unified, TRENDS).select(F.col("a").alias("analysis"), F.col("g").alias("edition"), F.col("c").alias("category"), "n")
    sizes = cells.groupBy("analysis", "edition").agg(F.sum("n").alias("size"))
    before = Window.partitionBy("analysis").orderBy("edition")
    pairs = sizes.withColumns({"previous_edition": F.lag("edition").over(before), "previous_size": F.lag("size").over(before)})
    shown = (F.col("analysis") != "seniority_by_edition") | F.col("category").isin(list(SHOWN_LEVELS))
    grid = pairs.where("previous_edition is not null").join(cells.where(shown).select("analysis", "category").distinct(), "analysis")
    earlier = cells.select("analysis", "category", F.col("edition").alias("previous_edition"), F.col("n").alias("previous_n"))
    both = grid.join(cells, ["analysis", "edition", "category"], "left").join(earlier, ["analysis", "previous_edition", "category"], "left")
    pct, previous = (F.coalesce(100 * F.col(n) / F.col(size), F.lit(0.0)) for n, size in (("n", "size"), ("previous_n", "previous_size")))
    both = both.withColumns({"pct": pct, "previous_pct": previous}).withColumn("delta_pp", F.col("pct") - F.col("previous_pct"))
    error = F.sqrt(
        F.col("pct") * (100 - F.col("pct")) / F.col("size") + F.col("previous_pct") * (100 - F.col("previous_pct")) / F.col("previous_size")
    )
    both = both.withColumns({"low_pp": F.col("delta_pp") - WIDTH * error, "high_pp": F.col("delta_pp") + WIDTH * error})
    changed = (F.col("low_pp") > 0) | (F.col("high_pp") < 0)
    return both.select(
        "analysis", "edition", "category", "previous_edition", "pct", "previous_pct", "delta_pp", "low_pp", "high_pp", changed.alias("changed")
    )
