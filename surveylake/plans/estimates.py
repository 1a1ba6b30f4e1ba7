"""Sketches, samples and survey weights.

The approximate answers use Spark's mergeable sketches (quantile summaries,
HyperLogLog++, frequent-items), which aggregate partially inside each task and
merge in a fixed amount of memory per group, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.text import is_filled
from surveylake.operators.choices import explode_choices
from surveylake.plans.analyses import GENDERS
from surveylake.plans.quality import MAX_PLAUSIBLE_AGE, MIN_PLAUSIBLE_AGE

# Quantile summaries keep a rank error of 1/QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
AGE_QUANTILES = (0.25, 0.5, 0.75, 0.9)

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Items tracked by the frequent-items sketch; the count error is at most a
# few items per this many mentions.
HEAVY_HITTER_ITEMS = 10_000


def approx_age_quantiles(unified: DataFrame, quantiles: Sequence[float] = AGE_QUANTILES) -> DataFrame:
    """Per edition over plausible ages: the exact count and approximate quartiles and 90th percentile."""
    rows = unified.where(F.col("age").between(MIN_PLAUSIBLE_AGE, MAX_PLAUSIBLE_AGE))
    q = F.percentile_approx("age", list(quantiles), QUANTILE_ACCURACY)
    names = [f"q{int(round(p * 100))}" for p in quantiles]
    agg = rows.groupBy("edition").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("edition", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct_respondents(unified: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per edition: the exact row count and an estimate of the distinct respondent ids."""
    return unified.groupBy("edition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("respondent_id", rsd).cast("bigint").alias("approx_ids"),
    )


def language_heavy_hitters(unified: DataFrame, k: int = 10, tracked: int = HEAVY_HITTER_ITEMS) -> DataFrame:
    """The ``k`` most mentioned languages over all editions, with estimated counts.

    A frequent-items sketch of ``tracked`` items is built per task and merged,
    so memory stays bounded however many distinct answers there are; its
    count error is a small fraction of the total mentions.
    """
    pieces = explode_choices(unified.where(F.col("languages").isNotNull()), "languages", "label")
    top = pieces.agg(F.expr(f"approx_top_k(label, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.posexplode("_top").alias("_pos", "_item")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_item.item").alias("label"),
        F.col("_item.count").cast("bigint").alias("n_est"),
    )


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row of a table stored as Parquet kept independently with probability ``fraction``.

    The seed, the row's file and its place in that file decide, so the same seed
    gives the same sample however the files are split over tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))


# --- raking ----------------------------------------------------------------

RAKING_TOLERANCE = 1e-12
RAKING_MAX_ITERATIONS = 10_000

_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("weighted", T.DoubleType()),
    ]
)


def raking_rows(unified: DataFrame, edition_prefix: str) -> DataFrame:
    """Rows that take part in raking: the two genders compared and a non-blank region."""
    return unified.where(
        F.col("edition").startswith(edition_prefix)
        & F.col("gender").isin(list(GENDERS))
        & is_filled("region")
    )


def raking_fitter(tolerance: float = RAKING_TOLERANCE, max_iterations: int = RAKING_MAX_ITERATIONS):
    """The pandas function that fits raking weights on one small table.

    It is built as a closure so that it is shipped to the executors by value
    and needs nothing but pandas there.
    """

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        """Iterative proportional fitting of one weight per (gender, region) cell.

        ``table`` holds the sample cells (kind 'cell') and the reference margins
        (kind 'gender' and 'region'), all as counts. Target margins are the
        reference shares times the sample size; weights start at 1 and are
        scaled to each margin in turn until both match within the tolerance.
        """
        cells = table[table.kind == "cell"].reset_index(drop=True)
        ref_g = table[table.kind == "gender"].set_index("gender")["n"].astype(float)
        ref_r = table[table.kind == "region"].set_index("region")["n"].astype(float)
        for name, sample, ref in (("gender", set(cells.gender), set(ref_g.index)), ("region", set(cells.region), set(ref_r.index))):
            if sample != ref:
                raise ValueError(f"{name} categories differ between the editions: {sorted(sample ^ ref)}")
        n = cells["n"].astype(float)
        total = n.sum()
        target_g = ref_g / ref_g.sum() * total
        target_r = ref_r / ref_r.sum() * total
        w = pd.Series(1.0, index=cells.index)
        for _ in range(max_iterations):
            w = w * cells.gender.map(target_g / (n * w).groupby(cells.gender).sum())
            w = w * cells.region.map(target_r / (n * w).groupby(cells.region).sum())
            got_g = (n * w).groupby(cells.gender).sum()
            got_r = (n * w).groupby(cells.region).sum()
            err = max(
                ((got_g - target_g[got_g.index]).abs() / target_g[got_g.index]).max(),
                ((got_r - target_r[got_r.index]).abs() / target_r[got_r.index]).max(),
            )
            if err < tolerance:
                break
        else:
            raise ValueError(f"weights do not meet both margins after {max_iterations} rounds; the error is still {err:.2g}")
        return pd.DataFrame(
            {"gender": cells.gender, "region": cells.region, "n": cells["n"].astype("int64"), "weight": w, "weighted": n * w}
        )

    return fit


def rake_weights(unified: DataFrame, sample_prefix: str = "2025", reference_edition: str = "2024") -> DataFrame:
    """Weights per (gender, region) cell that make the sample edition match the
    reference edition's gender and region margins.

    Spark reduces both editions to counts (one row per cell or margin
    category, however many respondents); the fit then runs on that small
    table in one task.
    """
    sample = raking_rows(unified, sample_prefix)
    reference = unified.where(
        (F.col("edition") == F.lit(reference_edition)) & F.col("gender").isin(list(GENDERS)) & is_filled("region")
    )
    cells = sample.groupBy("gender", "region").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("cell").alias("kind"), "gender", "region", "n"
    )
    ref_g = reference.groupBy("gender").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("gender").alias("kind"), "gender", F.lit(None).cast("string").alias("region"), "n"
    )
    ref_r = reference.groupBy("region").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("region").alias("kind"), F.lit(None).cast("string").alias("gender"), "region", "n"
    )
    table = cells.unionByName(ref_g).unionByName(ref_r)
    return table.groupBy(F.lit(0).alias("_fit")).applyInPandas(raking_fitter(), schema=_WEIGHTS_SCHEMA)


def weighted_seniority_share(
    unified: DataFrame, sample_prefix: str = "2025", reference_edition: str = "2024"
) -> DataFrame:
    """Seniority shares of the sample edition after raking to the reference margins."""
    weights = rake_weights(unified, sample_prefix, reference_edition).select("gender", "region", "weight")
    rows = raking_rows(unified, sample_prefix).where(is_filled("seniority"))
    counts = rows.groupBy("gender", "region", "seniority").agg(F.count(F.lit(1)).alias("n"))
    per_level = counts.join(weights, ["gender", "region"]).groupBy("seniority").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("weight")).alias("weighted")
    )
    total = per_level.agg(F.sum("weighted")).scalar()
    return per_level.select("seniority", "n", "weighted", (F.lit(100.0) * F.col("weighted") / total).alias("pct"))
