"""What raises or lowers the odds of high pay when the other answers are the same."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.text import is_high_pay
from surveylake.plans.concurrency import run_concurrently

FACTORS = ("gender", "region", "education", "job_role", "seniority")
DRIVERS_SCHEMA = "edition string, factor string, key string, odds_ratio double"


def pay_drivers(rows: DataFrame) -> DataFrame:
    """One row per edition, factor and category: its rows, those with high pay, and the odds ratio.

    Each edition has a logistic model of its own, with a penalty of half the sum
    of the squared coefficients; an odds ratio compares a category with the
    factor's average one. A missing answer is a category. Editions in which all
    or none have high pay have no model and no rows here. Respondents are counted
    by their answers first, and the models are fitted to those counts.
    """
    spark = rows.sparkSession
    # A missing answer needs a text that no answer can have.
    keys = [F.coalesce(F.concat(F.lit("="), F.col(f)), F.lit("-")).alias(f) for f in FACTORS]
    paid = rows.where("salary_band is not null").select("edition", *keys, is_high_pay().cast("double").alias("high"))
    cells = paid.groupBy("edition", *FACTORS, "high").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # One row per edition.
    sizes = cells.groupBy("edition").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("high")).alias("high")).where("high > 0 and high < n").collect()

    def fit(size) -> list[tuple]:
        own = cells.where(F.col("edition") == size.edition).cache()
        indexer = StringIndexer(inputCols=list(FACTORS), outputCols=[f"{f}_at" for f in FACTORS], stringOrderType="alphabetAsc").fit(own)
        encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{f}_is" for f in FACTORS], dropLast=False)
        indexed = indexer.transform(own)
        encoded = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(encoder.fit(indexed).transform(indexed))
        # Spark averages the loss over the rows, so the penalty is shared among them too.
        model = LogisticRegression(
            labelCol="high", weightCol="n", regParam=1 / size.n, elasticNetParam=0.0, standardization=False, tol=1e-14, maxIter=1000
        ).fit(encoded)
        own.unpersist()
        out, at = [], 0
        for factor, labels in zip(FACTORS, indexer.labelsArray, strict=True):
            b = [float(x) for x in model.coefficients.toArray()[at : at + len(labels)]]
            at += len(labels)
            # At the minimum they add up to 0; this takes away what the search left.
            middle = math.fsum(b) / len(b)
            out += [(size.edition, factor, label, math.exp(x - middle)) for label, x in zip(labels, b, strict=True)]
        return out

    odds = spark.createDataFrame([row for part in run_concurrently(fit, sizes) for row in part], DRIVERS_SCHEMA)
    each = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("key")) for f in FACTORS])
    counts = cells.select("edition", "n", "high", F.inline(each)).groupBy("edition", "factor", "key").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum(F.col("n") * F.col("high")).cast("bigint").alias("high_pay")
    )
    category = F.when(F.col("key") != "-", F.expr("substring(key, 2)"))
    return counts.join(odds, ["edition", "factor", "key"]).select("edition", "factor", category.alias("category"), "n", "high_pay", "odds_ratio")
