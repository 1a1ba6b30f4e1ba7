"""Sketch error bounds, sampling laws, raking margins and model quality."""

from __future__ import annotations

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surveylake.functions.text import is_filled
from surveylake.operators.schema import UNIFIED_SCHEMA
from surveylake.plans import estimates as E
from surveylake.plans import jobs
from surveylake.plans.editions import unified_view


@pytest.fixture(scope="module")
def unified(spark, sf_medium):
    return unified_view(spark, sf_medium).cache()


def _rank_ok(sorted_values, value, p, tolerance):
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = p * len(sorted_values)
    return value in sorted_values and lo - tolerance <= target <= hi + tolerance


def test_age_quantiles_within_rank_error(unified):
    ages = {}
    for r in unified.where(F.col("age").between(16, 80)).select("edition", "age").collect():
        ages.setdefault(r.edition, []).append(r.age)
    for r in E.approx_age_quantiles(unified).collect():
        values = sorted(ages[r.edition])
        assert r.n == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert _rank_ok(values, q, p, 0.01 * len(values))


def test_distinct_respondents_within_five_percent(unified):
    exact = {r.edition: r.n for r in unified.groupBy("edition").agg(F.countDistinct("respondent_id").alias("n")).collect()}
    for r in E.approx_distinct_respondents(unified).collect():
        assert abs(r.approx_ids - exact[r.edition]) <= 0.05 * exact[r.edition]


def test_stratified_sample_bounds_and_seed(spark, sf_medium, unified):
    splits = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(splits)
    rows_a = Counter(tuple(r) for r in jobs.stratified_sample(spark, sf_medium, 11).collect())
    spark.conf.set(splits, "50k")
    try:
        rows_b = Counter(tuple(r) for r in jobs.stratified_sample(spark, sf_medium, 11).collect())
    finally:
        spark.conf.set(splits, before)
    assert rows_a == rows_b
    assert rows_a != Counter(tuple(r) for r in jobs.stratified_sample(spark, sf_medium, 12).collect())
    full = Counter(tuple(r) for r in unified.collect())
    assert all(full[k] >= v for k, v in rows_a.items())
    sizes = Counter(r.edition for r in unified.select("edition").collect())
    kept = Counter(k[-1] for k in rows_a.elements())
    for e, n in sizes.items():
        assert abs(kept[e] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_raking_matches_reference_margins(unified):
    weights = E.rake_weights(unified).collect()
    ref = unified.where((F.col("edition") == "2024") & F.col("gender").isin("Feminino", "Masculino") & is_filled("region"))
    sample_n = sum(r.n for r in weights)
    ref_n = ref.count()
    for key in ("gender", "region"):
        target = {r[key]: r["count"] * sample_n / ref_n for r in ref.groupBy(key).count().collect()}
        got = Counter()
        for r in weights:
            got[r[key]] += r.weighted
        for k, v in target.items():
            assert abs(got[k] - v) <= 1e-9 * v
        assert set(got) == set(target)


def test_raking_fails_on_unmatched_category(spark):
    rows = [("1", 30, "Feminino", None, None, "Sul", None, None, "Pleno", None, None, None, None, None, "2024"),
            ("2", 30, "Masculino", None, None, "Norte", None, None, "Pleno", None, None, None, None, None, "2025_2026")]
    df = spark.createDataFrame(rows, UNIFIED_SCHEMA)
    with pytest.raises(Exception):
        E.rake_weights(df).collect()


def test_weighted_shares_total_100(unified):
    assert sum(r.pct for r in E.weighted_seniority_share(unified).collect()) == pytest.approx(100.0)


def latest_rows_with_band(unified):
    return unified.where(F.col("edition").startswith("2025") & F.col("salary_band").isNotNull()).count()


def test_pulse_sketches_within_bounds(spark, sf_medium):
    events = spark.read.parquet(f"{sf_medium}/answer_events.parquet").dropDuplicates(["event_id"])
    exact = {
        r.hour: r.n
        for r in events.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
        .agg(F.countDistinct("respondent_token").alias("n"))
        .collect()
    }
    for r in jobs.pulse_hourly_active_approx(spark, sf_medium).collect():
        n = exact[r.hour]
        assert abs(r.approx_respondents - n) <= (2 if n < 40 else 0.05 * n)
    lags = sorted(
        (r.received_at - r.answered_at).total_seconds() for r in events.select("received_at", "answered_at").collect()
    )
    q = jobs.pulse_arrival_lag_quantiles(spark, sf_medium).collect()[0]
    assert q.n == len(lags)
    for p, v in ((0.5, q.p50), (0.95, q.p95), (0.99, q.p99)):
        assert _rank_ok(lags, v, p, 0.005 * len(lags))
