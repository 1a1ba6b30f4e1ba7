"""Plan properties of every read-only job: no pairing of rows, no Python in the
hot path, pruned scans."""

from __future__ import annotations

import pytest

from surveylake.plans import building_blocks as B
from surveylake.plans import jobs

READ_ONLY_JOBS = [
    "top_roles", "seniority_by_edition", "high_pay_volume", "high_pay_rate", "gender_by_edition",
    "gender_by_seniority", "top_languages", "top_clouds", "genai_by_edition", "genai_by_seniority",
    "region_by_edition", "work_model_by_edition", "gender_crosstab", "salary_band_share",
    "high_pay_gap_by_seniority", "high_pay_rate_by_region", "language_reach", "top_languages_by_edition",
    "language_pairs", "cloud_by_role", "genai_by_role", "work_model_by_seniority", "seniority_by_region",
    "ethnicity_by_edition", "education_by_seniority", "gender_by_seniority_by_edition",
    "seniority_share_change", "role_rank_by_edition", "normalized_top_roles", "answer_variants",
    "respondents_cube", "null_profile", "age_profile", "state_region_conflicts", "impute_region",
    "multi_select_audit", "respondents_by_edition", "duplicate_rows", "daily_submissions",
    "mapping_coverage", "coerce_numeric", "comment_top_words", "approx_age_quantiles",
    "approx_distinct_respondents", "language_heavy_hitters", "quarantine_answer_events",
    "pulse_wide_responses", "pulse_completion_funnel", "pulse_dropoff", "pulse_hourly_activity",
    "pulse_sessions", "pulse_time_to_complete", "pulse_late_events", "pulse_answer_counts",
    "pulse_answer_revisions", "pulse_top_languages", "pulse_device_mix", "pulse_hourly_active_approx",
    "pulse_arrival_lag_quantiles", "pulse_vs_latest_seniority", "pulse_answer_latency", "experience_by_seniority",
    "disability_share_by_edition", "ideal_vs_current_work_model",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_row_pairing_and_no_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_used_columns(spark, sf_small):
    plan = _plan(jobs.gender_by_edition(spark, sf_small))
    assert "ReadSchema: struct<genero:string>" in plan
    assert "PushedFilters: [In(genero" in plan


def test_latest_edition_filter_removes_other_exports(spark, sf_small):
    plan = _plan(jobs.top_roles(spark, sf_small))
    assert "wave_2025_2026" in plan and "wave_2023" not in plan and "wave_2024" not in plan


def test_report_counts_scan_each_export_once(spark, sf_small):
    from surveylake.plans.editions import unified_view
    from surveylake.plans.report import report_cells

    plan = _plan(report_cells(unified_view(spark, sf_small)))
    for export in ("wave_2023", "wave_2024", "wave_2025_2026"):
        assert plan.count(f"{export}.parquet]") == 1


def test_building_blocks_have_no_row_pairing(spark, sf_small):
    for name in ("share_within", "select_categories", "crosstab", "incidence_rate", "top_k", "rank_highlight"):
        plan = _plan(getattr(B, f"{name}_job")(spark, sf_small))
        for node in FORBIDDEN:
            assert node not in plan, f"{name} plans {node}"
