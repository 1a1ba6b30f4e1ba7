"""Laws the results must obey whatever the data."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from surveylake.operators.schema import UNIFIED_NAMES
from surveylake.plans import analyses as A
from surveylake.plans import jobs
from surveylake.plans.comments import EMAIL_PATTERN, PHONE_PATTERN
from surveylake.plans.editions import unified_view


def test_redacted_comments_hold_no_personal_data(spark, sf_medium):
    email, phone = re.compile(EMAIL_PATTERN), re.compile(PHONE_PATTERN, re.ASCII)
    rows = jobs.redact_comments(spark, sf_medium).collect()
    assert rows
    for r in rows:
        assert not email.search(r.comment) and not phone.search(r.comment)


def test_redaction_keeps_other_text(spark):
    # Made-up comment with an address and a phone number.
    df = spark.createDataFrame([("a", "1", "fale: x.y@mail.com.br\nou (11) 91234-5678 ok")], "edition string, respondent_id string, comment string")
    from surveylake.plans.comments import redact_comments

    assert redact_comments(df).collect()[0].comment == "fale: [email]\nou [phone] ok"


def test_normalized_roles_ignore_case_and_outer_spaces(spark, sf_small):
    unified = unified_view(spark, sf_small)
    base = sorted(tuple(r) for r in A.normalized_top_roles(unified).collect())
    varied = unified.withColumn(
        "job_role",
        F.when(F.col("job_role").isNull(), None)
        .when(F.length("job_role") % 2 == 0, F.concat(F.lit("  "), F.upper("job_role"), F.lit(" ")))
        .otherwise(F.upper("job_role")),
    ).select(*UNIFIED_NAMES)
    assert sorted(tuple(r) for r in A.normalized_top_roles(varied).collect()) == base


def test_comment_words_ignore_case(spark, sf_small):
    from surveylake.plans.comments import comment_rows, comment_top_words

    comments = comment_rows(spark, sf_small)
    upper = comments.withColumn("comment", F.upper("comment"))
    assert sorted(tuple(r) for r in comment_top_words(upper).collect()) == sorted(
        tuple(r) for r in comment_top_words(comments).collect()
    )


def test_share_groups_total_100(spark, sf_small):
    unified = unified_view(spark, sf_small)
    for fn in (A.region_by_edition, A.cloud_by_role, A.genai_by_seniority, A.seniority_by_region):
        totals = fn(unified).groupBy("grp").agg(F.sum("pct").alias("t")).collect()
        assert all(abs(r.t - 100.0) < 1e-9 for r in totals)


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    from tests.compare import spark_rows

    names = ("multi_select_audit", "null_profile", "language_reach", "harmonize_editions", "dedupe_respondents")
    before = {n: spark_rows(getattr(jobs, n)(spark, odd_dir)) for n in names}
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        after = {n: spark_rows(getattr(jobs, n)(spark, odd_dir)) for n in names}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert after == before
