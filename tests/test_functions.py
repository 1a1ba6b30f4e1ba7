"""Column expressions: blanks, markers, choice splitting and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveylake.functions.format import format_count, format_percent, share_label
from surveylake.functions.text import choice_pieces, genai_status, is_blank, is_filled, is_high_pay, normal_form


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0]["out"]


def test_blank_and_filled(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("  a ",), ("\t",)], "v string")
    got = [(r.b, r.f) for r in df.select(is_blank("v").alias("b"), is_filled("v").alias("f")).collect()]
    assert got == [(False, False), (True, False), (True, False), (False, True), (False, True)]


def test_choice_pieces_keep_empty_and_repeated(spark):
    assert _one(spark, choice_pieces("v"), "SQL ,SQL,") == ["SQL", "SQL", ""]
    assert _one(spark, choice_pieces("v"), "Python, SQL") == ["Python", "SQL"]
    assert _one(spark, choice_pieces("v"), "Cloud B,  Cloud C") == ["Cloud B", "Cloud C"]
    assert _one(spark, choice_pieces("v"), "Own (rack, colo)") == ["Own (rack", "colo)"]
    assert _one(spark, choice_pieces("v"), "") == [""]
    assert _one(spark, choice_pieces("v"), None) is None


def test_high_pay_markers(spark):
    assert _one(spark, is_high_pay("v"), "de R$ 16.001 a R$ 20.000") is True
    assert _one(spark, is_high_pay("v"), "Acima de R$ 40.001") is True
    assert _one(spark, is_high_pay("v"), "de R$ 20.001 a R$ 40.000") is False
    assert _one(spark, is_high_pay("v"), None) is None


def test_genai_status(spark):
    assert _one(spark, genai_status("v"), "Uso pago, Não utilizo IA") == "Não usa"
    assert _one(spark, genai_status("v"), "não utilizo IA") == "Usa IA"
    assert _one(spark, genai_status("v"), "") == "Usa IA"
    assert _one(spark, genai_status("v"), None) is None


def test_normal_form(spark):
    assert _one(spark, normal_form("v"), "  Júnior ") == "júnior"


def test_labels(spark):
    assert _one(spark, format_percent(F.col("v"), 0), 12.5, "v double") == "12%"
    assert _one(spark, format_percent(F.col("v"), 1), 28.571, "v double") == "28,6%"
    assert _one(spark, format_percent(F.col("v"), 1), 1234.56, "v double") == "1234,6%"
    assert _one(spark, format_count(F.col("v")), 1234567.5, "v double") == "1.234.568"
    assert _one(spark, share_label(F.col("v")), 5.99, "v double") == ""
    assert _one(spark, share_label(F.col("v")), 6.0, "v double") == "6%"


def test_percent_labels_round_like_python(spark):
    values = [i / 8 for i in range(0, 800)] + [x * 100 / 7 for x in range(0, 8)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.out for r in df.select(format_percent(F.col("v"), 1).alias("out")).collect()]
    assert got == [f"{v:.1f}".replace(".", ",") + "%" for v in values]


def test_submission_time_layouts(spark):
    import datetime as dt

    from surveylake.functions.time import parse_submission_time

    values = ["2025-11-30 08:08:37", "30/11/2025 08:08", "31/02/2025 08:08", "2025-11-30 24:00:00",
              "2025-11-30 08:08:60", " 2025-11-30 08:08:37", "2025-11-30T08:08:37", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(parse_submission_time(F.col("v")).alias("t")).collect()]
    assert got == [dt.datetime(2025, 11, 30, 8, 8, 37), dt.datetime(2025, 11, 30, 8, 8)] + [None] * 7


def test_submission_day_ignores_session_time_zone(spark, sf_small):
    from surveylake.plans import quality as Q
    from tests.compare import spark_rows

    base = spark_rows(Q.daily_submissions(spark, sf_small))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = spark_rows(Q.daily_submissions(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base
