"""Generic operators: dense shares, top-k, crosstab, conformance and coercion."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveylake.operators.aggregate import crosstab, share_within
from surveylake.operators.rank import top_k
from surveylake.operators.schema import Target, apply_numeric_coercion, coerce_numeric_types, conform_schema, union_editions


def test_share_within_is_dense(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "z")], "g string, c string")
    got = {(r.grp, r.category): (r.n, r.pct) for r in share_within(df, "g", "c").collect()}
    assert got == {
        ("a", "x"): (2, pytest.approx(200 / 3)),
        ("a", "y"): (1, pytest.approx(100 / 3)),
        ("a", "z"): (0, 0.0),
        ("b", "x"): (0, 0.0),
        ("b", "y"): (0, 0.0),
        ("b", "z"): (1, 100.0),
    }


def test_share_within_null_group_and_category(spark):
    df = spark.createDataFrame([(None, "x"), ("a", None), ("a", "x")], "g string, c string")
    got = {(r.grp, r.category): r.n for r in share_within(df, "g", "c").collect()}
    assert got == {(None, "x"): 1, (None, None): 0, ("a", "x"): 1, ("a", None): 1}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from(["x", "y", "", " "])), min_size=1, max_size=40))
def test_share_within_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, c string").repartition(3)
    got = {(r.grp, r.category): (r.n, r.pct) for r in share_within(df, "g", "c").collect()}
    counts = defaultdict(int)
    for g, c in rows:
        counts[(g, c)] += 1
    groups = {g for g, _ in rows}
    cats = {c for _, c in rows}
    totals = {g: sum(v for (gg, _), v in counts.items() if gg == g) for g in groups}
    expected = {(g, c): (counts[(g, c)], 100.0 * counts[(g, c)] / totals[g]) for g in groups for c in cats}
    assert got.keys() == expected.keys()
    for k, (n, pct) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(pct)
    for g in groups:
        assert sum(p for (gg, _), (_, p) in got.items() if gg == g) == pytest.approx(100.0)


def test_top_k_ties_by_label_and_plan(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "label string, n long")
    out = top_k(df, "n", k=3, highlight=1)
    assert [(r.rank, r.label, r.highlighted) for r in out.orderBy("rank").collect()] == [
        (1, "c", True), (2, "a", False), (3, "b", False)
    ]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_crosstab_zero_cells(spark):
    df = spark.createDataFrame([("e1", "F"), ("e1", "M"), ("e2", "M")], "e string, g string")
    got = sorted(tuple(r) for r in crosstab(df, "e", "g", ["F", "M"], index_name="e").collect())
    assert got == [("e1", 1, 1), ("e2", 0, 1)]


def test_conform_schema_missing_sources_and_casts(spark):
    df = spark.createDataFrame([(7, "x", 30)], "id bigint, name string, age int")
    targets = [
        Target("respondent_id", "string", "id"),
        Target("label", "string", "absent"),
        Target("work_model", "string", None),
        Target("age", "int", "age"),
    ]
    out = conform_schema(df, targets)
    assert out.columns == ["respondent_id", "label", "work_model", "age"]
    assert out.collect()[0] == ("7", None, None, 30)
    with pytest.raises(ValueError):
        conform_schema(df, targets, strict=True)


def test_conform_schema_fails_instead_of_nulling_overflow(spark):
    df = spark.createDataFrame([(3_000_000_000,)], "v bigint")
    with pytest.raises(Exception):
        conform_schema(df, [Target("age", "int", "v")]).collect()


def test_union_keeps_every_row(spark):
    a = spark.createDataFrame([(1,), (1,)], "v int")
    b = spark.createDataFrame([(1,)], "v int")
    assert union_editions([a, b]).count() == 3


def test_coerce_numeric_types(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "x", "", "+3", " 1", None, "1d", "1\n")],
        "a string, b string, c string, d string, e string, f string, g string, h string, i string",
    )
    extra = spark.createDataFrame([("22", "2e3", "y", "", "-4", "2", None, "2", "2")], df.schema)
    got = {r.column_name: r.coerced_type for r in coerce_numeric_types(df.unionByName(extra)).collect()}
    assert got == {
        "a": "bigint", "b": "double", "c": "string", "d": "string", "e": "bigint",
        "f": "string", "g": "string", "h": "string", "i": "string",
    }


def test_apply_numeric_coercion(spark):
    df = spark.createDataFrame([("1", "x", ""), ("", "1", "2.5"), (None, "", "1e2")], "a string, b string, c string")
    df = df.withColumn("d", F.lit("1.50").cast("decimal(10,2)"))
    types = {r.column_name: r.coerced_type for r in coerce_numeric_types(df).collect()}
    got = apply_numeric_coercion(df, types)
    assert got.dtypes == [("a", "bigint"), ("b", "string"), ("c", "double"), ("d", "double")]
    assert [tuple(r) for r in got.collect()] == [(1, "x", None, 1.5), (None, "1", 2.5, 1.5), (None, "", 100.0, 1.5)]
