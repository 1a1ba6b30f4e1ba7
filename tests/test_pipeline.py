"""End-to-end landing, harmonising and publishing, storage round trips and plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveylake.operators.schema import UNIFIED_NAMES
from surveylake.plans import editions as ED
from surveylake.plans import report as R
from surveylake.plans.analyses import latest, top_roles
from surveylake.sources.catalog import catalog_table
from surveylake.sources.csv import csv_scan, csv_sink
from surveylake.sources.parquet import partitioned_scan, partitioned_sink
from surveylake.sources.tables import read_table
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def landed(spark, sf_small, scratch):
    root = f"{scratch}/pipeline"
    meta = ED.ingest_editions(spark, sf_small, f"{root}/cleaned")
    ED.harmonize_editions(spark, sf_small, f"{root}/cleaned", f"{root}/unified")
    return root, meta


def _unified(spark, root):
    """A fresh scan: a rewrite by an earlier test replaces the files."""
    return partitioned_scan(spark, f"{root}/unified")


def test_ingest_metadata(spark, sf_small, landed):
    _, meta = landed
    rows = meta.collect()
    for edition in ("2023", "2024", "2025_2026"):
        cols = [r for r in rows if r.edition == edition]
        names = [r.column_name for r in sorted(cols, key=lambda r: r.position)]
        assert len(names) == len(set(names))
        assert names[-2:] == ["ano_pesquisa", "data_ingestao_silver"]
        assert cols[-1].data_type == "timestamp" and cols[-1].raw_header is None
        raw = read_table(spark, sf_small, f"wave_{edition}")
        assert {r.row_count for r in cols} == {raw.count()}


def test_unified_equals_lazy_view(spark, sf_small, landed):
    unified = _unified(spark, landed[0])
    assert unified.columns == list(UNIFIED_NAMES)
    assert dict(unified.dtypes)["edition"] == "string"
    assert spark_rows(unified) == spark_rows(ED.unified_view(spark, sf_small))


def test_rerun_gives_the_same_table(spark, sf_small, landed):
    root = landed[0]
    before = spark_rows(_unified(spark, root))
    ED.ingest_editions(spark, sf_small, f"{root}/cleaned")
    again = ED.harmonize_editions(spark, sf_small, f"{root}/cleaned", f"{root}/unified")
    assert spark_rows(again) == before


def test_latest_filter_prunes_partitions(spark, landed):
    root = landed[0]
    df = latest(partitioned_scan(spark, f"{root}/unified")).select("job_role")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(edition" in plan and "StartsWith(edition" in plan
    assert "ReadSchema: struct<job_role:string>" in plan


def test_analyses_have_no_python_nodes(spark, sf_small):
    df = top_roles(ED.unified_view(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan


def test_report_publishes_twice_with_equal_results(spark, landed):
    root = landed[0]
    unified = _unified(spark, root)
    first = spark_rows(R.publish_report(spark, unified, f"{root}/report"))
    second = spark_rows(R.publish_report(spark, unified, f"{root}/report"))
    assert first == second
    assert sorted(os.listdir(f"{root}/report")) == sorted(R.REPORT_ANALYSES)
    assert spark_rows(partitioned_scan(spark, f"{root}/unified")) == spark_rows(unified)


def test_report_labels(spark, landed):
    root = landed[0]
    unified = _unified(spark, root)
    rows = R.publish_report(spark, unified, f"{root}/report").collect()
    for r in rows:
        if r.analysis == "high_pay_rate":
            assert r.value_label == f"{r.pct:.1f}".replace(".", ",") + "%"
        elif r.pct is None:
            assert r.value_label == f"{r.n:,}".replace(",", ".")
        else:
            assert r.value_label == ("" if r.pct < 6 else f"{r.pct:.0f}%")


def test_refresh_replaces_only_one_partition(spark, sf_small, landed):
    root = landed[0]
    before = spark_rows(_unified(spark, root))

    def stamp(edition):
        d = f"{root}/unified/edition={edition}"
        return {f: os.stat(f"{d}/{f}").st_mtime_ns for f in os.listdir(d)}

    kept = stamp("2023"), stamp("2025_2026")
    after = ED.refresh_edition(spark, sf_small, f"{root}/cleaned", f"{root}/unified", "2024")
    assert (stamp("2023"), stamp("2025_2026")) == kept
    assert spark_rows(after) == before


def test_catalog_table_sees_every_partition(spark, landed):
    root = landed[0]
    unified = _unified(spark, root)
    table = catalog_table(spark, "unified_for_test", f"{root}/unified")
    got = {r.edition: r["count"] for r in table.groupBy("edition").count().collect()}
    assert got == {r.edition: r["count"] for r in unified.groupBy("edition").count().collect()}


def test_partitioned_edition_stays_text(spark, scratch):
    df = spark.createDataFrame([("1", 2023), ("2", 2024)], "respondent_id string, e int").select(
        "respondent_id", F.col("e").cast("string").alias("edition")
    )
    path = f"{scratch}/numeric_editions"
    partitioned_sink(df, path)
    out = partitioned_scan(spark, path)
    assert dict(out.dtypes)["edition"] == "string"


def test_csv_round_trip(spark, scratch):
    # Made-up rows: a multi-line quoted answer, doubled quotes, a blank and a null.
    df = spark.createDataFrame(
        [(1, 'l1\nl2 "hi"', " ", None), (2, "plain", "x", "y")], "id int, a string, b string, c string"
    )
    path = f"{scratch}/csv_round_trip"
    csv_sink(df.coalesce(1), path)
    back = csv_scan(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == [(1, 'l1\nl2 "hi"', " ", None), (2, "plain", "x", "y")]
    assert dict(back.dtypes)["id"] == "int"


def test_landing_from_csv_exports(spark, sf_small, scratch):
    from surveylake.sources.parquet import parquet_sink
    from surveylake.sources.tables import CSV, read_manifest, table_path

    root = f"{scratch}/csv_sources"
    for e in read_manifest(spark, sf_small):
        csv_sink(read_table(spark, sf_small, e.source_table), f"{root}/{e.source_table}")
    for name in ("edition_manifest", "column_map"):
        parquet_sink(read_table(spark, sf_small, name), table_path(root, name))
    meta = ED.ingest_editions(spark, root, f"{scratch}/csv_cleaned", source_format=CSV)
    assert {r.edition for r in meta.collect()} == {"2023", "2024", "2025_2026"}
    landed = ED.harmonize_editions(spark, root, f"{scratch}/csv_cleaned", f"{scratch}/csv_unified")
    direct = ED.unified_view(spark, sf_small)
    # CSV has no empty-string value: an empty answer reads back as null.
    def empty_as_null(df):
        return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in df.dtypes])
    assert spark_rows(empty_as_null(landed)) == spark_rows(empty_as_null(direct))


def test_shared_report_counts_equal_separate_analyses(spark, odd_dir, scratch):
    from surveylake.operators.schema import union_editions

    unified = ED.unified_view(spark, odd_dir)
    published = spark_rows(R.publish_report(spark, unified, f"{scratch}/shared_report"))
    separate = spark_rows(union_editions(R.report_results(unified).values()))
    assert published == separate


def test_csv_reader_header_and_value_rules(spark, scratch):
    import os as _os

    # Made-up export: case-colliding, blank and dotted headers, a multi-line
    # quoted field with doubled quotes, empty fields, a short row, leading zeros.
    text = 'Q,q,,x.y,z,zip\n1,2,3,"l1\nl2 ""hi""","",007\n4,5,6, ,,010\n7,8\n'
    folder = f"{scratch}/csv_rules"
    _os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/export.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    df = csv_scan(spark, folder)
    assert df.dtypes == [("Q0", "int"), ("q1", "int"), ("_c2", "int"), ("x.y", "string"), ("z", "string"), ("zip", "int")]
    assert [tuple(r) for r in df.collect()] == [
        (1, 2, 3, 'l1\nl2 "hi"', None, 7),
        (4, 5, 6, " ", None, 10),
        (7, 8, None, None, None, None),
    ]
    from surveylake.operators.headers import normalize_headers

    assert normalize_headers(df).columns == ["q0", "q1", "c2", "x_y", "z", "zip"]


def test_ingestion_time_can_be_pinned(spark):
    import datetime as dt

    from surveylake.operators.schema import stamp_lineage

    pinned = dt.datetime(2026, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(1, "x")], "ano_pesquisa int, v string")
    out = stamp_lineage(df, "2024", pinned)
    assert out.columns == ["ano_pesquisa", "v", "data_ingestao_silver"]
    assert out.collect()[0] == ("2024", "x", pinned)
