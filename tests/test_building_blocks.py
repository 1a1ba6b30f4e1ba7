"""Building-block jobs whose result SQL cannot state: headers, stamps, sinks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from surveylake.plans import building_blocks as B
from surveylake.sources.tables import read_table


def test_header_jobs_keep_rows_and_make_names_unique(spark, sf_small):
    exports = {e.edition: read_table(spark, sf_small, e.source_table) for e in B.read_manifest(spark, sf_small)}
    rows = {edition: raw.count() for edition, raw in exports.items()}
    assert len(rows) == 3
    for job in (B.normalize_headers_job, B.dedupe_headers_job, B.stamp_lineage_job, B.conform_schema_job):
        df = job(spark, sf_small)
        assert len(df.columns) == len(set(df.columns))
        assert {r["edition"]: r["count"] for r in df.groupBy("edition").count().collect()} == rows
    doubled = B.dedupe_headers_job(spark, sf_small)
    assert set(doubled.columns) == {"edition"}.union(*({c, f"{c}_1"} for raw in exports.values() for c in raw.columns))
    raw = exports["2024"]
    first = doubled.where("edition = '2024'").select(*[B.col_ref(c).cast("string") for c in raw.columns])
    assert first.exceptAll(raw.select(*[B.col_ref(c).cast("string") for c in raw.columns])).count() == 0


def test_stamp_lineage_sets_edition(spark, sf_small):
    df = B.stamp_lineage_job(spark, sf_small)
    assert {"ano_pesquisa", "data_ingestao_silver"} <= set(df.columns)
    editions = {e.edition for e in B.read_manifest(spark, sf_small)}
    assert {tuple(r) for r in df.select("edition", "ano_pesquisa").distinct().collect()} == {(e, e) for e in editions}


def test_tuple_headers_job_cleans_the_tuple_edition(spark, sf_small):
    df = B.tuple_headers_job(spark, sf_small)
    assert df.count() == read_table(spark, sf_small, "wave_2023").count()


def test_tuple_headers_job_keeps_every_tuple_edition(spark, sf_small, monkeypatch):
    first = next(e for e in B.read_manifest(spark, sf_small) if e.header_style == B.TUPLE)
    monkeypatch.setattr(B, "read_manifest", lambda *_: [first, replace(first, edition="again")])
    rows = read_table(spark, sf_small, first.source_table).count()
    counts = B.tuple_headers_job(spark, sf_small).groupBy("edition").count().collect()
    assert {r["edition"]: r["count"] for r in counts} == {first.edition: rows, "again": rows}


def test_parquet_sink_round_trip(spark, sf_small):
    df = B.parquet_sink_job(spark, sf_small)
    raw = read_table(spark, sf_small, "wave_2024")
    assert df.drop("ano_pesquisa", "data_ingestao_silver").exceptAll(raw.toDF(*df.columns[:-2])).count() == 0
    assert df.count() == raw.count()


def test_report_sink_and_crosstab(spark, sf_small):
    assert B.report_sink_job(spark, sf_small).count() == 10
    wide = B.crosstab_job(spark, sf_small)
    assert wide.columns[0] == "edition" and wide.columns[1:] == sorted(wide.columns[1:])
    total = wide.select(sum(F.col(f"`{c}`") for c in wide.columns[1:]).alias("t")).agg(F.sum("t")).collect()[0][0]
    answered = B.unified_view(spark, sf_small).where(B.is_filled("work_model")).count()
    assert total == answered
