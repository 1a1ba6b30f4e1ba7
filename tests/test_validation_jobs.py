"""Validation jobs against brute-force versions computed with pyarrow and pandas."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from surveylake.operators.headers import cleaned_names
from surveylake.plans import jobs
from surveylake.plans import quality as Q

EDITIONS = {"2023": ("wave_2023", "tuple"), "2024": ("wave_2024", "plain"), "2025_2026": ("wave_2025_2026", "plain")}


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def _cleaned_frame(root, edition):
    table, style = EDITIONS[edition]
    df = pq.read_table(f"{root}/{table}.parquet").to_pandas()
    df.columns = cleaned_names(list(df.columns), style)
    df["ano_pesquisa"] = edition
    return df


def test_ingest_metadata_matches_the_exports(spark, source):
    sf_small = source
    got = {(r.edition, r.position): (r.raw_header, r.column_name, r.data_type, r.row_count)
           for r in jobs.ingest_editions(spark, sf_small).collect()}
    for edition, (table, style) in EDITIONS.items():
        schema = pq.read_schema(f"{sf_small}/{table}.parquet")
        rows = pq.read_metadata(f"{sf_small}/{table}.parquet").num_rows
        names = cleaned_names(schema.names, style)
        for i, (raw, name) in enumerate(zip(schema.names, names), start=1):
            assert got[(edition, i)][:2] == (raw, name)
            assert got[(edition, i)][3] == rows
        assert got[(edition, len(names) + 1)] == (None, "ano_pesquisa", "string", rows)
        assert got[(edition, len(names) + 2)] == (None, "data_ingestao_silver", "timestamp", rows)


def test_mapping_coverage_brute_force(spark, source):
    sf_small = source
    cmap = pq.read_table(f"{sf_small}/column_map.parquet").to_pandas()
    got = {(r.edition, r.target_column): (r.source_column, r.present, r.filled)
           for r in jobs.mapping_coverage(spark, sf_small).collect()}
    assert len(got) == 15 * len(EDITIONS)
    for edition in EDITIONS:
        df = _cleaned_frame(sf_small, edition)
        for _, m in cmap[cmap.edition == edition].iterrows():
            present = m.source_column in df.columns
            filled = int(df[m.source_column].notna().sum()) if present else 0
            assert got[(edition, m.target_column)] == (m.source_column, present, filled)
    assert got[("2023", "work_model")] == (None, False, 0)


def test_mapping_coverage_strict_fails_on_absent_source(spark, scratch, sf_small):
    import pandas as pd

    root = f"{scratch}/strict_sources"
    for name in ("wave_2023", "wave_2024", "wave_2025_2026", "edition_manifest"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    cmap = pq.read_table(f"{sf_small}/column_map.parquet").to_pandas()
    cmap.loc[cmap.target_column == "gender", "source_column"] = "no_such_column"
    spark.createDataFrame(pd.DataFrame(cmap)).write.mode("overwrite").parquet(f"{root}/column_map.parquet")
    assert {r.present for r in Q.mapping_coverage(spark, root).where("target_column = 'gender'").collect()} == {False}
    with pytest.raises(ValueError):
        Q.mapping_coverage(spark, root, strict=True)


def _python_type(values):
    kept = [v for v in values if v is not None and v != ""]
    if not kept:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in kept):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in kept):
        return "double"
    return "string"


def test_coerce_numeric_brute_force(spark, source):
    sf_small = source
    got = {(r.edition, r.column_name): r.coerced_type for r in jobs.coerce_numeric(spark, sf_small).collect()}
    for edition, (table, style) in EDITIONS.items():
        t = pq.read_table(f"{sf_small}/{table}.parquet")
        names = cleaned_names(t.schema.names, style)
        for raw, name in zip(t.schema.names, names):
            if str(t.schema.field(raw).type) != "string":
                assert (edition, name) not in got
                continue
            assert got[(edition, name)] == _python_type(t.column(raw).to_pylist())


def test_extra_copies_are_whole_rows(spark, scratch):
    rows = [("1", None, 2), ("1", None, 2), ("1", None, 2), ("1", "null", 2), ("2", "a", None), ("2", "a", None)]
    path = f"{scratch}/extra_copies"
    spark.createDataFrame(rows, "id string, answer string, n int").repartition(3).write.parquet(path)
    got = Q.extra_copies(spark.read.parquet(path))
    assert got.columns == ["id", "answer", "n"]
    assert sorted(map(tuple, got.collect()), key=str) == [("1", None, 2), ("1", None, 2), ("2", "a", None)]
