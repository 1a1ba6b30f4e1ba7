"""Versioned tables: whole changes, untouched neighbours, stops halfway and changed exports."""

from __future__ import annotations

import os
import shutil

import pytest

from surveylake.operators.schema import UNIFIED_COLUMNS
from surveylake.plans import jobs
from surveylake.plans import unified_table as U
from surveylake.plans.editions import unified_view
from surveylake.sources.parquet import parquet_sink
from surveylake.sources.tables import read_table
from surveylake.sources.versions import Version, VersionedTable, partition_folder
from tests.compare import spark_rows


@pytest.fixture()
def source(sf_small, scratch, request) -> str:
    """A source folder of the test's own, so that it can change."""
    folder = f"{scratch}/sources_{request.node.name}"
    os.makedirs(folder)
    for name in os.listdir(sf_small):
        if name.startswith(("wave", "column_map", "edition_manifest", "questions", "answer_events")):
            shutil.copy(f"{sf_small}/{name}", folder)
    return folder


def _files(root: str, edition: str) -> dict[str, int]:
    return {
        f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns
        for d, _, names in os.walk(f"{root}/{U.edition_part(edition)}")
        for n in names
    }


def test_jobs_leave_other_editions_untouched(spark, source):
    root = U.unified_table(spark, source).root
    expected = spark_rows(unified_view(spark, source))
    assert spark_rows(jobs.harmonize_editions(spark, source)) == expected
    before = {e: _files(root, e) for e in ("2023", "2024", "2025_2026")}
    for _ in range(2):
        assert spark_rows(jobs.refresh_one_edition(spark, source)) == expected
        pulse = jobs.append_pulse_to_unified(spark, source)
        assert {r.edition for r in pulse.select("edition").distinct().collect()} == {"pulse_2026"}
    assert spark_rows(jobs.harmonize_editions(spark, source)) == expected
    after = {e: _files(root, e) for e in before}
    assert (after["2023"], after["2025_2026"]) == (before["2023"], before["2025_2026"])
    # The refreshed edition has new files, and the old ones still serve earlier versions.
    assert after["2024"].items() > before["2024"].items()
    counts = {r.edition: r.rows for r in jobs.catalog_table(spark, source).collect()}
    assert counts == {e: read_table(spark, source, f"wave_{e}").count() for e in before}


def test_changed_exports_are_noticed(spark, source):
    jobs.harmonize_editions(spark, source)
    os.rename(f"{source}/wave_2023.parquet", f"{source}/earlier")
    parquet_sink(spark.read.parquet(f"{source}/earlier").limit(5), f"{source}/wave_2023.parquet")
    assert jobs.harmonize_editions(spark, source).where("edition = '2023'").count() == 5
    assert spark_rows(jobs.harmonize_editions(spark, source)) == spark_rows(unified_view(spark, source))


def test_a_stop_before_the_switch_changes_nothing(spark, source, monkeypatch):
    expected = spark_rows(jobs.harmonize_editions(spark, source))

    def stop(self, change):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.refresh_one_edition(spark, source)
    table = U.unified_table(spark, source)
    assert spark_rows(U.stored_rows(table, table.latest(), ["2023", "2024", "2025_2026"])) == expected


def test_changes_made_at_the_same_time_are_both_kept(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/both_kept")
    assert table.latest() == Version()

    def slow(parts):
        if not parts:
            VersionedTable(spark, table.root).commit(lambda p: p | {"b": {"folder": "é"}})
        return parts | {"a": {"folder": "x"}}

    after = table.commit(slow)
    assert (after.number, after.parts) == (2, {"a": {"folder": "x"}, "b": {"folder": "é"}})
    assert table.numbers() == [1, 2] and table.version(1).parts == {"b": {"folder": "é"}}


def test_versions_show_what_changed(spark, source):
    table, version, _ = U.bring_up_to_date(spark, source)
    rows = U.stored_rows(table, version, ["2024"])
    fewer = rows.where("gender is not null")
    part = U.write_edition(table, "2024", fewer)
    table.commit(lambda parts: parts | part)
    back = table.commit(lambda parts: parts | {U.edition_part("2024"): version.parts[U.edition_part("2024")]})
    got = {(r.version, r.edition): (r.rows, r.added, r.removed) for r in U.version_changes(table, table.numbers()).collect()}
    n, left = rows.count(), fewer.count()
    first = version.number
    assert got[first, "2024"] == (n, n, 0)
    assert got[first + 1, "2024"] == (left, 0, n - left) and got[back.number, "2024"] == (n, n - left, 0)
    assert got[back.number, "2023"][1:] == (0, 0)


def test_labels_with_path_characters(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/odd labels")
    label = "20/24: é=%x"
    part = U.write_edition(table, label, spark.createDataFrame([("1",)], "respondent_id string").selectExpr(
        "respondent_id", *[f"cast(null as {t}) {c}" for c, t in UNIFIED_COLUMNS if c not in ("respondent_id", "edition")]))
    version = table.commit(lambda parts: part)
    assert partition_folder("edition", label) in version.parts
    assert [r.edition for r in U.stored_rows(table, version, [label]).collect()] == [label]
