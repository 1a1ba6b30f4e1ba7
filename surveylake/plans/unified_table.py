"""The stored unified table that all jobs over one source folder share.

Every edition is a part of its own. A job lands only editions that are missing or
whose export, header style or column map changed since; the files of all others
stay as they are.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators.schema import UNIFIED_NAMES, UNIFIED_SCHEMA
from surveylake.plans.concurrency import run_concurrently
from surveylake.plans.editions import clean_edition, conform_editions
from surveylake.session import job_root
from surveylake.sources.parquet import parquet_scan, parquet_sink
from surveylake.sources.tables import Edition, read_column_map, read_export, read_manifest, table_path, targets_for
from surveylake.sources.versions import Version, VersionedTable, fingerprint, partition_folder, read_parts

#: Part of every edition's fingerprint: raise it when cleaning or mapping rules change.
RULES = 1


def unified_table(spark: SparkSession, source_root: str) -> VersionedTable:
    """The unified table of a source folder."""
    return VersionedTable(spark, job_root(spark, "unified_table", source_root))


def edition_part(edition: str) -> str:
    return partition_folder("edition", edition)


def write_edition(table: VersionedTable, edition: str, rows: DataFrame, **facts: object) -> dict[str, dict]:
    """Writes an edition's unified rows to a new folder; the result is what a commit adds to the parts."""
    folder = table.new_folder(edition_part(edition))
    parquet_sink(rows.select([c for c in UNIFIED_NAMES if c != "edition"]), folder)
    return {edition_part(edition): {"folder": folder, **facts}}


def land_edition(table: VersionedTable, source_root: str, edition: Edition, column_map: dict, raw: DataFrame | None = None, **facts: object) -> dict[str, dict]:
    """Writes an edition's cleaned table and its unified rows, each to a new folder.

    ``raw`` replaces the edition's export."""
    raw = read_export(table.spark, source_root, edition.source_table) if raw is None else raw
    cleaned = table.new_folder(f"_cleaned/{edition.edition}")
    parquet_sink(clean_edition(raw, edition.edition, edition.header_style), cleaned)
    rows = conform_editions({edition.edition: parquet_scan(table.spark, cleaned)}, column_map)
    return write_edition(table, edition.edition, rows, cleaned=cleaned, **facts)


def bring_up_to_date(spark: SparkSession, source_root: str, again: Collection[str] = ()) -> tuple[VersionedTable, Version, list[str]]:
    """Lands what is missing or changed, and the editions in ``again``, as one new version.

    Returns the table, its newest version and the labels of the manifest's editions.
    """
    table, editions, column_map = unified_table(spark, source_root), read_manifest(spark, source_root), read_column_map(spark, source_root)
    unknown = set(again) - {e.edition for e in editions}
    if unknown:
        raise ValueError(f"editions not in the manifest: {sorted(unknown)}")
    before = table.latest()

    def state(e: Edition) -> str:
        export = fingerprint(spark, table_path(source_root, e.source_table))
        return f"{RULES}|{export}|{e.source_table}|{e.header_style}|{targets_for(column_map, e.edition)}"

    states = dict(zip((e.edition for e in editions), run_concurrently(state, editions), strict=True))
    stale = [
        e for e in editions if e.edition in again or before.parts.get(edition_part(e.edition), {}).get("state") != states[e.edition]
    ]
    if stale:
        landed = run_concurrently(lambda e: land_edition(table, source_root, e, column_map, state=states[e.edition]), stale)
        before = table.commit(lambda parts: parts | {name: facts for part in landed for name, facts in part.items()})
    return table, before, [e.edition for e in editions]


def stored_rows(table: VersionedTable, version: Version, editions: Sequence[str]) -> DataFrame:
    """The unified rows of some editions in a version of the table."""
    return read_parts(table, version, [edition_part(e) for e in editions], UNIFIED_SCHEMA).select(*UNIFIED_NAMES)


def restore_editions(table: VersionedTable, number: int, editions: Collection[str]) -> Version:
    """Puts editions back to what they were in version ``number``, as a new version.

    No rows are read or written. An edition that version lacks is taken out; all
    others stay as they are.
    """
    earlier = table.version(number).parts
    names = {edition_part(e) for e in editions}
    return table.commit(lambda parts: {n: f for n, f in parts.items() if n not in names} | {n: f for n, f in earlier.items() if n in names})


def version_changes(table: VersionedTable, numbers: Sequence[int]) -> DataFrame:
    """What each of the versions ``numbers`` did to the one before it in that list.

    One row per version and edition with rows in either: ``rows``, ``respondents``
    (different ids), and the rows ``added`` and ``removed``. Equal rows are paired
    one to one, by a digest of all columns. Before the first version there is none.
    """
    spark = table.spark
    frames = []
    before = Version()
    for number in numbers:
        now = table.version(number)
        for part in sorted({*before.parts, *now.parts}):
            old, new = (read_parts(table, v, [part], UNIFIED_SCHEMA).select(*UNIFIED_NAMES) for v in (before, now))
            same = before.parts.get(part, {}).get("folder") == now.parts.get(part, {}).get("folder")
            counts = _paired(new if same else old, new) if part in now.parts else _paired(old, new)
            frames.append(counts.withColumn("version", F.lit(number)))
        before = now
    if not frames:
        return spark.createDataFrame([], "version int, edition string, rows long, respondents long, added long, removed long")
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.select("version", "edition", "rows", "respondents", "added", "removed")


def _paired(old: DataFrame, new: DataFrame) -> DataFrame:
    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in UNIFIED_NAMES]
    sides = [df.select("edition", "respondent_id", F.sha2(F.to_json(F.array(*values)), 256).alias("row"), F.lit(k).alias("side")) for k, df in ((0, old), (1, new))]
    count = [F.count_if(F.col("side") == k) for k in (0, 1)]
    # Copies of a row have one id, so a row's id is known from any of them.
    rows = sides[0].union(sides[1]).groupBy("edition", "row").agg(count[0].alias("old"), count[1].alias("new"), F.max(F.when(F.col("side") == 1, F.col("respondent_id"))).alias("id"))
    return rows.groupBy("edition").agg(
        F.sum("new").alias("rows"),
        F.count_distinct("id").alias("respondents"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
    )
