"""Tables that batches are merged into without writing the whole table each time.

A batch adds a run: its own rows, reduced to what can still matter. Reading
reduces all runs together. As soon as enough runs of one size are there, they are
merged into one of the next size, so each row is written again only as often as
the table has sizes. Every step is a new version of the table: a stop in between
loses nothing, and a batch that comes again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from surveylake.sources.versions import Version, VersionedTable

#: Runs of one size that are merged into one of the next.
RUNS = 8


@dataclass(frozen=True)
class MergedTable:
    """A table at ``root`` with rows of ``schema``.

    ``reduce`` gives the same for all rows at once as for parts that were reduced before.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    reduce: Callable[[DataFrame], DataFrame]

    def _versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.root)

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        # A run was reduced when it was written.
        return rows if len(folders) == 1 else self.reduce(rows).select(self.schema.names)

    def read(self, version: int | None = None) -> DataFrame:
        """All rows merged so far, or up to an earlier version."""
        table = self._versions()
        runs = table.latest() if version is None else table.version(version)
        return self._rows([facts["folder"] for facts in runs.parts.values()])

    def merge(self, batch: DataFrame) -> Version:
        """Adds the rows of ``batch`` and merges runs where enough have come together."""
        table = self._versions()
        version = self._replace(table, self.reduce(batch).select(self.schema.names), [], 0)
        while True:
            sizes = [facts["size"] for facts in version.parts.values()]
            full = [s for s in sorted(set(sizes)) if sizes.count(s) >= RUNS]
            if not full:
                return version
            old = [name for name, facts in version.parts.items() if facts["size"] == full[0]]
            version = self._replace(table, self._rows([version.parts[name]["folder"] for name in old]), old, full[0] + 1)

    def _replace(self, table: VersionedTable, rows: DataFrame, old: list[str], size: int) -> Version:
        folder = table.new_folder("runs")
        rows.write.parquet(folder)
        run = {folder.rsplit("/", 1)[-1]: {"folder": folder, "size": size}}
        return table.commit(lambda parts: {name: facts for name, facts in parts.items() if name not in old} | run)
