"""Tables that change from one complete version to the next.

A change writes new files beside the old ones and then a small version file
that names the folder of every part. Readers follow the newest version file, so
a change is visible at once and as a whole, and a job that stops halfway changes
nothing. Parts that a change does not concern keep their folders, and earlier
versions stay readable.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Changes that were made at the same time are put on top of each other in at most so many attempts.
MAX_ATTEMPTS = 50


@dataclass(frozen=True)
class Version:
    """A version's number (0 before the first), and for every part its folder and what else is known of it."""

    number: int = 0
    parts: dict[str, dict] = field(default_factory=dict)


class VersionedTable:
    """The versions of one table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/_versions/{name}".rstrip("/"))

    def numbers(self) -> list[int]:
        """All versions, oldest first."""
        folder = self._path("")
        if not self._files.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._files.listStatus(folder)]
        return sorted(int(n[:-5]) for n in names if re.fullmatch(r"[0-9]+\.json", n))

    def version(self, number: int) -> Version:
        """One version, whether or not it is still the newest."""
        stream = self._files.open(self._path(f"{number}.json"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(number, json.loads(text))

    def latest(self) -> Version:
        """The newest version; one without parts if there is none."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else Version()

    def new_folder(self, part: str) -> str:
        """A folder for new files of a part, used by nobody else."""
        return f"{self.root}/{part}/{uuid.uuid4().hex}"

    def commit(self, change: Callable[[dict[str, dict]], dict[str, dict]]) -> Version:
        """Makes what ``change`` does to the newest version's parts the next version.

        The version file appears under its name complete or not at all. If another
        job was faster, the change is applied to that job's version.
        """
        options = self._hadoop.Options
        context = self._hadoop.FileContext.getFileContext(self._path("").toUri(), self.spark._jsc.hadoopConfiguration())
        never_replace = self.spark._sc._gateway.new_array(getattr(self.spark._jvm, "org.apache.hadoop.fs.Options$Rename"), 1)
        never_replace[0] = getattr(options, "Rename").NONE
        for _ in range(MAX_ATTEMPTS):
            before = self.latest()
            after = Version(before.number + 1, change(dict(before.parts)))
            draft, final = self._path(f"draft-{uuid.uuid4().hex}"), self._path(f"{after.number}.json")
            stream = self._files.create(draft, False)
            try:
                stream.write(bytearray(json.dumps(after.parts, ensure_ascii=False).encode("utf-8")))
            finally:
                stream.close()
            try:
                context.rename(draft, final, never_replace)
                return after
            except Exception:
                if not self._files.exists(final):
                    raise
        raise RuntimeError(f"{self.root}: other jobs changed the table {MAX_ATTEMPTS} times in a row")


def partition_folder(column: str, value: str) -> str:
    """``column=value`` with the characters escaped that mean something in a path."""
    return f"{column}=" + re.sub(r'[\x00-\x1f"#%\'*/:=?\\\x7f{\[\]^]', lambda m: f"%{ord(m[0]):02X}", value)


def read_parts(table: VersionedTable, version: Version, parts: Iterable[str], schema: T.StructType) -> DataFrame:
    """The rows of some parts of a version, whose names are partition folders (``column=value``).

    A filter on the partition column leaves out whole folders. Parts that the version lacks are empty.
    """
    folders = [version.parts[p]["folder"] for p in parts if p in version.parts]
    if not folders:
        return table.spark.createDataFrame([], schema)
    return table.spark.read.schema(schema).option("basePath", table.root).parquet(*folders)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when any file at ``path`` is added, removed or written again; the files themselves are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    facts = F.xxhash64("path", "length", F.unix_micros(F.col("modificationTime").cast("timestamp")))
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(facts.cast("decimal(38,0)"))).first()
    return "-".join(str(x) for x in row)
