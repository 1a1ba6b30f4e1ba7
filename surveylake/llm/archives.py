"""Converting ARC web archives, the format before WARC, and reading WARC archives.

An ARC record is one line of fields and as many bytes as its last field says.
Which fields there are depends on the version that the archive's first record
declares. A WARC record says the same in named header lines, and more: an
identifier, a type and a digest of the payload, which the converter makes up
from the ARC record. Captures whose payload was archived before become revisit
records without payload that refer to the first one.

Archives are read whole, one per task at a time, so writers keep them small
(``RECORDS_PER_FILE``). Payloads are shuffled compressed.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields before the length in each version's record line, the URL first.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type"),
    b"2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename"),
}
#: Payloads below this size are archived again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Records in one archive file.
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = (
    "record_id string, type string, uri string, ip string, date string, content_type string, head binary, "
    "payload binary, payload_bytes long, payload_digest string"
)
RECORDS = (
    "record_id string, type string, uri string, date string, refers_to string, head string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(data: bytes) -> Iterator[tuple[int, str, dict[str, str], bytes]]:
    """Offset, URL, fields and document of every record, the version blocks included.

    The URL may hold spaces. A record line that lacks fields, an unknown version
    or a document shorter than declared is an error: the archive is damaged.
    """
    fields: tuple[str, ...] = ARC_FIELDS[b"1"]
    at = 0
    while at < len(data):
        if data[at : at + 1] == b"\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end] if end >= 0 else data[at:]
        version_block = line.startswith(b"filedesc://")
        names = ARC_FIELDS[b"1"] if version_block else fields
        url, *values = line.rsplit(b" ", len(names) + 1)
        if len(values) != len(names) + 1 or not values[-1].isdigit():
            raise ValueError(f"damaged record line at byte {at}: {line[:80]!r}")
        document = data[end + 1 : end + 1 + int(values[-1])]
        if len(document) < int(values[-1]):
            raise ValueError(f"the record at byte {at} ends early")
        if version_block:
            version = document.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown archive version {version[:20]!r}")
            fields = ARC_FIELDS[version]
        yield at, url.decode("utf-8", "replace"), {n: v.decode("latin-1") for n, v in zip(names, values, strict=False)}, document
        at = end + 1 + len(document)


def _capture(archive: str, offset: int, url: str, fields: dict[str, str], document: bytes) -> tuple:
    """An ARC record as the parts of a WARC record."""
    date = fields["date"].ljust(14, "0")
    stamp = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    # The same archive always gives the same identifiers, also when a task runs again.
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{offset}").urn
    head, payload = b"", document
    if url.startswith("filedesc://"):
        kind, media = "warcinfo", "text/plain"
    elif document.startswith(b"HTTP/"):
        kind, media = "response", "application/http;msgtype=response"
        head, gap, payload = document.partition(b"\r\n\r\n")
        head += gap
    else:
        kind, media = "resource", fields["content_type"]
    digest = hashlib.sha256(payload).hexdigest()
    return record_id, kind, url, fields["ip"], stamp, media, head, zlib.compress(payload, 1), len(payload), digest


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a few megabytes at most."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


_ARROW = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}


def _arrow(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all ARC files below ``path``, gzipped or not (``CAPTURES``).

    ``payload`` is zlib-compressed; its size and digest are the original's.
    """
    schema = _arrow(CAPTURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name = batch.column(0)[i].as_py().rsplit("/", 1)[-1]
                data = _unpacked(batch.column(1)[i].as_py())
                yield from _batches((_capture(name, *record) for record in arc_records(data)), schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, CAPTURES)


def write_records(records: DataFrame, path: str, end: str) -> None:
    """Writes the binary column ``record`` to gzipped files, each followed by ``end``."""
    writer = records.select(F.col("record").cast("string")).write.option("lineSep", end).option("compression", "gzip")
    # Close to the default level in size, at half the time.
    writer = writer.option("zlib.compress.level", "THREE")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _header_number(head: Column, name: str) -> Column:
    """The whole number in an HTTP header, or null."""
    return F.regexp_extract(head.cast("string"), rf"(?i)\r\n{name}: (-?\d+)", 1).try_cast("long")


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str, number_header: str | None = None) -> None:
    """Converts all ARC files below ``arc_path`` to WARC files in the new folder ``warc_path``.

    Of responses with equal payloads of ``MIN_REVISIT_BYTES`` or more, the
    earliest (then that with the smallest URL) keeps the payload; the others
    refer to it. If captures are numbered in the HTTP header ``number_header``,
    the smallest number goes before the date. Every record is written, repeated
    ones too.
    """
    captures = read_arc(spark, arc_path)
    number = F.lit(None).cast("long") if number_header is None else _header_number(F.col("head"), number_header)
    repeated = (
        captures.where((F.col("type") == "response") & (F.col("payload_bytes") >= MIN_REVISIT_BYTES))
        .groupBy("payload_digest")
        .agg(F.min(F.struct(number.isNull(), number, "date", "uri", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", "first")
    )
    schema = pa.schema([("record", pa.binary())])

    def lines(row: dict) -> tuple[bytes]:
        first = row["first"] if row["type"] == "response" else None
        revisit = first is not None and first["record_id"] != row["record_id"]
        block = row["head"] if revisit else row["head"] + zlib.decompress(row["payload"])
        header = {
            "WARC-Type": "revisit" if revisit else row["type"],
            "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": row["date"],
            "WARC-Target-URI": row["uri"],
            "WARC-IP-Address": row["ip"],
            "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
            "Content-Type": row["content_type"],
        }
        if revisit:
            header |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": f"<{first['record_id']}>",
                "WARC-Refers-To-Date": first["date"],
                "WARC-Refers-To-Target-URI": first["uri"],
            }
        header["Content-Length"] = len(block)
        text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
        return (text.encode() + block,)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (dict(zip(batch.schema.names, (c[i].as_py() for c in batch.columns), strict=True)) for i in range(batch.num_rows))
            yield from _batches(map(lines, rows), schema)

    write_records(captures.join(repeated, "payload_digest", "left").mapInArrow(run, "record binary"), warc_path, "\r\n\r\n")


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header (names in lower case) and block of every record."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no record at byte {at}")
        named = (line.partition(": ") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        header = {name.lower(): value for name, _, value in named}
        block = data[end + 4 : end + 4 + int(header["content-length"])]
        yield header, block
        at = end + 4 + len(block) + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path`` (``RECORDS``).

    ``payload_bytes`` is the size that the HTTP head declares, if it does: that
    of the full payload also where a revisit record leaves it out. ``payload``
    is null there. ``refers_to`` is the identifier of the record with it.
    """
    schema = _arrow(RECORDS)

    def row(header: dict[str, str], block: bytes) -> tuple:
        head, payload = b"", block
        if header.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        declared = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
        revisit = header["warc-type"] == "revisit"
        size = int(declared.get(b"content-length", len(payload))) if revisit else len(payload)
        return (
            header["warc-record-id"].strip("<>"),
            header["warc-type"],
            header.get("warc-target-uri"),
            header.get("warc-date"),
            header["warc-refers-to"].strip("<>") if revisit else None,
            head.decode("latin-1"),
            None if revisit else payload,
            size,
            header.get("warc-payload-digest", ":").split(":", 1)[1] if revisit else hashlib.sha256(payload).hexdigest(),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _batches((row(*r) for r in warc_records(_unpacked(batch.column(0)[i].as_py()))), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def capture_report(records: DataFrame, id_header: str) -> DataFrame:
    """One row per response or revisit record, named by the number in an HTTP header.

    ``refers_to`` is that number of the record with the payload.
    """
    number = _header_number(F.col("head"), id_header)
    captures = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", number.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )
    revisits = captures.where("record_type = 'revisit'")
    named = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    referring = revisits.join(named, "refers_to", "left").select(*columns, F.col("first").alias("refers_to"))
    return captures.where("record_type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to")).union(referring)
