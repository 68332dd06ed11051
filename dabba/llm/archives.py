"""Converting legacy ARC web archives to WARC, and reading WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dabba.session import shared_dir

# Records whose payloads are equal are stored once from this size on.
REVISIT_BYTES = 100
# Records are handed on when they hold so many bytes.
BATCH_BYTES = 8 << 20
# A written file holds at most so many records, as a reader loads a whole file.
FILE_RECORDS = 10_000
# So many different repeated payloads are named to every executor, some 500
# bytes each; more are joined by a shuffle of the records.
BROADCAST_PAYLOADS = 200_000

ARC_SCHEMA = (
    "uri string, ip string, date string, record_id string, record_type string, content_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, uri string, date string, refers_to string, refers_to_uri string, "
    "head binary, payload_bytes long, payload_digest string"
)


def _opened(data: bytes) -> BinaryIO:
    """The content of a file, unpacked as it is read if it is gzip."""
    return gzip.GzipFile(fileobj=BytesIO(data)) if data[:2] == b"\x1f\x8b" else BytesIO(data)


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the content of each record of an ARC file, plain or gzip.

    The version block at the start names the fields of all header lines
    (version 1 has five, version 2 ten); the last is the content's length in
    bytes.  Only the first, the address, may itself contain spaces.
    """
    archive, fields = _opened(data), []
    while line := archive.readline():
        text = line.strip().decode("utf-8", "replace")
        if not text:
            continue
        length = int(text.rpartition(" ")[2])
        content = archive.read(length)
        if len(content) < length:
            raise ValueError(f"an ARC record declares {length} bytes but {len(content)} are left: {text[:200]}")
        if text.startswith("filedesc:"):
            fields = content.split(b"\n")[1].decode().split()
            continue
        if not fields:
            raise ValueError("an ARC file must start with a version block")
        values = text.rsplit(" ", len(fields) - 1)
        if len(values) < len(fields):
            raise ValueError(f"an ARC header line lacks fields: {text[:200]}")
        yield dict(zip(fields, values)), content


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with the empty line that ends it, and its payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, gap, payload = content.partition(b"\r\n\r\n")
    return head + gap, payload


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_at: int | None) -> Iterator[pa.RecordBatch]:
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += 500 + (len(row[size_at] or b"") if size_at is not None else 0)
        if held > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _arrow_schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in text.split(", "))])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files (plain or gzip) in a folder, with what WARC needs besides.

    The record id is made from the address, the time, the HTTP head and the
    payload, so a repeated conversion gives the same one.  A record with an HTTP response is
    of type response, any other a resource.
    """
    schema = _arrow_schema(ARC_SCHEMA)

    def record(fields: dict[str, str], content: bytes) -> tuple:
        head, payload = split_http(content)
        digest = hashlib.sha256(payload).hexdigest()
        stamp = fields["Archive-date"].ljust(14, "0")
        date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['URL']} {date} {digest} {head.decode('latin-1')}")
        kind = ("response", "application/http; msgtype=response") if head else ("resource", fields["Content-type"])
        return (fields["URL"], fields["IP-address"], date, f"<urn:uuid:{name}>", *kind, head, payload,
                len(payload), digest)

    def scan(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for data in batch.column(0):
                yield from _batches((record(*found) for found in parse_arc(data.as_py())), schema, 7)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(scan, ARC_SCHEMA)


@F.pandas_udf(BinaryType())
def _gzip_member(records: pd.Series) -> pd.Series:
    """Each record as a gzip member, less a last zero byte that the writer adds.

    The member ends with the record's size, whose last byte is zero below 16 MB.
    A larger record is followed by an empty member, which readers pass over.
    """
    members = (gzip.compress(record, 6, mtime=0) for record in records)
    return pd.Series([(m if m[-1] == 0 else m + gzip.compress(b"", mtime=0))[:-1] for m in members], dtype=object)


def convert_to_warc(records: DataFrame, path: str, first_by: Column | None = None) -> None:
    """Write records as read by ``read_arc`` to WARC files in the new folder ``path``.

    Each record is a gzip member of its own, so that a reader can start at any.
    Of the records with equal payloads of at least REVISIT_BYTES, the one that
    is first by ``first_by`` (by default the time, then the address) keeps
    its payload; the others become revisit records that refer to it and keep
    only their HTTP head.
    """
    first_by = F.struct("date", "uri") if first_by is None else first_by
    ordered = records.withColumn("place", F.struct(first_by.alias("by"), "record_id", "uri", "date"))
    repeated = (
        ordered.where(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("payload_digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1").select("payload_digest", "first")
    )
    shared_dir(records.sparkSession)
    repeated = repeated.checkpoint()
    if repeated.count() <= BROADCAST_PAYLOADS:
        repeated = F.broadcast(repeated)
    revisit = F.col("first").isNotNull() & (F.col("place") != F.col("first"))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.col("record_type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.col("first.record_id")),
            line("WARC-Refers-To-Target-URI", F.col("first.uri")),
            line("WARC-Refers-To-Date", F.col("first.date")),
        )).otherwise(F.lit("")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))
    (
        ordered.join(repeated, "payload_digest", "left").select(_gzip_member(whole).cast("string").alias("value"))
        .write.option("compression", "none").option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)
    )


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, with names in lower case, and the block of each record of a WARC file, plain or gzip."""
    archive = _opened(data)
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:200]!r}")
        fields = {}
        while (line := archive.readline().decode("utf-8")).strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError(f"a WARC record declares {length} bytes but {len(block)} are left")
        archive.read(4)
        yield fields, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files (plain or gzip) in a folder.

    The size and SHA-256 of a payload are taken from the payload itself; for a
    revisit, which has none, from the HTTP head and the record's header.
    """
    schema = _arrow_schema(WARC_SCHEMA)

    def record(fields: dict[str, str], block: bytes) -> tuple:
        head, payload = split_http(block)
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if fields["warc-type"] == "revisit":
            declared = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size = int(declared[1]) if declared else None
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
        return (
            fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
            fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"), head, size, digest,
        )

    def scan(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for data in batch.column(0):
                yield from _batches((record(*found) for found in parse_warc(data.as_py())), schema, None)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(scan, WARC_SCHEMA)
