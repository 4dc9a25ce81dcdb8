"""Web pages as WARC archives: writing them, and reading them back record by record.

Every record is a gzip member of its own, so a reader can go through an
archive of any size with a small buffer.  It inflates step by step, takes the
record's length from its headers, and checks the payload against its digest.

Archives are written and read by the executors through Arrow's file systems,
so a folder may be local and shared, or lie in an object store or HDFS.  An
archive counts once its task's row in the table of archives is committed; what
a lost task leaves behind is never read.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.session import ship_package
from claimwright.sources.storage import new_run_dir, stored

# An archive is closed once it has this many bytes; the usual size is about a gigabyte.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    fields = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, inflated as it is read."""
    data = stream.read(READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records in order; one whose length or payload digest is wrong raises an error."""
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = headers(head)
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('warc-record-id')}: the content length is wrong")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        revisit = fields["warc-type"] == "revisit"
        if not revisit and sha1(payload).digest() != digest:
            raise ValueError(f"{fields['warc-record-id']}: the payload digest is wrong")
        yield {"record_id": fields["warc-record-id"].strip("<>"), "target_uri": fields["warc-target-uri"],
               "record_type": fields["warc-type"], "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
               "payload_bytes": int(headers(http)["content-length"]), "payload_digest": digest.hex(),
               "payload": None if revisit else payload}


def write_archives(records: DataFrame, folder: str, date: str = "2024-02-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (record_id, target_uri, payload, refers_to) rows to archives under ``folder``.

    Returns the committed table of archives: (path, records).  NULL URIs and
    payloads are empty; line breaks in a URI are removed.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        system.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["path", "records"])

        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(name, compression=None)
                clean = "".join((uri.as_py() or "").splitlines())
                data = record(record_id.as_py(), clean, date, payload.as_py() or b"", refers_to.as_py())
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    rows = records.select("record_id", "target_uri", F.col("payload").cast("binary"), "refers_to")
    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives (path), each archive read from start to end by one task."""
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.int64() if " long" in f else pa.binary() if " binary" in f else pa.string() for f in RECORD.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for found in read_records(stream):
                        rows.append(found)
                        size += len(found["payload"] or b"") + 500
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))

    # A row group for each archive would be one task for all of them.
    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads the largest key is kept, the others name it.

    Payloads under ``least_bytes`` and rows without a key are always kept.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    digest = F.when((F.octet_length(body) >= least_bytes) & F.col(key).isNotNull(), F.sha2(body, 256))
    # A page's columns stay together in one, so none can clash with those used here.
    kept = [c for c in pages.columns if c != "refers_to"]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(key).alias("page"), digest.alias("digest"))
    digests = rows.select("page", "digest").where("digest IS NOT NULL")
    largest = digests.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only what repeats a payload is joined back, by key and payload, as a key may stand for several payloads.
    repeats = digests.join(largest, "digest").where("page < refers_to").select("page", "digest", "refers_to").distinct()
    return rows.join(repeats, ["page", "digest"], "left").select("row.*", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, then report the records found in them."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = with_revisits(pages, "page_id", "html").select(
        F.coalesce(urn("page_id"), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("target_uri"),
        F.col("html").alias("payload"), urn("refers_to").alias("refers_to"))
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    page = lambda c: F.expr(f"try_cast(substring({c}, 10) AS long)")
    return read_archives(write_archives(records, folder), folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
