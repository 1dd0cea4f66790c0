"""Web archives: write them, make every record its own gzip member, read by index.

Crawlers often compress a whole archive as one gzip stream, so that a reader
must inflate everything before the record it wants.  The normaliser inflates
such a stream once, front to back, writes every record as a gzip member of its
own, and notes each member's offset and length in a sidecar index.  Any record
can then be read on its own.

Tasks write files under new names into a folder that all machines share, and
only the files of finished tasks are listed, so a repeated task leaves no
double records.  Files are opened with pyarrow's file systems, which cover
local, HDFS, S3 and GCS paths.  Paths of Spark's S3 connector (``s3a://``) work as
they are; credentials then come from the machine's AWS settings, not from Spark's.

Defined results for unusual rows: a null html is an empty payload; a null url
leaves out the target; a null page_id ranks below all others and is null again
when read back; repeated rows that are the largest page_id are all responses; an
empty table gives no archives and an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, stored
from lakeshelf.session import run_folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20  # an archive is closed once it holds this much payload
_LEVEL = 3
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_uri(path: str) -> str:
    """The path as pyarrow spells it: all of Spark's S3 schemes are ``s3``."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme.lower() in ("s3a", "s3n") else path


def open_to_write(path: str) -> BinaryIO:
    system, inner = fs.FileSystem.from_uri(file_uri(path))
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def open_to_read(path: str) -> BinaryIO:
    system, inner = fs.FileSystem.from_uri(file_uri(path))
    return system.open_input_file(inner)


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str) -> int | None:
    number = uri.strip("<>").rsplit(":", 1)[1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           revisits: bool, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header but no payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the table holds no crawl time
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%")
    if revisits:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _page_uri(refers_to)}
    else:
        block += payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Raw lines and fields up to the empty line; nothing at the end of the stream."""
    raw, fields = b"", {}
    while line := stream.readline():
        raw += line
        if line == b"\r\n":
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return raw, fields


def records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """(whole record, fields, block) of each record in an inflated archive."""
    while True:
        raw, fields = _header(stream)
        if not raw:
            return
        block = stream.read(int(fields["content-length"]))
        yield raw + block + stream.read(4), fields, block


def _archive_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, target, held = None, None, 0
        for batch in batches:
            closed = []
            for row in zip(*batch.columns):
                if target is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    raw, held = open_to_write(path), 0
                    target = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=_LEVEL, mtime=0)
                data = record(*(x.as_py() for x in row))
                target.write(data)
                held += len(data)
                if held >= ARCHIVE_BYTES:
                    target.close()
                    raw.close()
                    closed.append(path)
                    target = None
            yield pa.RecordBatch.from_arrays([pa.array(closed, pa.string())], names=["archive"])
        if target is not None:
            target.close()
            raw.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])

    return write


def write_archives(pages: DataFrame, folder: str,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write pages to archives of one gzip stream each; returns their paths.

    Of equal payloads with at least ``min_revisit_bytes``, the one with the
    largest page_id is stored and the others refer to it.
    """
    rows = pages.select("page_id", "url", as_bytes(F.col("html")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= min_revisit_bytes)
                .groupBy(F.col("digest").alias("same"))
                .agg(F.max("page_id").alias("stored_in"), F.count("*").alias("n"))
                .where(F.col("n") > 1).drop("n"))
    revisits = F.col("same").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_in"))
    marked = rows.join(repeated, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "payload", "digest", revisits, "stored_in")
    return stored(marked.mapInArrow(_archive_writer(folder), "archive string"), "archives")


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and a sidecar index each.

    Returns (archive, index) paths.  An index line holds the offset and length
    of a member, the record's type and its id.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for source in batch.column(0).to_pylist():
                path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                with open_to_read(source) as raw, gzip.GzipFile(fileobj=raw) as stream, \
                        open_to_write(path) as target, open_to_write(path + ".idx") as index:
                    for whole, fields, _ in records(stream):
                        member = gzip.compress(whole, _LEVEL, mtime=0)
                        target.write(member)
                        entry = {"offset": at, "length": len(member), "type": fields["warc-type"],
                                 "id": fields["warc-record-id"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        at += len(member)
                done.append((path, path + ".idx"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in done], pa.string()) for i in (0, 1)],
                names=["archive", "index"])

    spread = archives.repartition(max(1, archives.count()), "archive")
    return stored(spread.mapInArrow(rewrite, "archive string, index string"), "archive-indexes")


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each inflated on its own by its index entry."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                with open_to_read(archive) as data, open_to_read(index) as entries:
                    for entry in map(json.loads, entries.read().splitlines()):
                        data.seek(entry["offset"])
                        member = gzip.decompress(data.read(entry["length"]))
                        rows.append(_parsed(member))
                        if len(rows) == 1000:
                            yield _batch(rows)
                            rows = []
                yield _batch(rows)

    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, """page_id long, payload_bytes long, payload_digest string,
                             record_type string, refers_to long, payload binary""")


def _parsed(member: bytes) -> tuple:
    _, fields, block = next(records(io.BytesIO(member)))
    http = io.BytesIO(block)
    _, http_fields = _header(http)
    payload, refers_to = http.read(), None
    digest = hashlib.sha1(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        refers_to = _page_of(fields["warc-refers-to"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        payload = None
    return (_page_of(fields["warc-record-id"]), int(http_fields["content-length"]), digest,
            fields["warc-type"], refers_to, payload)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())],
        names=list(kinds))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and describe the records read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(pages, run_folder(spark, "archives"))
    normalized = normalize_archives(archives, run_folder(spark, "normalized-archives"))
    return read_records(normalized).drop("payload")
