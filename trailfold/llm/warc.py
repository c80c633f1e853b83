"""Web archives of stored pages, and their records as a table of chunks.

Writing: each task appends its pages to one gzip-compressed WARC 1.1 archive,
a member for every record. Of pages with equal payloads the one with the
largest id is written in full and the others become revisit records that
refer to it; small payloads are always written in full.

Reading: archives are streamed into rows of (record id, chunk number). A chunk
holds a bounded piece of the payload and the digest of all bytes up to its
end, so a record of any size passes through without being held as a whole, and
its last chunk carries the digest of the full payload.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailfold.llm.batches import ddl, record_batch
from trailfold.session import ensure_checkpoint_dir

CHUNK = 1 << 20
#: Payloads below this size are stored again instead of referred to.
LEAST_REVISIT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNKS = {
    "record_id": "string", "chunk_no": "long", "record_type": "string", "refers_to": "string",
    "payload": "binary", "bytes_so_far": "long", "sha1_so_far": "string", "last": "boolean",
}


def record_uri(page_id: int) -> str:
    return f"urn:page:{page_id}"


def page_of(uri: str) -> int:
    return int(uri.rpartition(":")[2])


def _head(kind: str, page_id: int, url: str | None, date: str, sha1: str, size: int, more: list[str], length: int) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_uri(page_id)}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {''.join(url.split())}"] if url else []),
        f"WARC-Payload-Digest: sha1:{sha1}",
        f"X-Payload-Length: {size}",
        *more,
        f"Content-Length: {length}",
    ]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches):
        files, path = fs.FileSystem.from_uri(folder)
        # A repeated attempt writes another archive; only the returned name counts.
        name, written = f"{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(path, recursive=True)
        with files.open_output_stream(posixpath.join(path, name), compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, html, sha1, size, refers_to = (c[row].as_py() for c in batch.columns)
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                        if refers_to is None:
                            body = (html or "").encode()
                            more = ["Content-Type: application/http; msgtype=response"]
                            member.write(_head("response", page_id, url, date, sha1, size, more, len(HTTP_HEAD) + size))
                            member.write(HTTP_HEAD)
                            member.write(body)
                        else:
                            more = [
                                "Content-Type: application/http; msgtype=response",
                                f"WARC-Profile: {REVISIT_PROFILE}",
                                f"WARC-Refers-To: <{record_uri(refers_to)}>",
                            ]
                            member.write(_head("revisit", page_id, url, date, sha1, size, more, len(HTTP_HEAD)))
                            member.write(HTTP_HEAD)
                        member.write(b"\r\n\r\n")
                    written += 1
        yield record_batch({"archive": "string", "records": "long"}, ([name], [written]))

    return run


def write_archives(
    pages: DataFrame, folder: str, date: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write all pages below `folder`; returns the archives' names and record counts.

    Null payloads are empty. Rows without an id are left out: a record needs one.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("sha1"),
        F.octet_length(html).cast("long").alias("size"),
    )
    large = F.col("size") >= LEAST_REVISIT
    stored = rows.where(large).groupBy("sha1", "size").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n"))
    # Written before the join: many equal pages can then be split between tasks.
    stored = stored.where("n > 1").select(F.concat_ws(":", "sha1", "size").alias("payload"), "stored_id").checkpoint()
    # Pages that can't be revisits get a key of their own.
    payload = F.when(large, F.concat_ws(":", "sha1", "size")).otherwise(F.col("page_id").cast("string"))
    refers_to = F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id"))
    marked = rows.withColumn("payload", payload).join(stored, "payload", "left")
    return marked.select("page_id", "url", "html", "sha1", "size", refers_to).mapInArrow(_write(folder, date), "archive string, records long")


def _header(lines) -> dict[str, str]:
    """The named fields up to the empty line; empty at the end of the archive."""
    fields = {}
    for line in iter(lines.readline, b""):
        name, colon, value = line.decode("utf-8", "replace").strip().partition(":")
        if colon:
            fields[name.lower()] = value.strip()
        elif not name and fields:
            break
    return fields


def _chunks(stream, fields: dict[str, str], chunk: int):
    """Rows of one record; the payload begins after the HTTP header."""
    left, sha1, size = int(fields["content-length"]), hashlib.sha1(), 0
    while left:
        line = stream.readline()
        left -= len(line)
        if line == b"\r\n":
            break
    record_id, refers_to = (fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
    kind = fields["warc-type"]
    if kind == "revisit":
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        yield record_id, 0, kind, refers_to, b"", int(fields["x-payload-length"]), digest, True
        return
    number = 0
    while True:
        piece = stream.read(min(chunk, left))
        left -= len(piece)
        size += len(piece)
        sha1.update(piece)
        yield record_id, number, kind, None, piece, size, sha1.hexdigest(), not left
        if not left:
            return
        if not piece:
            raise EOFError(f"{record_id} ends early")
        number += 1


def _read(folder: str, chunk: int):
    def run(batches):
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(posixpath.join(path, name), compression=None) as raw, gzip.open(raw) as stream:
                    rows, size = [], 0
                    while fields := _header(stream):
                        for row in _chunks(stream, fields, chunk):
                            rows.append(row)
                            size += len(row[4])
                            if size >= 8 * chunk or len(rows) >= 4096:
                                yield record_batch(CHUNKS, list(zip(*rows, strict=True)))
                                rows, size = [], 0
                    if rows:
                        yield record_batch(CHUNKS, list(zip(*rows, strict=True)))

    return run


def read_chunks(spark: SparkSession, folder: str, archives: list[str], chunk: int = CHUNK) -> DataFrame:
    """The records of the named archives as rows of (record_id, chunk_no)."""
    if not archives:
        return spark.createDataFrame([], ddl(CHUNKS))
    names = spark.createDataFrame([(a,) for a in archives], "archive string").repartition(len(archives), "archive")
    return names.mapInArrow(_read(folder, chunk), ddl(CHUNKS))


def archived_records(spark: SparkSession, folder: str, archives: list[str]) -> DataFrame:
    """One row per archived page with the size and digest of its full payload."""
    to_page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_chunks(spark, folder, archives).where("last").select(
        to_page("record_id").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"),
        "record_type",
        to_page("refers_to").alias("refers_to"),
    )
