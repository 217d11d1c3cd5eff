"""WARC archives of web pages, written and read as chunk rows.

A payload travels as rows of (record, chunk number, chunk) of bounded size.
The writer streams them into WARC 1.1 files, a gzip member per record; the reader streams the files
back as chunk rows that carry the running length and SHA-1 digest, so neither
side ever holds a whole record.

Payloads of at least ``LEAST_REVISIT`` bytes are stored once: of the pages
with equal payloads the one with the largest id is the ``response`` record,
the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.lineage import land, new_folder
from marquee.llm.files import new_file, open_file
from marquee.llm.tables import read_table

CHUNK_BYTES = 1 << 20
LEAST_REVISIT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "chunk_no bigint, chunk_bytes bigint, bytes_so_far bigint, digest_so_far string, last boolean, chunk binary"
)


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Pages (``page_id, url, html``) as chunk rows with record type, reference, length and digest.

    A null page is an empty payload; an empty payload and a revisit have one
    row without data. A null id never refers nor is referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest")
    ).withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    large = records.where((F.col("payload_bytes") >= LEAST_REVISIT) & F.col("page_id").isNotNull())
    stored = (
        large.groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    typed = records.join(stored, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("stored_id"), F.col("stored_id"))
    )
    data = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.greatest(F.ceil(F.octet_length("data") / chunk_bytes) - 1, F.lit(0))
    return (
        typed.withColumn("data", data)
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"))))
        .select(
            "page_id",
            "url",
            F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "chunk_no",
            F.expr(f"substring(data, cast(chunk_no * {chunk_bytes} + 1 as int), {chunk_bytes})").alias("chunk"),
        )
    )


def _header(r: dict, date: str) -> bytes:
    """The WARC header and the HTTP header of a record; the payload follows, if it is stored."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r['payload_bytes']}\r\n\r\n"
    stored = r["payload_bytes"] if r["record_type"] == "response" else 0
    lines = [
        "WARC/1.1",
        f"WARC-Type: {r['record_type']}",
        f"WARC-Record-ID: <urn:page:{r['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(r['payload_digest'])).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + stored}",
    ]
    if r["url"]:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in r["url"]))
    if r["record_type"] == "revisit":
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{r['refers_to']}>"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write chunk rows, each record's in order, as WARC files below ``folder``; returns the landed manifest.

    ``date`` is the capture date of the records. The manifest has ``path,
    records`` for each file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, press = 0, None
        with new_file(folder, f"pages-{TaskContext.get().partitionId():05d}", ".warc.gz") as (path, out):
            for batch in batches:
                data = batch.column("chunk")
                for i, r in enumerate(batch.drop_columns(["chunk"]).to_pylist()):
                    if r["chunk_no"] == 0:
                        if press:
                            out.write(press.compress(b"\r\n\r\n") + press.flush())
                        press = zlib.compressobj(1, wbits=31)  # a gzip member for each record
                        out.write(press.compress(_header(r, date)))
                        records += 1
                    out.write(press.compress(data[i].as_buffer()))
            if press:
                out.write(press.compress(b"\r\n\r\n") + press.flush())
        if records:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return land(chunks.mapInArrow(run, "path string, records bigint"), "warc-manifest")


def _fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, names in lower case, and the bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _records(path: str, chunk_bytes: int, payload: bool) -> Iterator[tuple]:
    """The chunk rows of one archive file, in the columns of ``_CHUNKS``."""
    with io.BufferedReader(open_file(path), 1 << 16) as file, gzip.GzipFile(fileobj=file) as stream:
        while version := stream.readline():
            if not version.strip():
                continue  # the blank lines between records
            warc, _ = _fields(stream)
            http, http_bytes = _fields(stream)
            left = int(warc["content-length"]) - http_bytes
            page = warc["warc-record-id"].removeprefix("<urn:page:").rstrip(">")
            to = warc.get("warc-refers-to", "").removeprefix("<urn:page:").rstrip(">")
            about = (
                None if page == "None" else int(page),
                warc.get("warc-target-uri"),
                warc["warc-type"],
                int(to) if to else None,
                int(http["content-length"]),
                b32decode(warc["warc-payload-digest"].partition(":")[2]).hex(),
            )
            digest, so_far, number = hashlib.sha1(), 0, 0
            while number == 0 or left:
                data = stream.read(min(left, chunk_bytes))
                if len(data) < min(left, chunk_bytes):
                    raise OSError(f"{path} ends within a record")
                digest.update(data)
                left -= len(data)
                so_far += len(data)
                yield *about, number, len(data), so_far, digest.copy().hexdigest(), not left, data if payload else None
                number += 1


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """The archives named in ``manifest.path`` as chunk rows, each record's in order.

    ``payload_bytes`` and ``payload_digest`` are those the record's header
    states; ``bytes_so_far`` and ``digest_so_far`` (SHA-1, hex) cover the
    stored chunks up to the row's own. Without ``payload`` the chunks are
    read and digested but not returned.
    """
    schema = T.StructType.fromDDL(_CHUNKS)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in _records(path, chunk_bytes, payload):
                    held.append(row)
                    size += len(row[-1] or b"") + 500
                    if size >= 4 * CHUNK_BYTES:
                        yield _batch(held, arrow)
                        held, size = [], 0
                if held:
                    yield _batch(held, arrow)

    files = manifest.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def archived_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the landed pages as WARC files, read them back and report each record.

    The length and digest of a response are those of the bytes read back; a
    revisit states them for the payload it refers to.
    """
    pages = read_table(spark, base_dir, "pages")
    manifest = write_archives(page_chunks(pages), new_folder(spark, "warc"))
    stored = F.col("record_type") == "response"
    return (
        read_archives(manifest, payload=False)
        .where("last")
        .select(
            "page_id",
            F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
            F.when(stored, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
            "record_type",
            "refers_to",
            "url",
        )
    )
