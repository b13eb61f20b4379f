"""WARC archives: writing captures as request, response and metadata records, and putting them together again.

A page's three records stand next to each other in an archive.  The request and
the metadata name the response they belong to in ``WARC-Concurrent-To``.
Pages with equal payloads are stored once: the page with the largest id (then
url) is the response, the others are revisits that refer to it.

Archives are written by Spark's text writer, one gzip file per task and
``RECORDS_PER_FILE`` pages, so any file system will do.  The reader goes through
each file record by record by ``Content-Length``, whatever a payload holds.

A null html is an empty payload; a null url leaves out the target header.  Rows
that repeat page_id, url and html are one capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens import workspace
from rxlens.llm.common import table

END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload binary, payload_bytes long, payload_digest string, fields string"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of binary data: eight groups of 20 bits, four digits each."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, headers: list[Column], block: Column) -> Column:
    """A record without the two line breaks that end it."""
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    lines = F.concat_ws("\r\n", F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: 1970-01-01T00:00:00Z"), *headers, length)
    return F.concat(lines, F.lit(END), block)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(page: Column, digest: Column) -> Column:
    """Names a page by its id, payload and url."""
    url = F.hex(F.xxhash64(page["url"]))
    return F.concat_ws(":", F.lit("<urn:page"), F.coalesce(page["page_id"].cast("string"), F.lit("")), digest, F.concat(url, F.lit(">")))


def write_archives(pages: DataFrame, path: str, min_payload: int = 0) -> None:
    """Write a capture of every page to gzip WARC files below ``path``.

    Payloads of fewer than ``min_payload`` bytes are never replaced by a revisit.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.struct("page_id", "url").alias("page"), html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    # Only payloads that occur more than once need an original; most don't.
    originals = (
        rows.where(F.octet_length("html") >= min_payload)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    joined = rows.join(originals, "digest", "left")
    own = _record_id(F.col("page"), F.col("digest"))
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page"))
    uri = _header("WARC-Target-URI", F.translate(F.col("page.url"), "\r\n", "  "))
    digest = _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END)
    )
    kind = [F.lit("Content-Type: application/http; msgtype=response")]
    response = _record("response", [_header("WARC-Record-ID", own), uri, digest, *kind], F.concat(http, "html"))
    refers = _header("WARC-Refers-To", _record_id(F.col("original"), F.col("digest")))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    again = _record("revisit", [_header("WARC-Record-ID", own), uri, digest, refers, profile, *kind], http)

    def side(name: str) -> Column:
        return F.regexp_replace(own, "^<urn:page", f"<urn:{name}")

    request = _record(
        "request",
        [_header("WARC-Record-ID", side("request")), _header("WARC-Concurrent-To", own), uri, F.lit("Content-Type: application/http; msgtype=request")],
        F.concat(F.lit("GET / HTTP/1.1"), F.lit(END)),
    )
    metadata = _record(
        "metadata",
        [_header("WARC-Record-ID", side("metadata")), _header("WARC-Concurrent-To", own), uri, F.lit("Content-Type: application/warc-fields")],
        F.concat(F.lit("charset: utf-8\r\nlength: "), F.length("html").cast("string"), F.lit("\r\n")),
    )
    capture = F.concat_ws(END, request, F.when(revisit, again).otherwise(response), metadata)
    (
        joined.select(capture.alias("value"))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive, as tuples in the order of RECORD."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        kind, payload, size, digest, fields = headers["warc-type"], None, None, None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if kind == "revisit":
                lengths = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                payload, size = None, int(lengths[0])
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
        elif kind == "metadata":
            fields = block.decode("utf-8")
        yield (
            kind, headers["warc-record-id"], headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), payload, size, digest, fields,
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip WARC files below ``path``."""
    names = [column.split()[0] for column in RECORD.split(", ")]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows, size = [], 0
                for row in records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    rows.append(row)
                    size += len(row[5] or b"") + 1000
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def captures(found: DataFrame, payloads: bool = True) -> DataFrame:
    """(capture_id, response, request, metadata): one row per capture, each record nested.

    Records meet at the response's id, which the others name as concurrent.  A
    request or metadata record without a response gives a row without one.
    Without ``payloads`` the payloads stay behind before the shuffle.
    """
    columns = [c for c in found.columns if payloads or c != "payload"]
    keyed = found.select(F.coalesce("concurrent_to", "record_id").alias("capture_id"), F.struct(*columns).alias("record"))

    def one(test: Column) -> Column:
        return F.first(F.when(test, F.col("record")), ignorenulls=True)

    kind = F.col("record.type")
    return keyed.groupBy("capture_id").agg(
        one(kind.isin("response", "revisit")).alias("response"),
        one(kind == "request").alias("request"),
        one(kind == "metadata").alias("metadata"),
    )


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and return each capture's payload and type."""
    pages = table(spark, data_dir, "pages")
    path = f"{workspace.run_folder(spark, 'archives')}/warc"
    write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType

    def page(record_id: Column) -> Column:
        return F.nullif(F.regexp_extract(record_id, "^<urn:page:([^:]*):", 1), F.lit("")).cast(id_type)

    return captures(read_archives(spark, path), payloads=False).select(
        page(F.col("capture_id")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
        F.col("response.target_uri").alias("target_uri"),
    )
