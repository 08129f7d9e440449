"""Web archives (WARC) of pages, with repeated payloads kept once as revisit records.

Writing takes two steps. The pages first go into archives as they are, one response record
each. Their headers are then read back and shuffled by payload digest: of equal payloads the
record with the largest page id stays a response, and the others are joined to it and written
as revisits, without payload and with fresh headers. Only headers take part in that shuffle.

A record's text ends with the blank lines that separate records, so Spark's text writer with
that line separator writes valid archives, gzipped file by file. Reading trusts only each
record's Content-Length, never what a payload looks like.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import new_work_dir

VERSION = "WARC/1.1"
END = "\r\n\r\n"
# Stands for a NULL page id in a record's id.
NO_ID = "unknown"
BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Records of one archive file by the bytes of their payloads: one task reads a file as a whole, so it
# stays below Spark's limit of 2 GB.
FILES = {"small": (256 << 10, 7_500), "large": (16 << 20, 120), "huge": (1 << 31, 1)}
# Bytes that one batch to Spark holds.
BATCH_BYTES = 8 << 20


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: each 5 hex digits are 4 digits of base 32."""

    def digits(hex_digits: Column) -> Column:
        parts = [F.lpad(F.conv(F.substring(hex_digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
        return F.translate(F.upper(F.concat(*parts)), BASE32_HEX, BASE32)

    # A one-element array, so that the hash is computed once and not for every part.
    return F.transform(F.array(F.sha1(data)), digits)[0]


def _uri(url: Column) -> Column:
    """A URL that fits into one header line; pages without one get a name by their id."""
    return F.coalesce(F.regexp_replace(url, "[\\x00-\\x20\\x7F]", "%20"), F.lit("urn:unknown"))


def _record(kind: str, http: Column, body: Column, more: Column) -> Column:
    """One record but for its last blank lines. Its length counts the bytes of its block."""
    return F.concat(
        F.lit(f"{VERSION}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit(NO_ID)),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        more,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"),
        F.lit(END),
        http,
        body,
    )


def response_record(html: Column) -> Column:
    """A response: its block is an HTTP answer with the whole payload."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(END),
    )
    return _record("response", http, html, F.lit(""))


def revisit_record() -> Column:
    """A revisit: names the response with the same payload (``refers_to``) and has none itself."""
    more = F.concat(
        F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("refers_to").cast("string"),
        F.lit(">\r\nX-Payload-Length: "),
        F.col("payload_bytes").cast("string"),
    )
    return _record("revisit", F.lit("HTTP/1.1 200 OK" + END), F.lit(""), more)


def write_archive(records: DataFrame, path: str, records_per_file: int) -> None:
    """Write one column of records as gzipped archive files into a new folder."""
    (
        records.write.option("lineSep", END)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of each record of one archive."""
    while True:
        line = stream.readline()
        while line == b"\r\n":
            line = stream.readline()
        if not line:
            return
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield headers, block.partition(b"\r\n\r\n")[2]


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives in a folder and those below it: ``page_id, url, payload_bytes,
    payload_digest, record_type, refers_to``, and with ``payloads`` ``html``.

    Archives are read as streams; only one batch of records is in memory.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"][: 6 + payloads]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for h, payload in parse(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), 1 << 20)):
                    page, refers = h["warc-record-id"][10:-1], h.get("warc-refers-to")
                    rows.append(
                        (
                            None if page == NO_ID else int(page),
                            h["warc-target-uri"],
                            int(h.get("x-payload-length", len(payload))),
                            h["warc-payload-digest"].removeprefix("sha1:"),
                            h["warc-type"],
                            int(refers[10:-1]) if refers else None,
                            payload.decode() if payloads else None,
                        )
                    )
                    size += 300 + len(payload) * payloads
                    if size > BATCH_BYTES:
                        yield _batch(rows, names)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(records, schema + ", html string" * payloads)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds[: len(names)], strict=False)]
    return pa.RecordBatch.from_arrays(columns, names)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives below ``folder`` with repeated payloads kept once, and read them back.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a NULL page is an empty payload. Of records
    with equal payloads of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is a
    response and the others revisit it; smaller payloads are all responses. Rows that repeat an id
    are records of their own; the one of them that is the response is revisited by no row of its own
    id. Pages with a NULL id revisit others, but as nothing can name them, none revisits them. Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page, as the
    archives in ``folder/pages`` say. ``folder/captured`` keeps the archives of the first step.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captured = pages.select(F.col("page_id").cast("long").alias("page_id"), _uri(F.col("url")).alias("url"), html.alias("html"))
    bytes_above = 0
    for name, (most_bytes, records) in FILES.items():
        some = captured.where(F.octet_length("html").between(bytes_above, most_bytes))
        write_archive(some.withColumn("payload_digest", base32_sha1(F.col("html"))).select(response_record(F.col("html"))), f"{folder}/captured/{name}", records)
        bytes_above = most_bytes + 1

    headers = read_archive(spark, f"{folder}/captured").where(F.col("payload_bytes") >= least_bytes).drop("refers_to")
    first = headers.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # An id may have several payloads, so a revisit is known by both.
    revisits = (
        headers.join(first.drop("n"), "payload_digest")
        .where("refers_to is not null and not page_id <=> refers_to")
        .select(F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), "refers_to")
        .distinct()
    )
    record = F.when(F.col("refers_to").isNull(), response_record(F.col("html"))).otherwise(revisit_record())
    for name, (_, records) in FILES.items():
        payloads = read_archive(spark, f"{folder}/captured/{name}", payloads=True).drop("refers_to")
        told = payloads.join(revisits, F.expr("page_id <=> id and payload_digest = digest"), "left")
        write_archive(told.select(record), f"{folder}/pages/{name}", records)
    return read_archive(spark, f"{folder}/pages").drop("url")


def archive_in_shared_folder(pages: DataFrame) -> DataFrame:
    """:func:`archive_pages` into a new folder below ``spark.checkpoint.dir``."""
    return archive_pages(pages, new_work_dir(pages.sparkSession, "archive"))
