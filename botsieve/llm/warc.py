"""WARC archives of web pages in which a payload is stored once.

Only headers are shuffled: payload digests find the pages that repeat another
page, and these become revisit records that refer to the original response.
The archives are written by Spark's text writer, one record to a row, whose
separator is the two blank lines that end every WARC record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import run_dir
from botsieve.llm.common import join_counted, saved, table

RECORDS_PER_FILE = 20_000  # a file is read by one task
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers write it: five hexadecimal digits make four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page with a smaller id has: ``page_id``, ``digest`` and the original's id and address."""
    headers = saved(
        pages.where("page_id IS NOT NULL").select(
            "page_id", "url", base32_sha1(F.coalesce("html", F.lit(""))).alias("digest")
        ),
        "page_headers",
    )
    originals = saved(
        headers.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original"),
        "original_pages",
    )
    found = headers.join(originals, "digest").where("page_id <> original.page_id")
    return saved(
        found.groupBy("page_id", "digest").agg(
            F.first("original.page_id").alias("original_id"), F.first("original.url").alias("original_url")
        ),
        "revisits",
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives in ``path``.

    Of pages with equal payloads the one with the smallest id is a response,
    and the others are revisits of it. A null payload is empty. A page without
    an id is always a response and never referred to; rows that repeat an id
    and its payload get records of one type.
    """
    html = F.coalesce("html", F.lit(""))
    joined = join_counted(
        pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest")),
        revisits(pages), ["page_id", "digest"], "left",
    )
    again = F.col("original_id").isNotNull()
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(END + END),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        """A header line, or nothing for a null value. Line breaks in a value would begin another header."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(END)), F.lit(""))

    def urn(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", now),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        field("WARC-Refers-To", F.when(again, urn(F.col("original_id")))),
        field("WARC-Refers-To-Target-URI", F.when(again, F.col("original_url"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END), "block",
    )
    joined.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END + END).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).option("compression", "gzip").text(path)


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed archive."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record begins with {version[:40]!r}")
        fields = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
            fields[name] = value
        block = archive.read(int(fields["Content-Length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {fields.get('WARC-Record-ID')} doesn't end where its length says")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, its digest checked against the payload that was read."""

    def page(urn: str | None) -> int | None:
        return int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    size = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((page(fields["WARC-Record-ID"]), size, digest, kind, page(fields.get("WARC-Refers-To"))))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                        names=[x.split()[0] for x in RECORD_SCHEMA.split(", ")],
                    )

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and return the records as read back."""
    path = run_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)


ARCHIVED_PAGES_SHA1_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_sha1,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> first_id THEN first_id END AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id FROM pages)
"""
