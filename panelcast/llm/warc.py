"""Writing pages as WARC archives, and assembling captures from the records of archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import Scratch

LINE = "\r\n"
RECORD = ("record_id string, type string, concurrent_to string, target_uri string, refers_to string, "
          "fields string, payload binary, payload_bytes long, payload_digest string")


def base32_sha1(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32: ten hexadecimal digits make eight letters."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    `pages` has page_id, url and html; other columns are ignored, null url and
    html count as empty, and rows without a page_id are left out.  Of pages with
    equal payloads of at least `revisit_from` bytes, that with the largest page_id is
    the response, and the others are revisits that refer to it.

    Files are gzip-compressed WARC 1.1, one for each partition.  Spark's own writer
    commits them, so a lost executor leaves no partial archive.
    """
    scratch = Scratch(pages.sparkSession, "payloads")
    pages = pages.filter("page_id is not null").select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    size = F.octet_length("html")
    shared = scratch.write(
        pages.filter(size >= revisit_from).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.min("page_id").alias("least"))
        .filter("first > least").select("digest", "first"), "shared")

    def name(page: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page), F.lit(f":{kind}>"))

    def record(kind: Column, own: str, fields: list[tuple[str, Column]], content: str, block: Column) -> Column:
        head = [("WARC-Type", kind), ("WARC-Record-ID", name("page_id", own)), *fields,
                ("WARC-Date", F.lit("1970-01-01T00:00:00Z")), ("Content-Type", F.lit(content)),
                ("Content-Length", F.octet_length(block).cast("string"))]
        lines = [F.when(v.isNotNull(), F.concat(F.lit(f"{k}: "), v, F.lit(LINE))).otherwise("") for k, v in head]
        return F.concat(F.lit("WARC/1.1" + LINE), *lines, F.lit(LINE), block)

    again = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    uri = F.when(F.col("url") != "", F.regexp_replace("url", r"[\r\n]", ""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    size.cast("string"), F.lit(LINE + LINE))
    beside = ("WARC-Concurrent-To", name("page_id", "response"))
    records = F.array(
        record(F.lit("request"), "request", [beside, ("WARC-Target-URI", uri)], "application/http; msgtype=request",
               F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + LINE + LINE))),
        record(F.when(again, "revisit").otherwise("response"), "response",
               [("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("digest")))),
                ("WARC-Refers-To", F.when(again, name("first", "response"))),
                ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
               "application/http; msgtype=response", F.when(again, http).otherwise(F.concat(http, "html"))),
        record(F.lit("metadata"), "metadata", [beside, ("WARC-Target-URI", uri)], "application/warc-fields",
               F.concat(F.lit("pageId: "), F.col("page_id"), F.lit(LINE))))
    (pages.join(shared, "digest", "left").select(F.explode(records))
     .write.option("lineSep", LINE + LINE).option("compression", "gzip").text(path))
    scratch.drop("shared")


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, compressed as a whole or record by record."""
    with gzip.open(io.BytesIO(content)) as file:
        while start := file.readline():
            if not start.strip():
                continue
            head: dict[str, str] = {}
            while line := file.readline().strip():
                key, _, value = line.decode().partition(":")
                head[key.lower()] = value.strip()
            block = file.read(int(head["content-length"]))
            kind, payload, size, digest = head["warc-type"], None, None, None
            fields, _, body = block.partition(b"\r\n\r\n")
            if kind == "response":
                payload, size = body, len(body)
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            elif kind == "revisit":  # the payload stands in another record; its headers are repeated
                sizes = [x.partition(b":")[2] for x in fields.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size = int(sizes[0]) if sizes else None
                digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
            yield (head["warc-record-id"], kind, head.get("warc-concurrent-to"), head.get("warc-target-uri"),
                   head.get("warc-refers-to"), fields.decode(errors="replace"), payload, size, digest)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row for each capture in a folder of archives: `response`, `request` and `metadata`.

    Requests and metadata name the response or revisit that they belong to in
    WARC-Concurrent-To; all records are brought together by that identifier.
    The part of a record that is missing is null; a record that occurs twice
    counts once.  Sizes and digests of responses are measured on the payload read.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in parse_archive(content):
                    rows.append(row)
                    size += len(row[6] or b"")
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    records = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
               .select("content").mapInPandas(parse, RECORD))
    answer = F.col("type").isin("response", "revisit")
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(F.when(answer, F.struct("type", "target_uri", "refers_to", "fields", "payload", "payload_bytes",
                                        "payload_digest")), True).alias("response"),
        F.first(F.when(F.col("type") == "request", F.struct("record_id", "target_uri", "fields")), True).alias("request"),
        F.first(F.when(F.col("type") == "metadata", F.struct("record_id", "fields")), True).alias("metadata"))
