"""Web archives without repeated payloads: writing and reading WARC files with revisit records.

Pages with the same payload keep it once. The first is a ``response``, the others are
``revisit`` records that name the response they repeat. Files are gzip-compressed WARC
1.1, written by Spark's text writer: a record's text ends with the blank lines that the
format asks for anyway, so any file system works and a lost task is simply run again.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import stored
from blotter.session import run_folder

#: Smaller payloads are always written in full: a revisit record would take as much room.
LEAST_PAYLOAD = 100
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_RECORDS_PER_FILE = 20_000


def _lines(*parts: Column | str) -> Column:
    """Header lines; null ones are left out."""
    return F.concat_ws("\r\n", *(F.lit(p) if isinstance(p, str) else p for p in parts))


def _one_line(text: Column) -> Column:
    """A value safe in a header: blanks and control characters are percent-encoded as blanks."""
    return F.regexp_replace(text, r"[\x00-\x20\x7f]", "%20")


def revisits(pages: DataFrame) -> DataFrame:
    """Payloads that another page has, too: page_id, digest, refers_to (the smallest page_id that has it)."""
    digests = stored(pages.filter(F.octet_length("html") >= LEAST_PAYLOAD).select("page_id", _digest().alias("digest")), "warc-digests")
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    return digests.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to")


def _digest() -> Column:
    return F.unhex(F.sha2(F.encode("html", "UTF-8"), 256))


def write_warc(pages: DataFrame, path: str) -> None:
    """A record for each page (page_id, url, html) in a new folder of WARC files.

    A null html is an empty payload, a null url leaves its header out. Rows that share
    a page_id are all written, each by its own payload.
    """
    repeats = revisits(pages).dropDuplicates(["page_id", "digest"])
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", _digest())
    rows = rows.join(repeats, ["page_id", "digest"], "left")
    repeat = F.col("refers_to").isNotNull()
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           F.concat(F.lit("Content-Length: "), F.octet_length("html"))), F.lit("\r\n\r\n"))
    block = F.when(repeat, "").otherwise(F.concat(http, F.col("html")))
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(repeat, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.lower(F.hex("digest"))),
        F.when(repeat, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("refers_to"), F.lit(">"))),
        F.when(repeat, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    records = rows.withColumn("block", block).select(F.concat(head, F.lit("\r\n\r\n"), F.col("block")).alias("value"))
    (records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.strip():
            continue  # the blank lines between records
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        if headers["warc-type"] == "response":
            body = io.BytesIO(block)
            body.readline()  # the status line
            _headers(body)
            block = body.read()
        yield headers, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder of WARC files: page_id, url, record_type, payload_digest, refers_to, payload.

    A revisit record has no payload of its own; ``refers_to`` is the page that has it.
    """
    def number(value: str | None) -> int | None:
        digits = (value or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
        return int(digits) if digits else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                with gzip.open(io.BytesIO(content.as_py())) as stream:
                    for h, payload in records(stream):
                        own = h["warc-type"] == "response"
                        rows.append((number(h["warc-record-id"]), h.get("warc-target-uri"), h["warc-type"],
                                     h["warc-payload-digest"].removeprefix("sha256:"), number(h.get("warc-refers-to")),
                                     payload if own else None))
                        size += len(payload)
                        if size > 16 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
        yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, payload_digest string, "
                                   "refers_to long, payload binary")


def archive_digest(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and resolve each revisit to the response it repeats.

    Columns: page_id, payload_bytes, payload_digest (of the full payload), record_type, refers_to.
    """
    spark = pages.sparkSession
    path = run_folder(spark, "warc")
    write_warc(pages, path)
    read = stored(read_warc(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to"), "warc-records")
    originals = (read.filter("record_type = 'response'")
                 .select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("original"))
                 .dropDuplicates(["refers_to", "payload_digest"]))
    return read.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "original").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
