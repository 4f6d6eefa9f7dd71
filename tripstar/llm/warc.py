"""Write pages to WARC archives in which equal payloads are stored once.

Headers are grouped by payload digest. The page with the smallest id of each
group becomes a response record, the others become revisit records that refer
to it and carry no payload. Payloads stay out of that grouping.

Archives are plain WARC 1.1 in files named by Spark. A record ends with two
line breaks, which here are the line separator of Spark's text writer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package, stored

# Shorter payloads are always stored: a revisit record would not be smaller.
SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 5000
END_OF_RECORD = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_uri(page_id: Column) -> Column:
    """A version 8 UUID that holds a page id in its first and last digits."""
    digits = F.lower(F.lpad(F.hex(page_id), 16, "0"))
    return F.concat(F.lit("<urn:uuid:"), digits.substr(1, 8), F.lit("-"), digits.substr(9, 4), F.lit("-8000-8000-00000000"), digits.substr(13, 4), F.lit(">"))


def page_of_uri(uri: str) -> int:
    digits = re.sub("[^0-9a-f]", "", uri.removeprefix("<urn:uuid:"))
    return int.from_bytes(bytes.fromhex(digits[:12] + digits[-4:]), "big", signed=True)


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with the payload's size and digest,
    and ``refers_to``, the page that holds the same payload, or null."""
    payload = F.coalesce("html", F.lit(""))
    described = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    headers = described.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
    groups = headers.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    # Written first: few payloads repeat, and from the size on disk Spark can tell whether to send this table to the pages.
    repeated = stored(groups.where("copies > 1").drop("copies"), "repeated-payloads")
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return described.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to).drop("original")


def record(crawled_at: Column) -> Column:
    """The text of one record, without the two line breaks that end it."""
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    stored_bytes = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(crawled_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A line break in an address would begin a new header.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("refers_to")))),
        F.when(is_revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), stored_bytes.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http, F.when(is_revisit, "").otherwise(F.col("html")))


def write_archives(pages: DataFrame, path: str, crawled_at: Column | None = None) -> None:
    """Write one record for each row of ``pages`` into new archives under ``path``.

    A null page is an empty payload, a null address leaves its header out, and
    other columns are ignored. Ids must not be null. If an id repeats, its rows
    with the smallest id of their payload are all responses. An empty table gives
    archives without records.
    """
    records = resolve_revisits(pages).select(record(crawled_at if crawled_at is not None else F.now()).alias("record"))
    writer = records.write.option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").text(path)


def records_of(archive: memoryview) -> Iterator[tuple]:
    """The records of one uncompressed archive, as RECORD_FIELDS without payloads of revisits."""
    at = 0
    while at < len(archive):
        head_end = find(archive, b"\r\n\r\n", at)
        headers = headers_of(archive[at:head_end])
        begin, size = head_end + 4, int(headers["content-length"])
        block = archive[begin : begin + size]
        http_end = find(block, b"\r\n\r\n", 0)
        kind, refers_to = headers["warc-type"], headers.get("warc-refers-to")
        yield (
            page_of_uri(headers["warc-record-id"]),
            headers.get("warc-target-uri"),
            int(headers_of(block[:http_end])["content-length"]),
            headers["warc-payload-digest"].removeprefix("sha256:"),
            kind,
            page_of_uri(refers_to) if refers_to else None,
            bytes(block[http_end + 4 :]) if kind == "response" else None,
        )
        at = begin + size + len(END_OF_RECORD)


def find(data: memoryview, mark: bytes, at: int) -> int:
    """Where ``mark`` begins, looked for in growing windows since headers are short."""
    window = 4096
    while (found := bytes(data[at : at + window]).find(mark)) < 0:
        if at + window >= len(data):
            raise ValueError("a record's headers do not end")
        window *= 2
    return at + found


def headers_of(head: memoryview) -> dict[str, str]:
    lines = bytes(head).decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives under ``path``: the columns of
    RECORD_FIELDS, with a null ``payload`` for revisits."""
    import zlib

    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                archive = memoryview(zlib.decompress(content.as_buffer(), wbits=31))
                rows = list(records_of(archive))
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    ship_package(spark)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_FIELDS)
