"""Web archives without repeated payloads.

Records go through Spark's text writer: the separator between its lines is the
one that ends a WARC record, so its part files are archives. They commit like
any table, and can lie wherever Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE, RECORD_END = "\r\n", "\r\n\r\n"
# Bytes of payload in one archive file; reading one back takes a few times as much memory.
FILE_BYTES = 16 << 20
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: 40 bits at a time are eight characters."""
    quarters = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda q: F.conv(
        F.substring(F.sha1(payload), q * 10 + 1, F.lit(10)), 16, 10).cast("long"))
    return F.array_join(F.flatten(F.transform(quarters, lambda bits: F.array(
        *(F.substring(F.lit(_BASE32), (F.shiftright(bits, 35 - 5 * n) % 32 + 1).cast("int"), F.lit(1))
          for n in range(8))))), "")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add ``refers_to`` to ``(page_id, payload_digest, ...)``: the smallest page with the same payload, if another.

    Only headers are shuffled. The originals are summed by digest before they
    are joined back, so a payload that very many pages share is split like any
    skewed join.
    """
    originals = headers.groupBy("payload_digest").agg(F.min("page_id").alias("original"))
    return headers.join(originals, "payload_digest").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("original"), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` to a new folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest ``page_id`` becomes a response and the others revisit it, without
    the payload. A null page is an empty payload. Rows repeated with their id
    are all responses. ``date`` is the time of capture, as in
    ``2024-01-01T00:00:00Z``.
    """
    own = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                       F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    size = F.octet_length("payload")
    headers = own.select("page_id", payload_digest(F.col("payload")).alias("payload_digest"), size.alias("size"))
    revisits = resolve_revisits(headers.where(F.col("size") >= least_bytes).drop("size")).where("refers_to is not null") \
        .select("page_id", "refers_to").distinct()
    total = own.agg(F.sum(size)).first()[0] or 0
    files = max(1, -(-total // FILE_BYTES))
    records = own.repartition(files, "page_id").join(revisits, "page_id", "left")

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    again = F.col("refers_to").isNotNull()
    block = F.concat(F.encode(F.lit(_HTTP), "UTF-8"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    # A header is one line: blanks and control characters of an address are written as their codes.
    address = F.replace(F.regexp_replace("url", r"[\x00-\x1F\x7F]", ""), F.lit(" "), F.lit("%20"))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload"))),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {_REVISIT}{LINE}WARC-Refers-To: "), record_id("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.encode(F.concat_ws(LINE, *lines), "UTF-8"), F.lit(RECORD_END.encode()), block)
    records.select(record.cast("string").alias("value")).write.option("lineSep", RECORD_END) \
        .option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, record_type, payload_digest, refers_to, payload)`` of every record in a folder.

    Records are found by their stated length, whatever their payload holds. A
    revisit has no payload of its own.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for batch in batches:
            for packed in batch.column("content"):
                data, at, rows, held = gzip.decompress(packed.as_buffer()), 0, [], 0
                while at < len(data):
                    end = data.index(RECORD_END.encode(), at)
                    header = dict(line.split(": ", 1) for line in data[at:end].decode().split(LINE)[1:])
                    start = end + len(RECORD_END)
                    at = start + int(header["Content-Length"])
                    again = header["WARC-Type"] == "revisit"
                    rows.append((int(header["WARC-Record-ID"][10:-1]), header["WARC-Target-URI"], header["WARC-Type"],
                                 header["WARC-Payload-Digest"][5:], int(header["WARC-Refers-To"][10:-1]) if again else None,
                                 None if again else data[start + len(_HTTP):at]))
                    held, at = held + at - end, at + len(RECORD_END)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        parse, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary")


def with_payload_bytes(records: DataFrame) -> DataFrame:
    """Records without their payload but with ``payload_bytes``; a revisit takes it from the response it refers to."""
    small = records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    originals = small.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")) \
        .agg(F.first("payload_bytes").alias("original_bytes"))
    return small.join(originals, "refers_to", "left") \
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
