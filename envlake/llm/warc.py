"""Web archives (WARC 1.1): write captures as transactions, read them back and assemble them.

A capture is three records: the request, the response (or a revisit, which stands for an equal payload
stored once), and metadata. Request and metadata name the response in WARC-Concurrent-To. Reading joins the
records through these identifiers into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURES_PER_FILE = 2000
_END = "\r\n"
_RECORD = ("kind string, record_id string, concurrent_to string, target_uri string, payload_digest string, "
           "payload_bytes bigint, payload binary, fields map<string, string>")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, from its hexadecimal digits: every 10 of them are 8 base32 digits."""
    hexes = F.sha1(payload)
    eights = [F.lpad(F.conv(F.substring(hexes, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line ends in a value become %0D and %0A."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_END)), F.lit(""))


def _record(kind: Column, record_id: Column, headers: Column, block: Column) -> Column:
    return F.concat(F.lit("WARC/1.1" + _END), _line("WARC-Type", kind), _line("WARC-Record-ID", record_id), headers,
                    _line("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write every page (page_id, url, html) as a capture into gzipped archives under `path`.

    Among pages whose payloads are equal and have at least `min_bytes` bytes, the one with the smallest
    page_id is stored as a response and the others as revisits of it. A null html is an empty payload.
    Repeated rows of one page_id are all written, each as its own capture.
    """
    html = F.coalesce("html", F.lit(""))
    thin = pages.select("page_id", payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
    repeated = (thin.where(F.col("size") >= min_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    captures = (pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("digest"))
                .join(repeated, "digest", "left")
                .withColumn("revisit", F.coalesce(F.col("page_id") != F.col("first_id"), F.col("page_id").isNull() & F.col("first_id").isNotNull()))
                .withColumn("id", F.expr("uuid()")))
    name = lambda part: F.concat(F.lit("<urn:uuid:"), F.concat(F.substring("id", 1, 35), F.lit(part)), F.lit(">"))
    common = F.concat(_line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", F.col("url")))
    together = F.concat(common, _line("WARC-Concurrent-To", name("a")))
    request = F.concat(F.lit("GET "), F.coalesce(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit("/")), F.lit(f" HTTP/1.1{_END}{_END}"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}"),
                      F.when(F.col("revisit"), F.lit("")).otherwise(F.col("html")))
    digest = _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    profile = F.when(F.col("revisit"), F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_END}")).otherwise("")
    http = lambda kind: F.lit(f"Content-Type: application/http; msgtype={kind}{_END}")
    records = F.array(
        _record(F.lit("request"), name("b"), F.concat(together, http("request")), request),
        _record(F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")), name("a"), F.concat(common, digest, profile, http("response")), answer),
        _record(F.lit("metadata"), name("c"), F.concat(together, F.lit(f"Content-Type: application/warc-fields{_END}")),
                F.concat(_line("page-id", F.col("page_id").cast("string")), F.when(F.col("revisit"), F.concat(
                    _line("revisited-page-id", F.col("first_id").cast("string")),
                    _line("revisited-bytes", F.octet_length("html").cast("string")))).otherwise(""))))
    # a record ends in two line ends, which is what the text writer puts behind every row
    captures.select(F.explode(records).alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path)


def parse(data: bytes) -> Iterator[dict]:
    """The records of one archive. Raises ValueError where the bytes are no WARC record or end inside one."""
    at = 0
    while at < len(data):
        stop = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or stop < 0:
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:stop].decode(errors="replace").split(_END)[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = stop + 4, int(headers.get("content-length", "0"))
        block = data[start:start + size]
        if len(block) < size:
            raise ValueError(f"the record at byte {at} is cut off")
        at = start + size + 4
        kind, payload, fields = headers.get("warc-type"), block, {}
        if headers.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        elif headers.get("content-type") == "application/warc-fields":
            fields = {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in block.decode(errors="replace").split(_END) if line)}
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {"kind": kind, "record_id": headers.get("warc-record-id"), "concurrent_to": headers.get("warc-concurrent-to"),
               "target_uri": headers.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": len(payload),
               "payload": payload, "fields": fields}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`. Without `payloads` only their sizes and digests are kept."""
    schema = pa.schema([("kind", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()), ("target_uri", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                        ("fields", pa.map_(pa.string(), pa.string()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_py()
                rows, size = [], 0
                for record in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    size += len(record["payload"])
                    rows.append(record | {"payload": record["payload"] if payloads else None, "fields": list(record["fields"].items())})
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: record_id, target_uri, and structs response, request, metadata, revisits.

    Requests and metadata find their response through concurrent_to; a missing one is null. `revisits` has the page
    that a revisit stands for and its payload's size, as the capture's own metadata gives them; null for a response.
    """
    answers = records.where(F.col("kind").isin("response", "revisit"))
    side = lambda kind, *columns: (records.where(F.col("kind") == kind).select(
        F.col("concurrent_to").alias("record_id"), F.struct("record_id", *columns).alias(kind)))
    captures = (answers.select("record_id", "target_uri", F.struct("kind", "payload_digest", "payload_bytes", "payload").alias("response"))
                .join(side("request", "target_uri"), "record_id", "left").join(side("metadata", "fields"), "record_id", "left"))
    field = lambda name: F.col("metadata.fields")[name].try_cast("bigint")
    revisits = F.struct(field("revisited-page-id").alias("page_id"), field("revisited-bytes").alias("payload_bytes"))
    return captures.withColumn("revisits", F.when(F.col("response.kind") == "revisit", revisits))


def archived_pages(pages: DataFrame, path: str, min_bytes: int = 0) -> DataFrame:
    """Write the pages to archives under `path`, read them back, and describe each page's capture; none for an empty table."""
    write_archives(pages, path, min_bytes)
    captures = assemble(read_records(pages.sparkSession, path, payloads=False))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("bigint").alias("page_id"),
        F.coalesce("revisits.payload_bytes", "response.payload_bytes").alias("payload_bytes"),
        "response.payload_digest", F.col("response.kind").alias("record_type"), F.col("revisits.page_id").alias("refers_to"))
