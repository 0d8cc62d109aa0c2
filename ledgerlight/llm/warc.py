"""Web archives (WARC 1.1): write captures as records, read archives, put captures together again.

A capture is one transaction: the request sent, the response received (or a
revisit record that points to an earlier response with the same payload) and
metadata about the fetch. Archives hold them as separate records in any order;
request and metadata name their response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes in one archive file, on average. A file is read as a whole, so this bounds a reader's memory.
ARCHIVE_BYTES = 32_000_000

RECORD_COLUMNS = (
    "record_id string, record_type string, concurrent_to array<string>, target_uri string, captured_at string, "
    "refers_to string, declared_digest string, content string, payload binary, payload_bytes bigint, "
    "payload_digest string"
)


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record's text without the two line ends that close it. Headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n"),
        *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )


def write_captures(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str = "2024-01-01T00:00:00Z",
    revisit_bytes: int = 100,
) -> None:
    """Write each page as a request, a response or revisit, and a metadata record to compressed archives in ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one
    with the smallest key is a response and the others revisit it; all smaller
    payloads are responses. Null html is an empty payload, a null URL leaves
    the target out. Keys must be unique. An empty table gives no records.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    sizes = pages.select(
        F.col(key).alias("key"), F.octet_length(payload).alias("bytes"), F.sha2(payload.cast("binary"), 256).alias("digest")
    )
    first = sizes.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    repeats = first.where("copies > 1")
    revisits = sizes.where(F.col("bytes") >= revisit_bytes).join(repeats, "digest").where("key <> first").select("key", "first")
    rows, size = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length(payload))).first()
    per_file = max(1, int(rows * ARCHIVE_BYTES / max(size or 0, 1)))

    captured = pages.select(
        F.col(key).alias("key"),
        F.regexp_replace(F.col(url), r"[\x00-\x20\x7f]", "%20").alias("uri"),
        payload.alias("payload"),
    ).join(revisits, "key", "left")
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    name = lambda part, of="key": F.concat(F.lit("urn:capture:"), F.col(of).cast("string"), F.lit(f":{part}"))
    common = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", F.col("uri"))]
    beside = [*common, ("WARC-Concurrent-To", F.concat(F.lit("<"), name("response"), F.lit(">")))]
    stated = [*common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest))]
    http = [("Content-Type", F.lit("application/http;msgtype=response"))]
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"),
    )
    target = F.regexp_extract(F.coalesce("uri", F.lit("")), r"^[^:/]*://[^/?#]*([^#]*)", 1)
    get = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\n\r\n"))
    records = captured.select(
        F.explode(
            F.array(
                _record("request", name("request"), [*beside, ("Content-Type", F.lit("application/http;msgtype=request"))], get),
                F.when(
                    F.col("first").isNull(), _record("response", name("response"), [*stated, *http], F.concat(head, "payload"))
                ).otherwise(
                    _record(
                        "revisit",
                        name("response"),
                        [*stated, ("WARC-Refers-To", F.concat(F.lit("<"), name("response", "first"), F.lit(">"))), *http],
                        head,
                    )
                ),
                _record("metadata", name("metadata"), [*beside, ("Content-Type", F.lit("application/warc-fields"))],
                        F.concat(F.lit("page-key: "), F.col("key").cast("string"), F.lit("\r\npayload-length: "),
                                 F.octet_length("payload").cast("string"), F.lit("\r\n"))),
            )
        ).alias("value")
    )
    # Every record ends with two line ends, so they are the writer's line separator.
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 3 * per_file).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, cut by their declared lengths. A record that is cut short ends the archive."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", start)
        if end < 0:
            return
        headers: dict[str, list[str]] = {}
        for line in data[start:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        length = headers.get("content-length", [""])[0]
        if not length.isdigit() or end + 4 + int(length) > len(data):
            return
        block = data[end + 4 : (at := end + 4 + int(length))]
        one = lambda name, h=headers: (h.get(name) or [None])[0]
        kind = one("warc-type")
        is_http = kind in ("response", "revisit") and (one("content-type") or "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else None
        yield {
            "record_id": (one("warc-record-id") or "").strip("<>"),
            "record_type": kind,
            "concurrent_to": [x.strip("<>") for x in headers.get("warc-concurrent-to", [])],
            "target_uri": one("warc-target-uri"),
            "captured_at": one("warc-date"),
            "refers_to": (one("warc-refers-to") or "").strip("<>") or None,
            "declared_digest": one("warc-payload-digest"),
            "content": None if is_http else block.decode("utf-8", "replace"),
            "payload": payload,
            "payload_bytes": None if payload is None else len(payload),
            "payload_digest": None if payload is None else hashlib.sha256(payload).hexdigest(),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, compressed or not, one row each, with digests of the payloads as read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,gz,warc}").load(path).select("content")
    schema = spark.createDataFrame([], RECORD_COLUMNS).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shape, rows, size = to_arrow_schema(schema), [], 0
        for batch in batches:
            for blob in batch.column(0):
                data = blob.as_py()
                for record in parse_archive(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=shape)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=shape)

    return files.mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    ``WARC-Concurrent-To`` may point either way, from request or metadata to
    the response or back. A capture without request or metadata has null there;
    of several, the one with the smallest record id stands. Records that name
    no response in the table belong to no capture. A repeated response record
    gives a repeated capture.
    """
    is_response = F.col("record_type").isin("response", "revisit")
    responses, others = records.where(is_response), records.where(~is_response)
    forward = others.select(F.explode("concurrent_to").alias("capture_id"), F.col("record_id").alias("member"))
    backward = responses.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("member"))
    links = forward.unionByName(backward).distinct()
    fields = F.struct("record_id", "record_type", "target_uri", "captured_at", "content")
    beside = (
        links.join(others.select(F.col("record_id").alias("member"), fields.alias("record")), "member")
        .groupBy("capture_id")
        .agg(*[F.min(F.when(F.col("record.record_type") == kind, F.col("record"))).alias(kind) for kind in ("request", "metadata")])
    )
    kept = F.struct(*[c for c in records.columns if c not in ("content", "concurrent_to")])
    return responses.select(F.col("record_id").alias("capture_id"), kept.alias("response")).join(beside, "capture_id", "left")


def record_key(record_id: Column) -> Column:
    """The page key inside a record id that ``write_captures`` gave."""
    return F.regexp_extract(record_id, r"^urn:capture:(.*):\w+$", 1)


def metadata_field(name: str) -> Column:
    """A field of a capture's metadata record, as text."""
    return F.regexp_extract("metadata.content", rf"(?m)^{re.escape(name)}: (.*?)\r?$", 1)
