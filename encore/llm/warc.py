"""Web archives (WARC 1.1): writing pages as captures, and assembling captures from records.

A capture is a transaction of several records: the response (or a revisit that points to an
earlier equal one), the request and metadata.  The latter two name the first in their
WARC-Concurrent-To header.  Reading joins them into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.storage import materialize

_END = "\r\n"
_FLUSH = 32 << 20  # payload bytes held before rows are passed on


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32 without a prefix."""
    fives = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a request, a response and
    a metadata record into gzip-compressed archives in the new folder ``folder``.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest page_id is
    a response and the others are revisits, which hold no payload but refer to it.  A null html
    is an empty payload, a null url leaves out WARC-Target-URI, and a null page_id is written as
    none and comes last among equals.  Exact repeats of a row are one capture.  Other columns
    play no part.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    named = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", ""), F.lit(""))
    # The record's id tells apart all pages but exact repeats.
    own = F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("none")), "uri", "digest")
    known = materialize(
        pages.select("page_id", named.alias("uri"), payload_digest(payload).alias("digest"), F.length(payload).alias("bytes"))
        .withColumn("record_id", _urn(own)), "digests")
    rank = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "record_id")
    groups = known.filter(F.col("bytes") >= least).groupBy("digest").agg(
        F.min(rank).alias("first"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    revisits = (known.join(groups, "digest").filter("record_id <> first.record_id")
                .select("record_id", F.col("first.record_id").alias("refers_to")).distinct())
    full = (pages.select("page_id", named.alias("uri"), payload.alias("payload"), payload_digest(payload).alias("digest"))
            .withColumn("record_id", _urn(own)).join(revisits, "record_id", "left"))

    revisit = F.col("refers_to").isNotNull()
    status = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                      F.length("payload").cast("string"), F.lit(_END * 2)).cast("binary")
    body = F.when(revisit, status).otherwise(F.concat(status, F.col("payload")))
    refers = F.when(revisit, F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_END}WARC-Refers-To: "),
        "refers_to", F.lit(_END)))
    response = _record(F.when(revisit, "revisit").otherwise("response"), F.col("record_id"),
                       "application/http;msgtype=response", body, refers,
                       F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest", F.lit(_END)))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), "record_id", F.lit(_END))
    request = _record(F.lit("request"), _urn(F.concat(F.lit("request"), "record_id")), "application/http;msgtype=request",
                      F.concat(F.lit("GET "), F.when(F.col("uri") == "", "/").otherwise(F.col("uri")),
                               F.lit(f" HTTP/1.1{_END * 2}")).cast("binary"), concurrent)
    metadata = _record(F.lit("metadata"), _urn(F.concat(F.lit("metadata"), "record_id")), "application/warc-fields",
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_END)),
                                  F.lit("")).cast("binary"), concurrent)
    # Records end with two line ends, which the text writer puts after each row; the bytes are
    # passed through as they are.
    (full.select(F.explode(F.array(response, request, metadata)).alias("record"))
     .select(F.col("record").cast("string")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder))


def _urn(name: Column) -> Column:
    digest = F.md5(name.cast("binary"))
    parts = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column, record_id: Column, content: str, block: Column, *headers: Column) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    uri = F.when(F.col("uri") != "", line("WARC-Target-URI", F.col("uri")))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(F.lit(f"WARC/1.1{_END}"), line("WARC-Type", kind), line("WARC-Record-ID", record_id),
                    *(F.coalesce(h, F.lit("")) for h in (uri, *headers)), line("WARC-Date", date),
                    line("Content-Type", F.lit(content)), line("Content-Length", F.length(block).cast("string")), F.lit(_END))
    return F.concat(head.cast("binary"), block)


_FIELDS = [("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
           ("uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
           ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
_ROW = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
        "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the archives (.gz or plain) in ``folder``.

    ``payload`` is the HTTP body of a response, left out without ``payloads``; its length and
    digest are computed from it.  Those of a revisit are what its headers say of the payload it
    stands for.  ``fields`` are those of a metadata record.  A task holds one archive in memory,
    compressed, and one record.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in _records(memoryview(content.as_buffer())):
                    held += row["payload_bytes"] or 0
                    rows.append(row if payloads else row | {"payload": None})
                    if held > _FLUSH or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parsed, _ROW)


def _records(content: memoryview) -> Iterator[dict]:
    raw = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if bytes(content[:2]) == b"\x1f\x8b" else raw
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # the line ends between records
        head = _headers(file)
        block = file.read(int(head.get("content-length", 0)))
        kind, size, digest, payload, fields = head.get("warc-type"), None, None, None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if kind == "revisit":
                own = _headers(io.BytesIO(http.partition(b"\r\n")[2]))
                size, payload = int(own["content-length"]) if "content-length" in own else None, None
                digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        elif kind == "metadata":
            fields = [*_headers(io.BytesIO(block)).items()]
        yield {"record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "payload_bytes": size, "payload_digest": digest, "fields": fields, "payload": payload}


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response`` (also a revisit),
    ``request`` and ``metadata``, null where there is none.

    Records meet through the id that they are concurrent to, in one shuffle.  Of several of a
    kind in a capture, or repeats of a record, one is kept.  Records of other kinds, and those
    whose capture has no response, have no row.
    """
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), F.struct(*records.columns)), ignorenulls=True)
    return (records.filter(F.col("type").isin("response", "revisit", "request", "metadata"))
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("response", "revisit").alias("response"), part("request").alias("request"),
                 part("metadata").alias("metadata"))
            .filter("response is not null"))
