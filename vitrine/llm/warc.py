"""Writing pages to WARC archives and reading them back.

Payloads travel in HTTP messages with chunked framing. A long message is cut into a
first record and continuation records; reading groups these by the identifier of
their origin, orders them by segment number, checks the total length and removes the
framing. A payload that was stored before is written as a short revisit record.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table, staged
from vitrine.session import run_folder

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORDS_PER_FILE = 5_000
#: Fields of a record as it stands in a file; ``segment`` is null for whole records.
RECORD = "record_id string, record_type string, uri string, refers_to string, origin string, segment int, total long, block binary"

#: What a revisit record says of its payload: it is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int) -> bytes:
    """HTTP chunked framing."""
    parts = (payload[k:k + size] for k in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """Undo chunked framing; None if a chunk is cut short or badly framed."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?", body[at:end], re.S) if end >= 0 else None
        if not size:
            return None
        start = end + 2
        at = start + int(size[1], 16)
        if at == start:
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            return None
        parts.append(body[start:at])
        at += 2


def http_payload(message: bytes | None) -> bytes | None:
    """The payload of an HTTP response; None if the message is missing or damaged."""
    head, end, body = (message or b"").partition(b"\r\n\r\n")
    if not end:
        return None
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head.replace(b"\r", b"")) else body


def _record(kind: str, record_id: str, block: bytes, **headers: object) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
             **{k.replace("_", "-"): v for k, v in headers.items() if v is not None}, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    about = {"WARC_Target_URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "") or None, "Content_Type": "application/http; msgtype=response"}
    if refers_to:
        yield _record("revisit", record_id, HTTP_HEAD, WARC_Refers_To=f"<{refers_to}>", WARC_Profile=SAME_PAYLOAD, **about)
        return
    message = HTTP_HEAD + chunked(payload, chunk_bytes)
    parts = [message[k:k + segment_bytes] for k in range(0, len(message), segment_bytes)]
    if len(parts) == 1:
        yield _record("response", record_id, message, **about)
        return
    for number, part in enumerate(parts, 1):
        total = len(message) if number == len(parts) else None
        if number == 1:
            yield _record("response", record_id, part, WARC_Segment_Number=1, **about)
        else:
            yield _record("continuation", f"{record_id}:{number}", part, WARC_Segment_Number=number,
                          WARC_Segment_Origin_ID=f"<{record_id}>", WARC_Segment_Total_Length=total)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16 << 10, chunk_bytes: int = 4 << 10) -> None:
    """Write gzip-compressed WARC files to the new folder ``path``.

    ``pages`` has ``record_id`` (a unique URI), ``uri``, ``payload`` (binary, null
    counts as empty) and ``refers_to``, the record that holds an equal payload, or
    null. White space and control characters in a URI are written percent-encoded.
    """
    def written(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), 500):
                rows = frame.iloc[k:k + 500].itertuples(index=False)
                # Spark's text files end each record with the last line feed.
                yield pd.DataFrame({"record": [record[:-1] for r in rows for record in page_records(
                    r.record_id, r.uri, r.payload or b"", r.refers_to, segment_bytes, chunk_bytes)]})

    records = pages.select("record_id", "uri", "payload", "refers_to").mapInPandas(written, "record binary")
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, compressed or not; reading ends at the first damaged header."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            return
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        whole = lambda name: int(headers[name]) if headers.get(name, "").isdigit() else None
        named = lambda name: headers[name].strip("<>") if name in headers else None
        yield {"record_id": named("warc-record-id"), "record_type": headers.get("warc-type"), "uri": headers.get("warc-target-uri"),
               "refers_to": named("warc-refers-to"), "origin": named("warc-segment-origin-id"), "segment": whole("warc-segment-number"),
               "total": whole("warc-segment-total-length"), "block": file.read(whole("content-length") or 0)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id``, ``record_type``, ``uri``, ``refers_to`` and ``payload`` of every page in the archives.

    Segments may lie in any order and in different files. ``payload`` is null for
    revisits, and for pages of which a segment is missing, repeated with another
    content or of the wrong total length, or whose framing is damaged. Continuations
    without a first record are left out.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for record in parse_archive(content):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names).astype({"segment": "Int64", "total": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"segment": "Int64", "total": "Int64"})

    @F.pandas_udf("binary")
    def payload(messages: pd.Series) -> pd.Series:
        return messages.map(http_payload)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt*").load(path).select("content")
    records = files.mapInPandas(parsed, RECORD)
    kept = ["record_id", "record_type", "uri", "refers_to"]
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    segments = F.array_sort(F.collect_set(F.struct("segment", F.col("block").cast("string").alias("block"))))
    joined = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("whole_id"))
              .agg(*map(first, kept), segments.alias("parts"), F.max("total").alias("total"), F.max("segment").alias("last"))
              .where("record_id IS NOT NULL")
              .withColumn("block", F.array_join("parts.block", "").cast("binary"))
              .select(*kept, F.when((F.size("parts") == F.col("last")) & (F.octet_length("block") == F.col("total")), F.col("block")).alias("block")))
    pages = records.where("segment IS NULL").select(*kept, "block").union(joined)
    return pages.select(*kept, payload(F.when(F.col("record_type") == "response", F.col("block"))).alias("payload"))


def first_with_payload(pages: DataFrame, payload: Column, order: Column, least_bytes: int = 100) -> DataFrame:
    """Add ``first``: for a payload of at least ``least_bytes`` that several rows share, the least ``order`` among them."""
    keyed = pages.withColumn("payload_digest", F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload, 256)))
    repeated = (keyed.where("payload_digest IS NOT NULL").groupBy("payload_digest")
                .agg(F.min(order).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return keyed.join(repeated, "payload_digest", "left").drop("payload_digest")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload and the page that holds it."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.monotonically_increasing_id()).alias("record_id"),
        "page_id", F.col("url").alias("uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    marked = first_with_payload(pages, F.col("payload"), F.struct("page_id", "record_id"))
    path = run_folder(spark, "archives")
    write_archives(marked.withColumn("refers_to", F.when(F.col("first.record_id") != F.col("record_id"), F.col("first.record_id"))), path)
    read = staged(read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "archived-pages")
    stored = read.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"), F.col("payload_digest").alias("stored_digest"))
    page_id = lambda record_id: F.regexp_extract(record_id, r"^urn:page:(-?\d+):", 1).try_cast("long")
    return read.join(stored, "refers_to", "left").select(
        page_id(F.col("record_id")).alias("page_id"), F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stored_digest").alias("payload_digest"), "record_type", page_id(F.col("refers_to")).alias("refers_to"))
