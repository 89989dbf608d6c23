"""WARC archives of web pages, and removing repeated payloads from them.

Archives are gzip files with a member per record, so a single record can be read
from its offset. Those of other crawlers are read too, compressed or not, with all
kinds of records. Deduplication shuffles headers by payload digest: of responses with
equal payloads one stays, and the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import time
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.text import slices_of, utf8
from shelfprice.session import run_dir

RECORDS_PER_FILE = 2000
_BATCH_BYTES = 1 << 22
_MEMBER_BYTES = (1 << 24) - 1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Columns of a record with the header that holds each.
HEADERS = {"record_id": "WARC-Record-ID", "page_id": "X-Page-ID", "date": "WARC-Date", "url": "WARC-Target-URI", "record_type": "WARC-Type",
           "content_type": "Content-Type", "refers_to": "WARC-Refers-To", "refers_to_url": "WARC-Refers-To-Target-URI",
           "refers_to_date": "WARC-Refers-To-Date", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}
_TYPES = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "http_head": pa.binary(), "payload": pa.binary()}
RECORDS = pa.schema([(name, _TYPES.get(name, pa.string())) for name in [*HEADERS, "other_headers", "http_head", "payload"]])
_SPARK_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {_SPARK_TYPES[field.type]}" for field in schema)


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict) -> bytes:
    """One whole record. A revisit has no payload of its own."""
    block = (row["http_head"] or b"") + (row["payload"] or b"")
    values = {name: row[name] for name in HEADERS}
    values["url"] = "".join((row["url"] or "").split()) or None
    for name in ("record_id", "refers_to"):
        values[name] = row[name] and f"<{row[name]}>"
    if row["payload_digest"] and ":" not in row["payload_digest"]:
        values["payload_digest"] = f"sha1:{row['payload_digest']}"
    lines = [f"{HEADERS[name]}: {value}\r\n" for name, value in values.items() if value is not None]
    if row["record_type"] == "revisit" and "warc-profile:" not in (row["other_headers"] or "").lower():
        lines.append(f"WARC-Profile: {_PROFILE}\r\n")
    head = f"WARC/1.1\r\n{''.join(lines)}{row['other_headers'] or ''}Content-Length: {len(block)}\r\n\r\n"
    return utf8(head) + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    """A record as a gzip member, or several beyond 16 MB, without the last byte.

    That byte is the highest one of the member's length and always zero, so it serves as the line end of Spark's text writer.
    """
    pieces = (record[at:at + _MEMBER_BYTES] for at in range(0, len(record), _MEMBER_BYTES))
    return b"".join(gzip.compress(piece, 6, mtime=0) for piece in pieces)[:-1]


def write_archives(records: DataFrame, path: str) -> None:
    """Writes rows with the columns of ``RECORDS`` as archives of at most ``RECORDS_PER_FILE`` records."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_of(batch, batch.num_columns - 1, _BATCH_BYTES):
                yield _members(part.to_pylist())

    _write_members(records.select(*RECORDS.names).mapInArrow(build, "value binary"), path)


def _members(rows: list[dict]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([_compressed(record_bytes(r)) for r in rows], pa.binary())], ["value"])


def _write_members(members: DataFrame, path: str) -> None:
    (members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(archive: BinaryIO) -> list[tuple[str, str]]:
    """Names and values up to the empty line; a line that starts with a blank goes on with the one before."""
    found = []
    while line := archive.readline().rstrip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {text.strip()}")
        else:
            name, _, value = text.partition(":")
            found.append((name.strip(), value.strip()))
    return found


def parse(content: bytes) -> Iterator[dict]:
    """All records of an archive's bytes, with the columns of ``RECORDS``. An archive that breaks off raises an error."""
    archive = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    columns = {header.lower(): name for name, header in HEADERS.items()}
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        record, others, length = dict.fromkeys(RECORDS.names), [], 0
        for name, value in _headers(archive):
            if name.lower() == "content-length":
                length = int(value)
            elif name.lower() in columns:
                record[columns[name.lower()]] = value
            else:
                others.append(f"{name}: {value}\r\n")
        block = archive.read(length)
        if len(block) < length:
            raise EOFError(f"record {record['record_id']} breaks off")
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        http = (record["content_type"] or "").lower().startswith("application/http")
        head_end = block.find(b"\r\n\r\n") + 4 if http else 0
        if http and (head_end < 4 or record["record_type"] == "revisit"):
            head_end = length
        record |= {"http_head": block[:head_end] or None, "payload": block[head_end:], "other_headers": "".join(others) or None,
                   "page_id": record["page_id"] and int(record["page_id"])}
        if record["record_type"] != "revisit":
            record["payload_bytes"] = length - head_end
        elif record["payload_bytes"]:
            record["payload_bytes"] = int(record["payload_bytes"])
        noted = (record["payload_digest"] or "").removeprefix("sha1:")
        if record["record_type"] in ("response", "resource") and (not noted or ":" in noted):
            noted = digest(record["payload"])
        record["payload_digest"] = noted or None
        yield record


def _batches(records: Iterator[dict]) -> Iterator[list[dict]]:
    """Records in lists of bounded size."""
    rows, held = [], 0
    for record in records:
        rows.append(record)
        held += len(record["payload"] or b"")
        if len(rows) == 200 or held > _BATCH_BYTES:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")


def _read(files: DataFrame, schema: pa.Schema) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, content in (row for batch in batches for row in zip(*batch.columns)):
            for rows in _batches(parse(content.as_py())):
                yield pa.RecordBatch.from_pylist([{**r, "file": file.as_py()} for r in rows], schema)

    return files.mapInArrow(split, _ddl(schema))


def read_archives(spark: SparkSession, path: str | list[str], with_payload: bool = True) -> DataFrame:
    """All records below one or more folders, with the columns of ``RECORDS``; without payloads if only headers are needed.

    A task holds the compressed bytes of one file at a time. ``page_id`` is null
    for records of other crawlers, and ``payload_bytes`` for their revisits.
    """
    return _read(_files(spark, path), RECORDS if with_payload else pa.schema(list(RECORDS)[:-2]))


def page_records(pages: DataFrame, captured: Column | None = None) -> DataFrame:
    """A response record per row of ``pages`` (``page_id``, ``url``, ``html``); null html is an empty payload.

    ``captured`` is when a page was fetched, or else the present time. Record ids
    differ between calls, so archives of several crawls can be deduplicated together.
    """
    crawl = uuid.uuid4()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                payload = utf8(row["html"])
                rows.append(dict.fromkeys(RECORDS.names) | {
                    "record_id": f"urn:uuid:{uuid.uuid5(crawl, str(row['row']))}", "page_id": row["page_id"], "url": row["url"],
                    "date": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(row["seconds"] or 0)), "record_type": "response",
                    "content_type": "text/html", "payload_digest": digest(payload), "payload_bytes": len(payload), "payload": payload})
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    seconds = (F.current_timestamp() if captured is None else captured).cast("timestamp").cast("long")
    return (pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url", "html", seconds.alias("seconds"))
            .mapInArrow(describe, _ddl(RECORDS)))


def deduplicate_archives(spark: SparkSession, source: str | list[str], target: str, least_bytes: int = 0) -> None:
    """Rewrites the archives at ``source`` so that equal payloads of ``least_bytes`` or more are stored once.

    The record with the largest ``page_id`` stays a response; among equal ids
    the larger record id, and a null id counts as smallest. Every other response
    becomes a revisit, and earlier revisits of such a payload refer to the one that
    stays. Records of other kinds are kept as they are.
    """
    columns = ["record_id", "page_id", "url", "date", "record_type", "payload_digest", "payload_bytes"]
    listed = run_dir(spark, "archive-headers")
    _read(_files(spark, source), pa.schema([*(RECORDS.field(c) for c in columns), ("file", pa.string())])).write.parquet(listed)
    heads = spark.read.parquet(listed)
    whole = F.col("record_type").isin("response", "resource")
    order = F.struct(F.coalesce("page_id", F.lit(-2**63)), "record_id")
    originals = (heads.where(whole & (F.col("payload_bytes") >= least_bytes)).groupBy("payload_digest")
                 .agg(F.max(F.struct(order.alias("order"), "record_id", "url", "date")).alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1"))
    revisits = (heads.where(whole | (F.col("record_type") == "revisit")).join(originals, "payload_digest").where("record_id <> original.record_id")
                .groupBy("file").agg(F.collect_list(F.struct("record_id", F.col("original.record_id").alias("refers_to"), F.col("original.url").alias("refers_to_url"),
                                                             F.col("original.date").alias("refers_to_date"))).alias("revisits")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, found in (row for batch in batches for row in zip(*batch.columns)):
            changes = {r["record_id"]: r | {"record_type": "revisit", "payload": None} for r in found.as_py() or []}
            for rows in _batches(r | changes.get(r["record_id"], {}) for r in parse(content.as_py())):
                yield _members(rows)

    # Compressed archives meet the list of their own revisits, so no payload is shuffled by itself.
    merged = _files(spark, source).join(revisits, "file", "left").select("content", "revisits")
    _write_members(merged.mapInArrow(rewrite, "value binary"), target)
