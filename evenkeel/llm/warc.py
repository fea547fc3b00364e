"""Read and write WARC web archives, deduplicating payloads with revisit records."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, first, sha2, struct, unhex, xxhash64

from evenkeel.functions.expressions import column
from evenkeel.llm.files import list_files, new_file, new_folder, open_file
from evenkeel.llm.sieve import Sieve
from evenkeel.llm.tasks import CHUNK_BYTES, Columns, map_partitions, utf8
from evenkeel.llm.warc_records import (
    DamagedRecordError,
    WarcRecord,
    format_digest,
    pack_record,
    parse_digest,
    scan_records,
)
from evenkeel.operators.lookup import Lookup, adaptive_join
from evenkeel.session import scratch_scope

# The WARC 1.1 profile URI for a revisit record that refers to a payload with the same digest.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "record_id": "string",
    "record_type": "string",
    "date": "string",
    "url": "string",
    "page_id": "long",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to_record": "string",
    "refers_to": "long",
    "damage": "string",
}

_ROW_BYTES = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row, and one archive per task, to a new folder accessible to all executors.

    Among rows with identical payloads of at least ``min_revisit_bytes``, those with the largest id become
    response records and the rest become revisit records; null ids rank lowest. Null HTML is written as an
    empty payload, and the header for a null id or URL is omitted. Whitespace and control characters in URLs
    are percent-encoded. Empty input produces no archives. Only digests are grouped, never payloads.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        column(id_column).cast("long"),
        column(url_column).cast("string"),
        utf8(html_column),
    )
    df = df.toDF("page_id", "url", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    with new_folder(folder), scratch_scope(pages.sparkSession):
        by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        digest_stats = by_digest.agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        originals = Lookup.of(digest_stats.filter("copies > 1").drop("copies"))
        with_originals = _join_originals(df, originals).drop("content")
        archive_paths = map_partitions(
            with_originals, partial(_write_archive, folder, date), "path string"
        )
        archive_paths.write.format("noop").mode("append").save()


def read_warc(
    spark: SparkSession, folder: str, report_damage: bool = False
) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder into one row per record, with the ``RECORD_COLUMNS`` schema.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. For a revisit record they
    describe the referenced payload, and ``payload`` is null. A record with invalid framing or digests fails
    the job, unless ``report_damage`` is set: it then yields a row with only ``path``, ``offset`` and ``damage``.
    """
    ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_partitions(
        list_files(spark, folder, "*.warc.gz"),
        partial(_read_archives, report_damage),
        ddl,
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit record from a response record with the same digest."""
    revisit_digests = (
        records.filter("record_type = 'revisit'").select("payload_digest").distinct()
    )
    responses = records.filter("record_type = 'response'").join(
        revisit_digests, "payload_digest"
    )
    payloads = Lookup.of(
        responses.groupBy("payload_digest").agg(first("payload").alias("original"))
    )
    restored = payloads.join_to(records, ["payload_digest"], "left")
    return restored.withColumn("payload", coalesce("payload", "original")).select(
        *records.columns
    )


def _join_originals(df: DataFrame, originals: Lookup) -> DataFrame:
    """Left join pages to their originals. If the lookup is too large to broadcast, shuffle only possible duplicates."""
    if originals.is_small:
        return originals.join_to(df, ["content"], "left")
    maybe_duplicate = Sieve.of(originals.rows, xxhash64("content")).may_hold(
        xxhash64("content")
    )
    joined = adaptive_join(
        df.filter(maybe_duplicate), originals.rows, ["content"], "left"
    )
    return joined.unionByName(df.filter(~maybe_duplicate), allowMissingColumns=True)


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with new_file(path) as sink:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                sink.write(_build_page_record(date, **page))
    yield ([path],)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = format_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is None or original["page_id"] == page_id:
        return pack_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return pack_record(fields | revisit_fields, http_header.encode())


def _make_record_id(
    date: str, digest: str, page_id: int | None, url: str | None
) -> str:
    """Build a deterministic record id, so any task writing a revisit record can derive the original's id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}')}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(
        r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url
    )


def _read_archives(
    report_damage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as source:
            for offset, record in scan_records(source):
                row = (
                    {"damage": str(record)}
                    if isinstance(record, DamagedRecordError)
                    else _record_to_row(record)
                )
                if "damage" in row and not report_damage:
                    raise DamagedRecordError(
                        f"{path} at byte {offset}: {row['damage']}"
                    )
                rows.append(row | {"path": path, "offset": offset})
                buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= CHUNK_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return [[row.get(name) for row in rows] for name in RECORD_COLUMNS]


def _record_to_row(record: WarcRecord) -> dict:
    get_field = record.fields.get
    payload = record.payload
    row = {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": _parse_long(get_field("page-id")),
        "refers_to_record": get_field("warc-refers-to"),
        "refers_to": _parse_long(get_field("refers-to-page-id")),
    }
    if row["record_type"] != "revisit":
        digest = hashlib.sha1(payload).digest()
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest.hex(),
        }
    try:
        algorithm, digest = parse_digest(get_field("warc-payload-digest", ""))
    except DamagedRecordError:
        algorithm, digest = None, b""
    length = _parse_long(record.http.get("content-length"))
    return row | {
        "payload_bytes": length,
        "payload_digest": digest.hex() if algorithm == "sha1" else None,
    }


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
