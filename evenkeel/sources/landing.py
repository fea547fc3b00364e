"""Read and write captured change requests, stored by a collector as Parquet or JSON Lines files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    substr,
    to_json,
    try_variant_get,
    when,
)

from evenkeel.functions.clock import format_instant, parse_instant
from evenkeel.functions.expressions import named_struct
from evenkeel.functions.variants import (
    ROOT_PATH,
    allow_duplicate_json_keys,
    parse_document,
)
from evenkeel.operators.frames import repartition_small_scan, with_columns_no_pushdown
from evenkeel.plans.feeds import PATH_PREFIX

# Each row group is read by one task, so small row groups keep all cores busy when a batch has few files.
LANDING_ROW_GROUP_BYTES = 4 << 20

_HEADERS_TYPE = "array<struct<name:string,value:string>>"

# request_seq defines the arrival order; received_at is only the receiver's wall-clock time.
REQUEST_SCHEMA = f"request_seq bigint, received_at timestamp, url_path string, headers {_HEADERS_TYPE}, reply_status int, body string"
CAPTURE_SCHEMA = f"sequence bigint, received_at string, path string, headers {_HEADERS_TYPE}, body_text string"


@dataclass(frozen=True)
class Capture:
    """A parsed JSON Lines capture: valid requests, and malformed lines with their ``file_name``."""

    requests: DataFrame
    damaged: DataFrame


def read_requests(spark: SparkSession, *paths: str) -> DataFrame:
    """Read requests from Parquet landing files. Raise ``FileNotFoundError`` if there are no files."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(*paths)
    if not requests.inputFiles():
        raise FileNotFoundError(f"no request files in {', '.join(paths)}")
    return requests


def stream_requests(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing directory as a stream, including late-arriving files of any age."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_to_landing(requests: DataFrame, path: str) -> None:
    """Append requests to a landing directory, for example to replay a capture through a streaming job."""
    writer = repartition_small_scan(requests, "request_seq").write.option(
        "parquet.block.size", LANDING_ROW_GROUP_BYTES
    )
    writer.parquet(path, mode="append", compression="zstd")


def split_by_arrival(
    requests: DataFrame, cutoffs: Sequence[datetime | None]
) -> list[DataFrame]:
    """Split requests by ``received_at`` into one batch per exclusive cutoff. ``None`` means no upper bound."""
    received_at = col("received_at")
    conditions = [
        lit(True) if cutoff is None else received_at < lit(cutoff) for cutoff in cutoffs
    ]
    return [
        requests.filter(before_end & ~before_start)
        for before_start, before_end in pairwise([lit(False), *conditions])
    ]


def serialize_request() -> Column:
    """Serialize a request as one JSON line."""
    return to_json(
        named_struct(
            sequence=col("request_seq"),
            received_at=format_instant(col("received_at")),
            path=col("url_path"),
            headers=col("headers"),
            body_text=col("body"),
        ),
        {"ignoreNullFields": "false"},
    )


def read_capture(spark: SparkSession, path: str) -> Capture:
    """Read a directory with one request per JSON line. Bodies are preserved byte for byte without parsing.

    A line is malformed unless it is a single complete JSON object with a sequence, a timestamp and a path.
    """
    allow_duplicate_json_keys(spark)
    lines = spark.read.text(path).select(
        col("value").alias("line"), col("_metadata.file_name")
    )
    members = try_variant_get(
        parse_document(col("line")), ROOT_PATH, f"struct<{CAPTURE_SCHEMA}>"
    )
    parsed_df = with_columns_no_pushdown(lines, members=members).select(
        "file_name",
        "line",
        col("members.sequence").alias("request_seq"),
        parse_instant(col("members.received_at")).alias("received_at"),
        col("members.path").alias("url_path"),
        col("members.headers"),
        lit(None).cast("int").alias("reply_status"),
        col("members.body_text").alias("body"),
    )
    is_valid = (
        col("request_seq").isNotNull()
        & col("received_at").isNotNull()
        & col("url_path").isNotNull()
    )
    raw_columns = ("file_name", "line")
    return Capture(
        parsed_df.filter(is_valid).drop(*raw_columns),
        parsed_df.filter(~is_valid).select(*raw_columns),
    )


def load_capture(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read a capture with ``read_capture``, quarantine its malformed lines and return the valid requests."""
    capture = read_capture(spark, path)
    capture.damaged.write.parquet(quarantine_path)
    return capture.requests


def describe_requests(requests: DataFrame) -> DataFrame:
    """Return metadata for each request: the mapping ID from its path, header count, body size and body hash."""
    path = col("url_path")
    return requests.select(
        "request_seq",
        "received_at",
        when(
            path.startswith(PATH_PREFIX), substr(path, lit(len(PATH_PREFIX) + 1))
        ).alias("mapping_id"),
        coalesce(array_size("headers"), lit(0)).alias("header_count"),
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )
