"""Ingest change feed requests into the shadow tables."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col

from evenkeel.feed.admission import validate_events, one_per_request
from evenkeel.feed.changes import ARRIVAL_ORDER, prepare_merge_rows
from evenkeel.feed.control import record_watermarks
from evenkeel.feed.shadows import create_shadows, get_shadow_table_name
from evenkeel.functions.expressions import first_match
from evenkeel.operators.frames import create_small_df
from evenkeel.operators.keyed import latest_per_long_key
from evenkeel.operators.lookup import Lookup, prefilter_by_bitmap
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import new_scratch_path, scratch_scope, splits_of_at_most
from evenkeel.sources.folders import HadoopDirectory
from evenkeel.sources.landing import read_requests
from evenkeel.sources.store import Commit, Snapshot, TableStore

QUARANTINE_TABLE = "quarantine"
LOADED_FILES = "loaded_files"

FILES_PER_BATCH = 10_000

# Bodies decompress to many times their stored size. With Spark's default split size, sorting a task's events would
# spill to disk, and the few long tasks would be so skewed that all bodies would need to be shuffled first.
SPLIT_BYTES = 16 << 20

REJECTION_COLUMNS = ("stage", "error_code", "http_status", "error_pos")

_REJECTED_PARTITION = "rejected"
_WATERMARKS_PARTITION = "watermarks"
_STAGING_COLUMNS = (
    "mapping_id",
    "table_no",
    *ARRIVAL_ORDER,
    "op",
    "cells",
    "watermark",
    *REJECTION_COLUMNS,
)

# Staging files are read once and in full, so dictionary encoding and statistics would only add write overhead.
_STAGING_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def get_rejections(validated_df: DataFrame) -> DataFrame:
    """Return the request_seq and ``REJECTION_COLUMNS`` of each rejected request."""
    return (
        one_per_request(validated_df)
        .filter(~col("accepted"))
        .select("request_seq", *REJECTION_COLUMNS)
    )


def build_quarantine_records(requests_df: DataFrame, rejections: Lookup) -> DataFrame:
    """Return the rejected requests exactly as received, joined to their rejection reasons.

    Bodies are shuffled (evenly, by request_seq) only if the rejections are too large to broadcast.
    In that case, accepted requests are filtered out before the shuffle.
    """
    candidates_df = (
        requests_df
        if rejections.is_small
        else prefilter_by_bitmap(requests_df, rejections.rows, "request_seq")
    )
    return candidates_df.join(rejections.hinted, "request_seq")


def ingest(
    commit: Commit,
    plan: FeedPlan,
    requests_df: DataFrame,
    table_labels: Collection[str] | None = None,
) -> Snapshot:
    """Ingest a batch of requests, publishing shadow changes, received watermarks and quarantine in one commit.

    Batches may overlap or arrive out of order; the result is the same as applying each request exactly
    once in arrival order. ``table_labels`` restricts which shadow tables are updated (all by default).
    """
    spark = commit.base.store.spark
    create_shadows(commit, plan)
    with scratch_scope(spark):
        with splits_of_at_most(spark, SPLIT_BYTES):
            partitions = _stage_net_changes(
                validate_events(requests_df, plan, only_changes=True),
                new_scratch_path(spark, "batch"),
            )
        for table_no, table in enumerate(plan.tables):
            if str(table_no) in partitions and (
                table_labels is None or table.label in table_labels
            ):
                commit.append(
                    get_shadow_table_name(table),
                    prepare_merge_rows(partitions[str(table_no)].rows, plan, table),
                )
        if _WATERMARKS_PARTITION in partitions:
            record_watermarks(commit, partitions[_WATERMARKS_PARTITION].rows)
        if _REJECTED_PARTITION in partitions:
            rejections = partitions[_REJECTED_PARTITION]
            quarantine_df = build_quarantine_records(
                requests_df,
                replace(
                    rejections,
                    rows=rejections.rows.select("request_seq", *REJECTION_COLUMNS),
                ),
            )
            commit.upsert(
                QUARANTINE_TABLE,
                quarantine_df,
                key=["request_seq"],
                order=["received_at"],
            )
        commit.publish()
    return commit.base.store.compact()


def ingest_files(
    store: TableStore, plan: FeedPlan, path: str, files_per_batch: int = FILES_PER_BATCH
) -> Snapshot:
    """Incrementally ingest new Parquet files from the landing path. Landed files must be immutable.

    Each batch is committed with its file paths, so an interrupted backfill resumes where it stopped.
    """

    def create_paths_df(paths: Sequence[str]) -> DataFrame:
        return create_small_df(
            store.spark, ({"path": file_path} for file_path in paths), "path string"
        )

    snapshot, pending_files = (
        store.snapshot(),
        read_requests(store.spark, path).inputFiles(),
    )
    if snapshot.has_data(LOADED_FILES):
        pending_files = [
            row.path
            for row in create_paths_df(pending_files)
            .join(snapshot.read(LOADED_FILES), "path", "left_anti")
            .collect()
        ]
    pending_files.sort()
    for offset in range(0, len(pending_files), files_per_batch):
        batch_files = pending_files[offset : offset + files_per_batch]
        commit = store.begin("ingest")
        commit.append(LOADED_FILES, create_paths_df(batch_files))
        snapshot = ingest(
            commit, plan, read_requests(store.spark, *map(unquote, batch_files))
        )
    return snapshot


def _stage_net_changes(validated_df: DataFrame, path: str) -> dict[str, Lookup]:
    """Parse a batch once, deduplicate it in a single aggregation and stage the result, partitioned by ``part``.

    A table's partition holds the latest change per key, or every event if the table has no key. The other
    partitions hold each mapping's maximum watermark and one row per rejected request.
    """
    partition = first_match(
        (~col("accepted"), _REJECTED_PARTITION),
        (col("event_pos").isNull(), _WATERMARKS_PARTITION),
    )
    dedup_key = first_match(
        (~col("accepted"), array("request_seq").cast("array<string>")),
        (array_size("key_columns") == 0, array(*ARRIVAL_ORDER).cast("array<string>")),
    )
    keyed_df = validated_df.select(
        partition.otherwise(col("table_no").cast("string")).alias("part"),
        dedup_key.otherwise(col("key")).alias("key"),
        *_STAGING_COLUMNS,
    )
    latest_df = latest_per_long_key(
        keyed_df, "part", ["mapping_id", "key"], ["watermark", *ARRIVAL_ORDER]
    )
    # The key values are already in cells, so downstream steps only need to know whether the key is null.
    latest_df = latest_df.withColumn("key", F.slice("key", 1, 0))
    latest_df.write.options(**_STAGING_WRITE_OPTIONS).partitionBy("part").parquet(path)
    spark = validated_df.sparkSession
    schema = latest_df.drop("part").schema
    partition_dirs = HadoopDirectory(spark, path).names("part=*")
    return {
        name.removeprefix("part="): Lookup.read(spark, f"{path}/{name}", schema)
        for name in partition_dirs
    }
