"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has neither MERGE nor transactions, so a store is a directory of immutable Parquet
*segments* plus one small JSON manifest per version that lists the segments of every table. Spark writes
the segments, and creating the next manifest publishes them atomically. Segments that no manifest
references, such as those left by a failed job, are invisible to readers.

Keyed tables are merge-on-read: an upsert appends a segment with only the changes, and readers take the
latest row per key. Upserts are therefore idempotent, and their cost scales with the size of the changes.
When the changes to a large table are small enough to broadcast, a read deduplicates only the changed keys
and avoids shuffling the other rows. Files are sorted by key, so a lookup skips most row groups.
"""

import copy
import json
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    max_by,
    timestamp_micros,
)
from pyspark.sql.types import StructType

from evenkeel.functions.expressions import quoted
from evenkeel.operators.frames import create_empty_df
from evenkeel.operators.keyed import (
    DELETED,
    lookup_by_keys,
    semi_join_keys,
    anti_join_keys,
)
from evenkeel.operators.lookup import fits_broadcast
from evenkeel.session import run_concurrently, new_scratch_path
from evenkeel.sources.folders import HadoopDirectory

MAX_SEGMENTS = 16


class ConflictError(RuntimeError):
    """Raised when a concurrent writer has changed state that a commit depends on. Retry the job."""


@dataclass
class StoredTable:
    """Table metadata for one version. ``segments`` maps each segment path to its size in bytes."""

    schema: dict
    key: list[str]
    order: list[str]
    segments: dict[str, int] = field(default_factory=dict)

    def newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key. Keys are unique per segment, so the window is small; it lets Spark prune."""
        partition_by = ", ".join(map(quoted, self.key))
        order_by = ", ".join(f"{quoted(name)} DESC" for name in self.order)
        ranked_df = rows.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _age",
        )
        return ranked_df.filter("_age = 1").drop("_age")


class TableStore:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = HadoopDirectory(spark, f"{self.path}/versions")
        self._known_version = 0
        # Published versions are immutable, so they are safe to cache.
        self._load = lru_cache(maxsize=16)(self._read_version)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables at ``version``, the latest by default. Version 0 is the empty store."""
        if version is None:
            version = self._latest_version()
        return self._load(version)

    def begin(self, operation: str) -> "Commit":
        """Start a commit on top of the latest version."""
        return self.snapshot().begin(operation)

    def compact(self, max_segments: int = MAX_SEGMENTS) -> "Snapshot":
        """Compact the newer segments into one for each table that exceeds ``max_segments``.

        An old segment is skipped while it is larger than all later ones combined, so a row is rewritten only
        a logarithmic number of times. Tombstones are retained because older changes may still arrive.
        """
        snapshot = self.snapshot()
        commit = snapshot.begin("compact")
        for name, table in snapshot.tables.items():
            if len(table.segments) > max_segments:
                paths = list(table.segments)
                sizes = list(table.segments.values())
                start_index = 0
                while start_index < max_segments // 2 and sizes[start_index] > sum(
                    sizes[start_index + 1 :]
                ):
                    start_index += 1
                commit.replace(
                    name,
                    snapshot.latest(name, segments=paths[start_index:]),
                    paths[start_index:],
                )
        try:
            return commit.publish()
        except ConflictError:
            # A concurrent writer has already compacted the same segments.
            return self.snapshot()

    def expired_segments(self, min_retained_version: int) -> list[str]:
        """List the store-managed segments referenced only by versions before ``min_retained_version``.

        The store never deletes files. Deleting these segments breaks time travel to those earlier versions.
        A removed segment is never added back, so later versions do not need to be checked.
        """

        def get_managed_segments(version: int) -> set[str]:
            paths = (
                path
                for table in self.snapshot(version).tables.values()
                for path in table.segments
            )
            return {path for path in paths if path.startswith(f"{self.path}/tables/")}

        earlier_segments = {
            path
            for version in range(1, min_retained_version)
            for path in get_managed_segments(version)
        }
        return sorted(earlier_segments - get_managed_segments(min_retained_version))

    def _read_version(self, version: int) -> "Snapshot":
        if version == 0:
            return Snapshot(self, 0, {}, {})
        if not self.log.contains(_version_file(version)):
            raise LookupError(f"the store has no version {version}")
        manifest = json.loads(self.log.read_text(_version_file(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["notes"])

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self.log.contains(_version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


@dataclass(frozen=True)
class Snapshot:
    """One version of a store. ``notes`` holds the progress metadata that jobs committed with it."""

    store: TableStore
    version: int
    tables: dict[str, StoredTable]
    notes: dict[str, object]

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows of a table, excluding tombstones and optionally filtering to ``keys``."""
        df = self.latest(name, keys)
        return df.filter(~col(DELETED)).drop(DELETED) if DELETED in df.columns else df

    def latest(
        self,
        name: str,
        keys: DataFrame | None = None,
        segments: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, including tombstones, from ``segments`` (all by default)."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        paths = list(table.segments if segments is None else segments)
        if not paths:
            return create_empty_df(self.store.spark, schema)
        read_parquet = self.store.spark.read.schema(schema).parquet
        df = (
            read_parquet(*paths)
            if keys is None
            else lookup_by_keys(read_parquet(*paths), keys)
        )
        if not table.key or len(paths) == 1:
            return df
        *delta_paths, base_path = sorted(paths, key=table.segments.get)
        can_broadcast = partial(fits_broadcast, self.store.spark)
        if (
            keys is not None
            or can_broadcast(table.segments[base_path])
            or not can_broadcast(sum(map(table.segments.get, delta_paths)))
        ):
            return table.newest(df)
        base_df = read_parquet(base_path)
        delta_df = read_parquet(*delta_paths)
        changed_keys = broadcast(delta_df.select(*map(quoted, table.key)))
        return anti_join_keys(base_df, changed_keys).union(
            table.newest(semi_join_keys(base_df, changed_keys).union(delta_df))
        )

    def written_since(self, start_snapshot: "Snapshot", name: str) -> DataFrame:
        """Return the latest row per key from the segments added since ``start_snapshot``."""
        old_segments = (
            start_snapshot.tables[name].segments
            if name in start_snapshot.tables
            else {}
        )
        return self.latest(
            name,
            segments=[
                path for path in self.tables[name].segments if path not in old_segments
            ],
        )

    def has_data(self, name: str) -> bool:
        """Return whether the table exists and has at least one segment."""
        return name in self.tables and bool(self.tables[name].segments)

    def begin(self, operation: str) -> "Commit":
        """Start a commit on top of this snapshot; ``operation`` labels it in the store's history."""
        return Commit(self, operation)


@dataclass
class _WriteRecord:
    table: str
    rows: DataFrame | None
    path: str
    replaces: Sequence[str] = ()
    size: int = 0
    duration_us: int = 0


class Commit:
    """Staged changes to one or more tables. Nothing is executed or visible until ``publish`` is called."""

    def __init__(self, base: Snapshot, operation: str):
        self.base = base
        self._operation = operation
        self._created: dict[str, StoredTable] = {}
        self._writes: list[_WriteRecord] = []
        self._notes: dict[str, object] = {}

    def create(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Create an empty table if it does not exist. Reads keep the row with the highest ``order`` per ``key``."""
        if name not in self.base.tables:
            self._created.setdefault(
                name, StoredTable(schema.jsonValue(), list(key), list(order))
            )

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a new table without copying or modifying them."""
        if name not in self.base.tables:
            self.create(name, schema)
            self._writes.append(_WriteRecord(name, None, path))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows. For a keyed table, ``rows`` must not contain duplicate keys."""
        self.replace(name, rows, segments=())

    def upsert(
        self, name: str, changes: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert at most one change per key, creating the table if needed. Rows with ``DELETED`` true are tombstones."""
        self.create(name, changes.schema, key, order)
        self.append(name, changes)

    def replace(
        self, name: str, rows: DataFrame, segments: Sequence[str] | None = None
    ) -> None:
        """Replace the given segments with ``rows``. By default, overwrite the whole table."""
        self.create(name, rows.schema)
        if segments is None:
            segments = (
                list(self.base.tables[name].segments)
                if name in self.base.tables
                else ()
            )
        if key := (self._created | self.base.tables)[name].key:
            rows = rows.sortWithinPartitions(*map(quoted, key))
        table_dir = re.sub(r"[^A-Za-z0-9-]", "_", name)
        path = f"{self.base.store.path}/tables/{table_dir}/{self.base.version + 1:08d}-{uuid.uuid4().hex}"
        self._writes.append(_WriteRecord(name, rows, path, segments))

    def note(self, name: str, value: object) -> None:
        """Stage a small JSON metadata value, such as the last completed batch ID, to commit with the data."""
        if self.base.notes.get(name) != value:
            self._notes[name] = value

    def publish(self) -> Snapshot:
        """Run all writes concurrently, then publish them atomically as a new version.

        If another writer commits first, retry with the same segments on top of its version.
        Raise ``ConflictError`` if both replaced the same segment or updated the same ``notes`` entry.
        """
        store, parent = self.base.store, self.base
        if not (self._created or self._writes or self._notes):
            return parent
        run_concurrently(
            store.spark, [partial(self._run, write) for write in self._writes]
        )
        while True:
            snapshot = self._applied_to(parent)
            if store.log.create_text(
                _version_file(snapshot.version), self._describe(snapshot)
            ):
                return snapshot
            parent = store.snapshot()

    def _run(self, write: _WriteRecord) -> None:
        start_time = time.perf_counter()
        if write.rows is not None:
            write.rows.write.parquet(write.path)
        write.duration_us = int((time.perf_counter() - start_time) * 1e6)
        write.size = HadoopDirectory(self.base.store.spark, write.path).size()

    def _applied_to(self, parent: Snapshot) -> Snapshot:
        for name in self._notes:
            if parent.notes.get(name) != self.base.notes.get(name):
                raise ConflictError(f"another writer moved {name}")
        tables = copy.deepcopy(self._created | parent.tables)
        for write in self._writes:
            table = tables[write.table]
            has_create_conflict = (
                write.table in self._created
                and write.table in parent.tables
                and not table.key
            )
            if has_create_conflict or not table.segments.keys() >= set(write.replaces):
                raise ConflictError(f"another writer replaced table {write.table}")
            table.segments = {
                path: size
                for path, size in table.segments.items()
                if path not in write.replaces
            }
            table.segments[write.path] = write.size
        return Snapshot(
            parent.store, parent.version + 1, tables, parent.notes | self._notes
        )

    def _describe(self, snapshot: Snapshot) -> str:
        write_metrics = [
            {
                "table_name": write.table,
                "bytes": write.size,
                "duration_us": write.duration_us,
            }
            for write in self._writes
            if write.rows is not None
        ]
        return json.dumps(
            {
                "version": snapshot.version,
                "operation": self._operation,
                "committed_us": time.time_ns() // 1000,
                "writes": write_metrics,
                "notes": snapshot.notes,
                "tables": {
                    name: asdict(table) for name, table in snapshot.tables.items()
                },
            }
        )


def get_write_history(store: TableStore) -> DataFrame:
    """Return one row per table write across all versions, with its operation, commit time, size and duration."""
    schema = (
        "version bigint, operation string, committed_us bigint, "
        "writes array<struct<table_name:string,bytes:bigint,duration_us:bigint>>"
    )
    manifests = store.spark.read.schema(schema).json(f"{store.path}/versions")
    committed_at = timestamp_micros("committed_us").alias("committed_at")
    return manifests.select("version", "operation", committed_at, inline("writes"))


def summarize_writes(store: TableStore) -> DataFrame:
    """Aggregate write count, bytes, durations and last write time by table and operation."""
    return (
        get_write_history(store)
        .groupBy("table_name", "operation")
        .agg(
            count("*").alias("writes"),
            F.sum("bytes").alias("bytes"),
            F.sum("duration_us").alias("total_duration_us"),
            max_by("duration_us", "version").alias("last_duration_us"),
            F.max("committed_at").alias("last_written_at"),
        )
    )


def _version_file(version: int) -> str:
    return f"{version:012d}.json"
