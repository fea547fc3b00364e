"""Utilities for Spark sessions, scratch space and concurrent jobs."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.folders import HadoopDirectory

MAX_CONCURRENT_JOBS = 8

# These settings do not affect job results.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A reconcile pass runs on every tick and generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Exceptions raised by a failed read, write or Spark job.
JOB_FAILURES = (Py4JJavaError, PySparkException, OSError)

Result = TypeVar("Result")

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(app_name: str = "evenkeel") -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The master is set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a Spark size setting, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@contextmanager
def splits_of_at_most(spark: SparkSession, file_bytes: int) -> Iterator[None]:
    """Limit input splits to roughly ``file_bytes`` for file scans that run inside the context."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    should_override = file_bytes < get_conf_bytes(spark, conf_key)
    if should_override:
        spark.conf.set(conf_key, file_bytes)
    try:
        yield
    finally:
        if should_override:
            spark.conf.set(conf_key, original_value)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may go without that setting.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_scratch_dir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared scratch space."""
    return f"{_scope.get() or get_scratch_root(spark)}/evenkeel-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created inside the context under a new directory that is deleted on exit.

    Lazily evaluated results read from that directory, so write them out before the context exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        HadoopDirectory(spark, scope_dir).remove()


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads them back. The path must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def materialize(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write a DataFrame to shared scratch space so it is computed once and survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse inside the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group, tags and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def get_error_message(error: Exception) -> str:
    """Return an exception's message without the stack trace. The message may still contain passwords."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n\tat ")[0]


@cache
def _local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="evenkeel-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
