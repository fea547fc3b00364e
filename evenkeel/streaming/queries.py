"""Predefined queries that replay a dataset's captured feed through the streaming jobs.

Each query writes the feed to a landing directory in two chunks, restarts the job in between, and
returns the job's final state.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.feed.changes import ARRIVAL_ORDER
from evenkeel.feed.shadows import read_shadow
from evenkeel.session import new_scratch_path
from evenkeel.sources.dataset import (
    CUSTOMERS,
    HOURLY_CUTOFFS,
    ORDER_ITEM_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    Dataset,
)
from evenkeel.sources.landing import split_by_arrival
from evenkeel.sources.store import TableStore
from evenkeel.streaming.convergence import ConvergenceStream
from evenkeel.streaming.jobs import StreamJob, replay_feed
from evenkeel.streaming.lag import LagStream
from evenkeel.streaming.latest_rows import LatestRowStream
from evenkeel.streaming.shadows import ShadowStream

RESTART_AT = HOURLY_CUTOFFS[3]


def ingest_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into all shadow tables and return the shadow rows for order items."""
    dataset = Dataset(spark, data_dir)
    store = TableStore.in_scratch(spark)
    _replay_with_restart(dataset, ShadowStream(store, dataset.plan))
    order_items = read_shadow(store.snapshot(), dataset.plan, ORDER_ITEMS)
    return order_items.select("mapping_id", "order_id", "line_no", *ORDER_ITEM_COLUMNS)


def stream_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a customer change feed and return the latest record per key, including tombstones."""
    dataset = Dataset(spark, data_dir)
    job = LatestRowStream(TableStore.in_scratch(spark), dataset.plan, CUSTOMERS)
    _replay_with_restart(dataset, job)
    return job.emitted_since().select(
        "mapping_id",
        "id",
        *ARRIVAL_ORDER,
        "is_deleted",
        "email",
        "status",
        "credit_cents"
    )


def stream_checkpoint_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, rejected requests and watermark lag in five-minute windows."""
    dataset = Dataset(spark, data_dir)
    job = LagStream(TableStore.in_scratch(spark), dataset.plan)
    _replay_with_restart(dataset, job)
    return job.metrics()


def stream_source_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders shadow table with the source as the feed is consumed; return the remaining differences."""
    dataset = Dataset(spark, data_dir)
    job = ConvergenceStream(
        TableStore.in_scratch(spark), dataset.plan, dataset.copied(ORDERS)
    )
    _replay_with_restart(dataset, job)
    return job.open_findings()


def _replay_with_restart(dataset: Dataset, job: StreamJob) -> None:
    replay_feed(
        job,
        split_by_arrival(dataset.requests(), [RESTART_AT, None]),
        new_scratch_path(dataset.spark, "landing"),
    )
