"""Monitor a running feed's throughput, rejected requests and watermark lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window, zeroifnull

from evenkeel.feed.admission import validate_events
from evenkeel.functions.clock import timestamp_to_clock, millis_between
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import materialize, scratch_scope
from evenkeel.sources.store import Commit, TableStore
from evenkeel.streaming.jobs import StreamJob

_KEY = ["mapping_id", "window_start", "window_end"]
_COUNTERS = ("requests", "rejected", "upserts", "deletes")


class LagStream(StreamJob):
    """Maintains a table of metrics per mapping and arrival-time window.

    Each batch adds its counts to the affected windows, regardless of their age, and upserts only those windows.
    """

    name = "feed_metrics"

    def __init__(
        self, store: TableStore, plan: FeedPlan, window_duration: str = "5 minutes"
    ):
        super().__init__(store, plan)
        self.window = window_duration

    def apply(self, commit: Commit, requests: DataFrame) -> None:
        counts = self._count(requests).withColumn(
            "version", lit(commit.base.version + 1)
        )
        with scratch_scope(self.store.spark):
            if commit.base.has_data(self.name):
                counts = materialize(counts)
                existing_df = commit.base.read(
                    self.name, keys=counts.select(*_KEY)
                ).drop("version")
                sum_exprs = (F.sum(name).alias(name) for name in _COUNTERS)
                max_exprs = (
                    F.max(name).alias(name) for name in ("watermark", "version")
                )
                counts = (
                    counts.unionByName(existing_df, allowMissingColumns=True)
                    .groupBy(*_KEY)
                    .agg(*sum_exprs, *max_exprs)
                )
            commit.upsert(self.name, counts, _KEY, ["version"])
            commit.publish()

    def metrics(self) -> DataFrame:
        """Return each window's counters and ``lag_ms``, the time from its maximum watermark to the window end."""
        lag = millis_between(
            col("watermark"), timestamp_to_clock(col("window_end"))
        ).alias("lag_ms")
        return (
            self.store.snapshot()
            .read(self.name)
            .select("mapping_id", "window_start", *_COUNTERS, lag)
        )

    def _count(self, requests: DataFrame) -> DataFrame:
        validated_df = validate_events(
            requests, self.plan, keep_values=False, per_request=True
        )
        delete_count = col("delete_count")
        mapped_df = validated_df.filter(col("mapping_id").isNotNull())
        counts = mapped_df.groupBy(
            "mapping_id", window("received_at", self.window)
        ).agg(
            count("*").alias("requests"),
            count_if(~col("accepted")).alias("rejected"),
            zeroifnull(F.sum(col("event_count") - delete_count)).alias("upserts"),
            zeroifnull(F.sum(delete_count)).alias("deletes"),
            F.max("watermark").alias("watermark"),
        )
        return counts.withColumns(
            {f"window_{bound}": col("window")[bound] for bound in ("start", "end")}
        ).drop("window")
