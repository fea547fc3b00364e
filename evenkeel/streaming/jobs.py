"""Run streaming jobs with exactly-once semantics.

Spark may replay a micro-batch after a failure, so the batch ID is committed to the store atomically
with its data, and batches that are already committed are skipped. Event-time watermarks are not
used because every change must be applied, no matter how late it arrives.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.variants import allow_duplicate_json_keys
from evenkeel.plans.feeds import FeedPlan
from evenkeel.sources.landing import write_to_landing, read_requests, stream_requests
from evenkeel.sources.store import Commit, TableStore


class StreamJob(ABC):
    """Base class for jobs that incrementally apply a stream of requests to a store's tables."""

    name: str

    def __init__(self, store: TableStore, plan: FeedPlan):
        self.store = store
        self.plan = plan

    @abstractmethod
    def apply(self, commit: Commit, requests: DataFrame) -> None:
        """Stage the changes from one batch and publish the commit."""

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Trigger every ``interval`` if given, otherwise use ``availableNow``."""
        allow_duplicate_json_keys(self.store.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = requests.writeStream.foreachBatch(self.run_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.store.path}/progress/{self.name}"
        ).start()

    def run_batch(self, requests: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it is already committed.

        Batch IDs are tracked per query ID, so losing the checkpoint cannot cause new batches to be skipped.
        """
        query_id = requests.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch/{self.name}/{query_id}"
        commit = self.store.begin(self.name)
        if commit.base.notes.get(last_batch_key, -1) < batch_id:
            commit.note(last_batch_key, batch_id)
            self.apply(commit, requests)
            self.store.compact()


def replay_feed(
    job: StreamJob,
    chunks: Iterable[DataFrame],
    landing_path: str,
    initial_batch_count: int = 2,
) -> None:
    """Replay a captured feed through a job, restarting the job for each chunk of requests.

    The first chunk's files are spread over ``initial_batch_count`` micro-batches, regardless of arrival order.
    """
    spark = job.store.spark
    for chunk_index, requests in enumerate(chunks):
        write_to_landing(requests, landing_path)
        file_count = len(read_requests(spark, landing_path).inputFiles())
        files_per_batch = None if chunk_index else -(-file_count // initial_batch_count)
        job.start(
            stream_requests(spark, landing_path, files_per_batch)
        ).awaitTermination()
