"""Keep shadow tables up to date as new requests arrive."""

from pyspark.sql import DataFrame

from evenkeel.feed.ingest import ingest
from evenkeel.sources.store import Commit
from evenkeel.streaming.jobs import StreamJob


class ShadowStream(StreamJob):
    """Ingests each batch, committing its shadow table changes, watermarks and rejected requests atomically."""

    name = "ingest"

    def apply(self, commit: Commit, requests: DataFrame) -> None:
        ingest(commit, self.plan, requests)
