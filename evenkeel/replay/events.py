"""Replay events and the two orderings in which they can be applied.

*Arrival order* is the original feed order. *Batch order* preserves the order of requests, but within each
request applies upserts first (parents before children), then deletes (children before parents).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, when

from evenkeel.feed.admission import validate_events
from evenkeel.feed.changes import get_keyed_row_changes
from evenkeel.feed.messages import UPSERT
from evenkeel.plans.feeds import FeedPlan

# Maps each ordering to its sort column within a request. Position values are not contiguous.
ORDERING_COLUMNS = {"arrival": "arrival_pos", "batch": "batch_pos"}

# Exclusive upper bound for event_pos, which is a 32-bit int.
_POSITIONS_PER_PHASE = 1 << 31


def build_replay_events(
    requests: DataFrame, plan: FeedPlan, labels: Sequence[str]
) -> DataFrame:
    """Return the keyed row changes for the given tables, with ``arrival_pos`` and ``batch_pos``.

    ``labels`` must list parents first. Unlike ingestion, replay accepts batches that span multiple tables.
    """
    changes_df = get_keyed_row_changes(
        validate_events(requests, plan, mixed_tables=True)
    ).filter(col("table_label").isin(*labels))
    phase = when(col("op") == UPSERT, table_rank(labels)).otherwise(
        2 * len(labels) + 1 - table_rank(labels)
    )
    position = col("event_pos").cast("bigint")
    return changes_df.withColumns(
        {"arrival_pos": position, "batch_pos": phase * _POSITIONS_PER_PHASE + position}
    )


def table_rank(labels: Sequence[str]) -> Column:
    """Return the 1-based index of the event's table in ``labels``."""
    return array_position(lit(list(labels)), col("table_label"))
