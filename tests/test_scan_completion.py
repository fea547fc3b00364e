"""Tests for detecting when a feed's initial scan completed. All requests are synthetic."""

from evenkeel.feed import watermarks
from evenkeel.feed.queries import initial_scan_completion
from tests.support import (
    PARENTS,
    to_multiset,
    batch,
    make_parent_child_plan,
    make_requests,
    upsert,
    watermark,
)


def test_events_are_counted_without_exploding_batches(spark, tmp_path, monkeypatch):
    plan = make_parent_child_plan(spark, a={"starting_cursor": "5"})
    event = upsert(PARENTS, id=1, name="n")
    requests = make_requests(
        spark, batch("a", *[event] * 3), watermark("a", "5"), batch("a", *[event] * 2)
    )
    tables = {
        "feed_requests": requests,
        "feed_mappings": plan.mapping_rows,
        "catalog_columns": plan.catalog,
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    original_one_per_request = watermarks.one_per_request
    row_counts = []

    def spy_one_per_request(validated_df):
        row_counts.append(validated_df.count())
        return original_one_per_request(validated_df)

    monkeypatch.setattr(watermarks, "one_per_request", spy_one_per_request)
    completion = initial_scan_completion(spark, str(tmp_path)).filter(
        "mapping_id = 'a'"
    )
    assert to_multiset(
        completion, "completed_seq", "scan_events", "later_events"
    ) == to_multiset([(2, 3, 2)])
    assert row_counts == [3]
