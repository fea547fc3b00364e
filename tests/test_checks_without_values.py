"""Tests that count-only jobs validate event values without retaining them. All requests are synthetic."""

from evenkeel.feed.admission import validate_events
from tests.support import (
    CHILDREN,
    PARENTS,
    to_multiset,
    batch,
    delete,
    make_parent_child_plan,
    make_requests,
    upsert,
    watermark,
)


def test_dropped_values_are_still_validated(spark):
    requests = make_requests(
        spark,
        batch(
            "a",
            upsert(CHILDREN, id=1, born_at="2026-02-28T00:00:00Z"),
            delete(CHILDREN, 2),
        ),
        batch("a", upsert(CHILDREN, id=1, born_at="2026-02-30T00:00:00Z")),
        batch("a", upsert(PARENTS, id=1)),
        batch("a", delete(PARENTS, "x")),
    )
    validated_df = validate_events(
        requests, make_parent_child_plan(spark), keep_values=False
    )
    assert not {"cells", "key"} & set(validated_df.columns)
    assert to_multiset(validated_df, "request_seq", "op", "error_code") == to_multiset(
        [
            (1, "U", None),
            (1, "D", None),
            (2, "U", "bad_value"),
            (3, "U", "null_value"),
            (4, "D", "bad_value"),
        ]
    )


def test_per_request_mode_validates_and_counts_all_events(spark):
    valid_event = upsert(PARENTS, id=1, name="n")
    requests = make_requests(
        spark,
        batch("a", valid_event, valid_event, delete(PARENTS, 1)),
        batch(
            "a",
            upsert(PARENTS, id="+1", name="n"),
            delete(PARENTS, 1),
            delete(PARENTS, None),
        ),
        batch("a", delete(PARENTS, 1), upsert(PARENTS, id=2)),
        watermark("a", "5"),
    )
    validated_df = validate_events(
        requests, make_parent_child_plan(spark), keep_values=False, per_request=True
    )
    assert to_multiset(
        validated_df, "request_seq", "event_count", "delete_count", "error_code"
    ) == to_multiset(
        [
            (1, 3, 1, None),
            (2, 3, 2, None),
            (3, 2, None, "null_value"),
            (4, None, None, None),
        ]
    )
