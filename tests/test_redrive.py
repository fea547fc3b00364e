"""Tests for redriving quarantined requests and for valid values that must not be quarantined."""

import json
from datetime import datetime

import pytest

from evenkeel.feed.admission import validate_events
from evenkeel.feed.changes import get_change_history
from evenkeel.feed.ingest import QUARANTINE_TABLE, ingest
from evenkeel.feed.redrive import redrive
from evenkeel.feed.shadows import read_shadow
from tests.support import (
    to_multiset,
    batch,
    definition,
    delete,
    key,
    make_plan,
    make_requests,
    upsert,
)


def make_plan_with_columns(spark, **columns):
    return make_plan(
        spark,
        {"a": ["s.t"]},
        definition("db_a", "destination", "s.t", id=key(), **columns),
    )


def test_redrive_preserves_original_arrival_order(spark, store):
    rejected = batch(
        "a",
        *(upsert("s.t", id=row_id) for row_id in (1, 2, 3)),
        delete("s.t", 4),
        delete("s.t", 5),
    )
    earlier = batch(
        "a", upsert("s.t", id=4, name="doomed"), upsert("s.t", id=6, name="kept")
    )
    later = batch("a", upsert("s.t", id=1, name="newer"), delete("s.t", 2))
    strict_plan = make_plan_with_columns(spark, name=("text", {"not_null": True}))
    corrected_plan = make_plan_with_columns(spark, name="text")
    ingest(
        store.begin("ingest"),
        strict_plan,
        make_requests(spark, earlier, rejected, later, ("a", "{")),
    )
    assert to_multiset(redrive(store, corrected_plan)) == to_multiset(
        [(2, True, None, 1, 2), (4, False, "invalid_json", 0, 0)]
    )
    assert to_multiset(redrive(store, corrected_plan)) == to_multiset(
        [(4, False, "invalid_json", 0, 0)]
    )
    shadow = read_shadow(store.snapshot(), corrected_plan, "s.t")
    assert to_multiset(shadow, "id", "name") == to_multiset(
        [(1, "newer"), (3, None), (6, "kept")]
    )
    assert to_multiset(store.snapshot().read(QUARANTINE_TABLE), "body") == to_multiset(
        [("{",)]
    )
    with pytest.raises(ValueError, match="changed too much"):
        redrive(store, make_plan_with_columns(spark, name="int8"))


def test_string_exceeding_parser_limit_is_not_truncated(spark):
    text = ('a"\\\n🙂' + "x" * 995) * 21_000
    requests = make_requests(
        spark, batch("a", upsert("s.t", id=1, name=text, share=1.5))
    )
    assert (
        get_change_history(requests, make_plan_with_columns(spark, name="text"), "s.t")
        .first()
        .name
        == text
    )


def test_iso_8601_timestamp_formats_are_accepted(spark):
    valid_timestamps = {
        "20260511T040506Z": datetime(2026, 5, 11, 4, 5, 6),
        "2026-05-11T04:05:06,5Z": datetime(2026, 5, 11, 4, 5, 6, 500_000),
        "20260511T0605+0200": datetime(2026, 5, 11, 4, 5),
        "20260511T040506,25": datetime(2026, 5, 11, 4, 5, 6, 250_000),
    }
    inputs = [*valid_timestamps, "20260511T04:05:06Z", "20261311T040506Z"]
    requests = make_requests(
        spark, *(batch("a", upsert("s.t", id=1, at=text)) for text in inputs)
    )
    history_df = get_change_history(
        requests, make_plan_with_columns(spark, at="timestamptz"), "s.t"
    )
    assert to_multiset(history_df, "at") == to_multiset(
        [(timestamp,) for timestamp in valid_timestamps.values()]
    )


def test_times_of_day_and_wide_decimals_preserve_precision(spark):
    integer_digits = "1234567890" * 4
    inputs = [
        ("24:00:00", f"{integer_digits}.500"),
        ("04:05:06.000007", "-0.0"),
        ("00:01", "100"),
        ("24:00:01", "1"),
    ]
    requests = make_requests(
        spark,
        *(
            batch("a", upsert("s.t", id=1, at=at, amount=amount))
            for at, amount in inputs
        ),
    )
    history_df = get_change_history(
        requests, make_plan_with_columns(spark, at="time", amount="numeric"), "s.t"
    )
    expected = [
        (86_400_000_000, f"{integer_digits}.500"),
        (14_706_000_007, "-0.0"),
        (60_000_000, "100"),
    ]
    assert to_multiset(history_df, "at", "amount") == to_multiset(expected)


def test_requests_are_routed_when_mappings_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("evenkeel.plans.feeds.BROADCAST_MAPPINGS", 0)
    requests = make_requests(
        spark,
        batch("a", upsert("s.t", id=1)),
        ("unknown", json.dumps({"resolved": "1"})),
    )
    validated_df = validate_events(requests, make_plan_with_columns(spark))
    assert to_multiset(validated_df, "key", "error_code") == to_multiset(
        [(["1"], None), (None, "unknown_mapping")]
    )
