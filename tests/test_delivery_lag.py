"""Tests for delivery lag, the time from commit to arrival. All requests are synthetic."""

from pyspark.sql.functions import col, get, lit

from evenkeel.feed.admission import validate_events
from evenkeel.feed.workload import compute_delivery_lag
from evenkeel.functions.clock import parse_clock, millis_between
from evenkeel.sources.dataset import FEED_START
from tests.support import (
    PARENTS,
    to_multiset,
    batch,
    make_parent_child_plan,
    make_requests,
    upsert,
)


def test_commit_time_is_parsed_once(spark, capsys):
    start_ns = int(FEED_START.timestamp()) * 10**9
    plan = make_parent_child_plan(spark, a={"starting_cursor": str(start_ns - 1)})
    timestamps = (str(start_ns), str(start_ns - 1), start_ns, "soon", None)
    events = (
        upsert(PARENTS, id=1, name="n") | {"updated": timestamp}
        for timestamp in timestamps
    )
    lags = compute_delivery_lag(
        validate_events(make_requests(spark, batch("a", *events)), plan), plan
    )
    lags.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n(")
    assert sum("_stamp#" in node and "decimal(29,10)" in node for node in nodes) == 1
    assert to_multiset(lags, "event_count", "max_ms", "p50_ms") == to_multiset(
        [(1, 60_000, 60_000)]
    )


def test_lag_is_floored_exactly_without_division(spark, capsys):
    max_clock = "9" * 19 + "." + "9" * 10
    cases = [
        ("0", "999999.9999999999"),
        ("0", "1000000"),
        ("0.0000000001", "0"),
        ("0", max_clock),
        (max_clock, "0"),
    ]
    clocks = (
        parse_clock(get(lit(list(texts)), col("id").cast("int")))
        for texts in zip(*cases)
    )
    lags = spark.range(len(cases)).select("id", millis_between(*clocks))
    lags.explain()
    assert " / " not in capsys.readouterr().out
    assert to_multiset(lags) == to_multiset(
        enumerate([0, 1, -1, 10**13 - 1, -(10**13)])
    )


def test_lag_does_not_require_event_values(spark):
    plan = make_parent_child_plan(spark)
    timestamp = str(int(FEED_START.timestamp()) * 10**9)
    requests = make_requests(
        spark, batch("a", upsert(PARENTS, id=1, name="n") | {"updated": timestamp})
    )
    lags = compute_delivery_lag(
        validate_events(requests, plan, keep_values=False), plan
    )
    assert to_multiset(lags, "table_label", "event_count", "max_ms") == to_multiset(
        [(PARENTS, 1, 60_000)]
    )
