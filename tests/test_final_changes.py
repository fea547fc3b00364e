"""Tests for deduplicating a change feed to the latest change per key. All requests are synthetic."""

import re

from evenkeel.feed import shadows
from evenkeel.feed.admission import validate_events
from evenkeel.operators.keyed import latest_per_long_key
from tests.support import (
    PARENTS,
    to_multiset,
    batch,
    delete,
    make_parent_child_plan,
    make_df,
    make_requests,
    upsert,
)


def test_changes_use_numeric_leading_sort_key(spark, monkeypatch, capsys):
    monkeypatch.setattr(shadows, "materialize", lambda df: df)
    events = (
        upsert(PARENTS, id=1, name="n"),
        upsert(PARENTS, id=2, name="m"),
        delete(PARENTS, 1),
    )
    latest_df = shadows.materialize_latest_changes(
        validate_events(
            make_requests(spark, batch("a", *events)), make_parent_child_plan(spark)
        )
    )
    latest_df.explain()
    assert set(re.findall(r"Sort \[(\w+)#", capsys.readouterr().out)) == {"_lead"}
    assert to_multiset(latest_df, "key", "op") == to_multiset(
        [(["1"], "D"), (["2"], "U")]
    )


def test_hash_collisions_do_not_merge_distinct_keys(spark):
    keys = [["1", None], [None, "1"], ["1"], [], None]
    changes = [
        (partition, key, version)
        for partition in ("p", None)
        for key in keys
        for version in (2, 1)
    ]
    df = make_df(spark, "part string, key array<string>, version int", changes)
    assert to_multiset(
        latest_per_long_key(df, "part", ["key"], ["version"])
    ) == to_multiset(changes[::2])
