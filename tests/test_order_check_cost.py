"""Tests for the shuffle cost of comparing the two replay orders. All requests are synthetic."""

from evenkeel.feed.changes import ARRIVAL_ORDER, TABLE_KEY
from evenkeel.plans.tables import ForeignKey
from evenkeel.replay.events import build_replay_events
from evenkeel.replay.order_checks import compare_orderings
from tests.support import (
    CHILDREN,
    PARENTS,
    to_multiset,
    batch,
    make_parent_child_plan,
    make_requests,
    upsert,
)


def test_passing_batch_order_checks_are_filtered_before_grouping(spark, monkeypatch):
    plan = make_parent_child_plan(spark)
    parent = upsert(PARENTS, id=1, name="n")
    child = upsert(CHILDREN, id=1, parent_id=1)
    orphan = upsert(CHILDREN, id=2, parent_id=9)
    requests = make_requests(
        spark, batch("a", child, parent), batch("a", child), batch("a", orphan)
    )
    group_by = type(requests).groupBy
    group_by_inputs = {}

    def group_by_spy(df, *columns):
        group_by_inputs[tuple(map(str, columns))] = df
        return group_by(df, *columns)

    monkeypatch.setattr(type(requests), "groupBy", group_by_spy)
    events = build_replay_events(requests, plan, [PARENTS, CHILDREN])
    comparison_df = compare_orderings(
        events, plan, [ForeignKey(CHILDREN, "parent_id", PARENTS)]
    )
    assert to_multiset(comparison_df) == to_multiset([("a", CHILDREN, 3, 2, 1, 1, 3)])
    assert to_multiset(
        group_by_inputs[TABLE_KEY + ARRIVAL_ORDER], "order"
    ) == to_multiset([("arrival",)] * 3 + [("batch",)])
