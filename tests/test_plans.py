"""Tests for physical plans: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from evenkeel.jobs import discover_jobs
from evenkeel.plans.copies import SOURCE
from evenkeel.replay.events import build_replay_events
from evenkeel.sources.dataset import ORDER_ITEMS, SHOP_KEYS, Dataset
from evenkeel.verify.scans import read_page
from tests.support import to_multiset


@pytest.fixture
def explain(spark, data_root, capsys, setting):
    """Return a function that gets the physical plan for a job name or DataFrame, simulating tables with many splits."""
    setting("spark.sql.files.maxPartitionBytes", "8k")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_plan_text(job_or_df):
        df = (
            discover_jobs()[job_or_df](spark, str(data_root / "sf0.001"))
            if isinstance(job_or_df, str)
            else job_or_df
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def get_shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("classify_requests", 0),
        ("parse_row_events", 0),
        ("column_violations", 0),
        ("collapse_events", 1),
        ("delivery_audit", 2),
        ("comparable_columns", 1),
        ("row_diff", 2),
        ("typed_row_diff", 2),
    ],
)
def test_jobs_avoid_python_udfs_and_extra_shuffles(explain, job, shuffles):
    plan = explain(job)
    assert len(get_shuffled_columns(plan)) == shuffles
    assert not any("body#" in columns for columns in get_shuffled_columns(plan))
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    ["route_requests", "column_violations", "collapse_by_commit_time", "apply_metrics"],
)
def test_filters_do_not_duplicate_json_parsing(explain, job):
    assert sum("parseJson" in node for node in explain(job).split("\n\n(")) == 1


def test_uncompared_columns_are_pruned(explain):
    assert not re.search("risk_score|legacy_code|load_batch", explain("typed_row_diff"))


def test_cursor_predicate_is_pushed_down(spark, data_root, explain):
    items = Dataset(spark, data_root / "sf0.001").rows(SOURCE, ORDER_ITEMS)
    plan = explain(read_page(items, SHOP_KEYS[ORDER_ITEMS], after=(1005, 2)))
    assert (
        "GreaterThanOrEqual(order_id,1005)" in plan and "TakeOrderedAndProject" in plan
    )


def test_small_upsert_avoids_base_shuffle_and_lookups_are_pushed_down(
    spark, store, explain, setting
):
    base_df = spark.range(100_000).selectExpr(
        "id", "sha2(string(id), 256) AS value", "1 AS version"
    )
    changes_df = (
        spark.sql("VALUES (5L, 'newer', 2), (6L, 'older', 0), (-1L, 'added', 2)")
        .toDF(*base_df.columns)
        .coalesce(1)
    )
    for df in (base_df, changes_df):
        commit = store.begin("write")
        commit.upsert("t", df, ["id"], ["version"])
        snapshot = commit.publish()
    setting("spark.sql.autoBroadcastJoinThreshold", "1m")
    df = snapshot.read("t")
    passthrough_branch = re.search(r"(?s)Union.*?LeftAnti.*?Scan parquet", explain(df))[
        0
    ]
    assert "Exchange" not in passthrough_branch
    assert df.count() == 100_001 and to_multiset(
        df.filter("version <> 1"), "value"
    ) == to_multiset([("newer",), ("added",)])
    plan = explain(snapshot.read("t", keys=spark.range(5, 7)))
    assert "GreaterThanOrEqual(id,5)" in plan and "LessThanOrEqual(id,6)" in plan

    compacted = store.compact(max_segments=1)
    assert store.expired_segments(snapshot.version) == []
    assert store.expired_segments(compacted.version) == sorted(
        snapshot.tables["t"].segments
    )


def test_both_replay_orders_are_assigned_without_shuffle(spark, data_root, explain):
    dataset = Dataset(spark, data_root / "sf0.001")
    assert not get_shuffled_columns(
        explain(build_replay_events(dataset.requests(), dataset.plan, list(SHOP_KEYS)))
    )
