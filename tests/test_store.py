"""Tests for the table store and its atomic multi-table commits."""

import pytest
from pyspark.sql.functions import raise_error

from evenkeel.session import JOB_FAILURES
from evenkeel.sources.store import ConflictError, TableStore, get_write_history
from tests.support import to_multiset, make_df


def stage_changes(commit, *rows):
    changes = make_df(commit.base.store.spark, "id int, at int, _deleted boolean", rows)
    commit.upsert("things", changes, ["id"], ["at"])
    return commit


def test_earlier_versions_stay_readable(store):
    stage_changes(
        store.begin("first"), (1, 1, False), (2, 1, False), (None, 1, False)
    ).publish()
    stage_changes(
        store.begin("second"), (1, 2, True), (2, 0, True), (None, 2, False)
    ).publish()
    reopened = TableStore(store.spark, store.path)
    assert to_multiset(reopened.snapshot().read("things")) == to_multiset(
        [(2, 1), (None, 2)]
    )
    assert to_multiset(reopened.snapshot(1).read("things")) == to_multiset(
        [(1, 1), (2, 1), (None, 1)]
    )
    assert to_multiset(get_write_history(store), "version", "operation") == to_multiset(
        [(1, "first"), (2, "second")]
    )
    with pytest.raises(LookupError):
        reopened.snapshot(3)


def test_commit_with_failed_write_publishes_nothing(spark, store):
    stage_changes(store.begin("first"), (1, 1, False)).publish()
    commit = stage_changes(store.begin("second"), (1, 2, True))
    commit.append(
        "other",
        spark.range(1).select(raise_error("made-up failure").cast("int").alias("x")),
    )
    commit.note("progress", 2)
    with pytest.raises(JOB_FAILURES):
        commit.publish()
    snapshot = store.snapshot()
    assert (snapshot.version, snapshot.notes, list(snapshot.tables)) == (
        1,
        {},
        ["things"],
    )
    assert to_multiset(snapshot.read("things")) == to_multiset([(1, 1)])


def test_concurrent_upserts_both_commit(store):
    first = stage_changes(store.begin("first"), (1, 1, False))
    second = stage_changes(store.begin("second"), (2, 1, False))
    first.publish()
    assert to_multiset(second.publish().read("things")) == to_multiset([(1, 1), (2, 1)])


@pytest.mark.parametrize("clash", ["note", "table"])
def test_concurrent_overwrites_raise_conflict(spark, store, clash):
    initial_commit = store.begin("start")
    initial_commit.replace("control", spark.range(1))
    initial_commit.publish()
    concurrent_commits = store.begin("first"), store.begin("second")
    for commit in concurrent_commits:
        if clash == "note":
            commit.note("pass_no", 1)
        else:
            commit.replace("control", spark.range(2))
    concurrent_commits[0].publish()
    with pytest.raises(ConflictError):
        concurrent_commits[1].publish()


def test_compaction_preserves_rows_and_tombstones(store):
    for seq in range(1, 5):
        stage_changes(
            store.begin("write"), (seq, seq, False), (0, seq, seq == 4)
        ).publish()
    assert len(store.compact(max_segments=2).tables["things"].segments) <= 2
    snapshot = stage_changes(store.begin("late"), (0, 3, False)).publish()
    assert to_multiset(snapshot.read("things")) == to_multiset(
        [(1, 1), (2, 2), (3, 3), (4, 4)]
    )
