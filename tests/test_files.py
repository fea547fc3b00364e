"""Tests for JSON Lines request captures, table exports and scratch directories."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from evenkeel.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from evenkeel.sources.export import export_table
from evenkeel.sources.landing import serialize_request, load_capture
from tests.support import to_multiset, make_df, make_requests


def test_capture_preserves_bodies_and_quarantines_malformed_lines(spark, tmp_path):
    requests = make_requests(
        spark, ("a", 'line\r\nbreak "é" \u2028 \\'), ("b", None), ("", "")
    )
    lines = [row[0] for row in requests.select(serialize_request()).collect()]
    # These lines are deliberately malformed.
    malformed_lines = [lines[0][:-1], lines[1] + lines[2], "{}", "[1]"]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.jsonl").write_text("\n".join(malformed_lines + lines))
    loaded_df = load_capture(
        spark, str(tmp_path / "landing"), str(tmp_path / "quarantine")
    )
    assert to_multiset(loaded_df.drop("reply_status")) == to_multiset(
        requests.drop("reply_status")
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "quarantine"))) == to_multiset(
        ("one.jsonl", line) for line in malformed_lines
    )


def test_export_is_lossless(spark, tmp_path):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1, timezone.utc)
    rows = [
        ("007", 2**63 - 1, timestamp, 'a "b"\n😀'),
        ("", 1, None, ""),
        ("a/b", 2, timestamp, None),
        ("a/b", 3, None, "NULL"),
    ]
    df = make_df(spark, "db_name string, id bigint, at timestamp, note string", rows)
    assert to_multiset(
        export_table(
            {"source": {"s.t": df}}, "source", "s", "t", str(tmp_path), enabled=True
        )
    ) == to_multiset(rows)
    assert len(list(tmp_path.glob("source/s.t/folder=*"))) == 3


@pytest.mark.parametrize(
    ("side", "table", "enabled", "error"),
    [
        ("source", "t", False, PermissionError),
        ("left", "t", True, ValueError),
        ("source", "../t", True, ValueError),
        ("source", "absent", True, LookupError),
    ],
)
def test_disabled_or_invalid_exports_are_rejected(
    tmp_path, side, table, enabled, error
):
    with pytest.raises(error):
        export_table(
            {"source": {"s.t": None}}, side, "s", table, str(tmp_path), enabled
        )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        scoped_file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 1
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_scratch_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")
