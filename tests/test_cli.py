"""Tests for the command-line interface."""

import pytest

from evenkeel import cli
from evenkeel.plans.copies import SIDES
from evenkeel.reconcile.passes import PASS_NO
from evenkeel.sources.dataset import CATALOG_SCHEMA, MAPPINGS_SCHEMA
from tests.support import (
    to_multiset,
    batch,
    definition,
    make_df,
    key,
    make_requests,
    upsert,
    watermark,
)


@pytest.fixture
def run(spark, data_root, monkeypatch):
    """Return a CLI runner that uses the test Spark session and defaults to the smallest dataset."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    default_data_dir = data_root / "sf0.001"
    return lambda *args, data=default_data_dir: cli.main(
        [*map(str, args), "--data", str(data)]
    )


def test_list_prints_job_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "Pass or fail each mapping" in capsys.readouterr().out


def test_run_writes_job_output(spark, run, tmp_path):
    assert run("run", "shard_bounds_uuid", "--out", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
    with pytest.raises(SystemExit):
        run("run", "no_such_job", "--out", tmp_path / "other")


def test_failed_check_returns_exit_code_one_and_prints_reason(run, capsys):
    assert run("check") == 1
    assert "missing_table" in capsys.readouterr().out


def test_all_failures_are_printed_and_written_to_report(spark, run, tmp_path, capsys):
    mappings = [
        {"mapping_id": f"m{i}", "db_name": f"db{i}", "table_labels": ["s.absent"]}
        for i in range(150)
    ]
    make_df(spark, MAPPINGS_SCHEMA, mappings).write.parquet(
        f"{tmp_path}/feed_mappings.parquet"
    )
    make_df(spark, CATALOG_SCHEMA, []).write.parquet(
        f"{tmp_path}/catalog_columns.parquet"
    )
    assert run("check", "--report", tmp_path / "report", data=tmp_path) == 1
    stdout = capsys.readouterr().out
    assert (
        stdout.count("missing_table")
        == spark.read.json(f"{tmp_path}/report").count()
        == 150
    )
    assert stdout.endswith("150 failed\n")


def test_verify_passes_when_selection_has_no_differences(run, tmp_path):
    (tmp_path / "request.json").write_text(
        '{"databases": ["treasury"], "default_table_match": "none"}'
    )
    assert (
        run("verify", "--request", tmp_path / "request.json", "--out", tmp_path / "job")
        == 0
    )


def test_table_defined_only_in_catalog_migrates_end_to_end(spark, run, store, tmp_path):
    label = "sales.prices"
    ddl = "db_name string, id bigint, amount string"
    mapping = {"mapping_id": "a", "db_name": "db_a", "table_labels": [label]}
    catalog = [
        row
        for side in SIDES
        for row in definition("db_a", side, label, id=key(), amount="numeric")
    ]
    tables = {
        "feed_mappings": make_df(spark, MAPPINGS_SCHEMA, [mapping]),
        "catalog_columns": make_df(spark, CATALOG_SCHEMA, catalog),
        "feed_requests": make_requests(
            spark, batch("a", upsert(label, id=1, amount=1.5)), watermark("a", "1")
        ),
        f"src_{label}": make_df(spark, ddl, [("db_a", 1, "1.50")]),
        f"dst_{label}": make_df(spark, ddl, [("db_a", 1, "9")]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/data/{name}.parquet")
    assert run("verify", "--out", tmp_path / "job", data=tmp_path / "data") == 1
    assert run("migrate", "--store", store.path, data=tmp_path / "data") == 0
    assert run("cutover", "--store", store.path, data=tmp_path / "data") == 0
    run(
        "export",
        "--store",
        store.path,
        "--out",
        tmp_path / "out",
        data=tmp_path / "data",
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/{label}")) == to_multiset(
        [("db_a", 1, "1.5")]
    )


def test_ingest_and_reconcile_share_a_store(run, store):
    assert (
        run("ingest", "--store", store.path)
        == run("reconcile", "--store", store.path)
        == 0
    )
    assert store.snapshot().notes[PASS_NO] == 1
