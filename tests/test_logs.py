"""Tests for service log reports. All log lines are synthetic, and some are deliberately malformed."""

import json

import pytest

from evenkeel.logs import applies, verification
from evenkeel.sources.log_files import LOG_SCHEMA, read_log_files
from tests.support import to_multiset, make_df

COMPLETION_LINE = json.dumps({"message": "verification complete"})


def make_log_record(kind, **members):
    return json.dumps(
        {
            "type": kind,
            "table_schema": "s",
            "table_name": "t",
            "time": "2026-05-01T00:00:00Z",
        }
        | members
    )


def summary(state, shard, num_rows=5, **members):
    return make_log_record(
        "summary",
        message=f"{state} (shard {shard})",
        num_truth_rows=num_rows,
        **members,
    )


def make_log_lines(spark, *runs):
    """Build a log DataFrame with one run per list of lines, duplicating every line to simulate redelivery."""
    rows = [
        (run_id, line_no, "x", "verify", text)
        for run_id, texts in enumerate(runs)
        for line_no, text in enumerate(texts)
    ]
    return make_df(spark, LOG_SCHEMA, rows[::-1] + rows)


def test_clean_exit_alone_does_not_pass_verification(spark, either_join):
    runs = {
        (12, 0, 1, True, True): [
            summary("progress", "1/2"),
            summary("finished", "1/2", 7),
            summary("finished", "2/2"),
        ],
        (10, 0, 0, True, False): [
            summary("finished", "1/2"),
            summary("finished", "3/2"),
        ],
        (5, 0, 0, True, False): [
            summary("finished", "1/1"),
            summary("progress", "1/1"),
        ],
        (5, 1, 1, True, False): [
            summary("finished", "1/1", num_column_mismatch=1, num_missing="2")
        ],
        (10, 0, 2, True, False): [
            summary("finished", "1/1"),
            summary("finished", "1/1", table_name="other"),
        ],
        (0, 0, 0, True, False): [summary("finished", "1/1) and more")],
    }
    lines = make_log_lines(
        spark,
        *([*texts, COMPLETION_LINE] for texts in runs.values()),
        [None, "", "x " + COMPLETION_LINE, COMPLETION_LINE + "}"],
    )
    assert to_multiset(
        verification.evaluate_runs(lines, ["s.t"]).drop("run_id")
    ) == to_multiset([*runs, (0, 0, 0, False, False)])


def test_fields_with_wrong_type_are_parsed_as_null(spark):
    texts = [
        "\u00a0" + summary("a", "1/1", 2.0, table_name=None),
        '{"type":"summary"}',
        COMPLETION_LINE,
        COMPLETION_LINE,
    ]
    summaries = verification.extract_table_summaries(
        make_log_lines(spark, texts, [summary("b", "1/1")])
    )
    assert to_multiset(
        summaries, "table_name", "num_truth_rows", "completed_line"
    ) == to_multiset([(None, None, 3), ("t", 5, None)])


def test_recurring_findings_require_multiple_runs(spark):
    def make_finding(primary_key, message="missing row"):
        return make_log_record("data", primary_key=primary_key, message=message)

    edge_cases = [
        make_finding(key) for key in ([], [3], ["4", None], "5", ["9" * 19, "1"])
    ]
    first_run = [
        make_finding(["1"]),
        make_finding(["1"], "extraneous row"),
        make_finding(["02"]),
        make_finding(["02"]),
        make_finding(["9" * 19]),
    ]
    lines = make_log_lines(
        spark, first_run + edge_cases, [make_finding(["1"]), *edge_cases[:-1]]
    )
    recurring_df = verification.find_recurring_findings(lines)
    assert to_multiset(recurring_df, "key_text", "runs", "messages") == to_multiset(
        [("1", 2, ["extraneous row", "missing row"])]
    )
    assert to_multiset(verification.get_reported_ids(lines, "s.t")) == to_multiset(
        [("x", 1), ("x", 2)]
    )


def test_write_metrics_and_cost_models(spark):
    def make_apply_log(stage, num_rows, duration_us, outcome="success"):
        return make_log_record(
            "apply",
            stage=stage,
            num_rows=num_rows,
            duration_us=duration_us,
            outcome=outcome,
        )

    linear_cost_logs = [
        make_apply_log("line", num_rows, 10**9 + 3 * num_rows)
        for num_rows in (1, 2, 10**6)
    ]
    lines = make_log_lines(
        spark,
        linear_cost_logs,
        [
            make_apply_log("flat", 5, 1),
            make_apply_log("flat", 5, 9),
            make_apply_log("flat", 5, None),
            make_apply_log("flat", 1, 7, "error"),
        ],
    )
    metrics = (
        applies.aggregate_write_metrics(lines)
        .filter("stage = 'flat'")
        .drop("last_success_at", "last_error_at")
    )
    assert to_multiset(metrics) == to_multiset(
        [("x", "s.t", "flat", 3, 1, 10, None, "error")]
    )
    flat_model, linear_model = sorted(
        to_multiset(applies.fit_cost_models(lines).drop("table_label"))
    )
    assert flat_model == ("flat", 2, None, None, None)
    assert linear_model[1:] == pytest.approx((3, 10**9, 3, 0), abs=1e-5)


def test_read_log_files_preserves_line_order_across_splits(spark, tmp_path, setting):
    log_dir = tmp_path / "service=verify" / "db_name=x" / "run_id=7"
    log_dir.mkdir(parents=True)
    texts = [f"line {i}" for i in range(400)] + ["", "{"]
    (log_dir / "a.log").write_text("\n".join(texts[:300]))
    (log_dir / "b.log").write_text("\n".join(texts[300:]))
    setting("spark.sql.files.maxPartitionBytes", "500")
    assert to_multiset(read_log_files(spark, str(tmp_path))) == to_multiset(
        (7, line_no, "x", "verify", text) for line_no, text in enumerate(texts, start=1)
    )
