"""Tests that check each built-in job on the shared tables against its plain SQL reference or its invariants."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from evenkeel.jobs import discover_jobs
from evenkeel.plain_sql import build_plain_sql
from tests.support import to_multiset, connect_duckdb

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def result(spark, data_root):
    """Yield a function that returns a job's result by name. Jobs run in a background thread pool."""

    def run_job(name):
        return JOBS[name](spark, str(data_root / "sf0.01")).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_job, name) for name in JOBS}
    yield lambda name: (
        run_job(name) if futures[name].cancel() else futures[name].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def expected(data_root):
    """Return a function that runs a SELECT over a named plain SQL query, exposed as the CTE ``stated``."""
    connection = connect_duckdb(data_root / "sf0.01")
    return lambda name, select="FROM stated": connection.sql(
        f"WITH stated AS ({build_plain_sql(name)}) {select}"
    )


def test_last_error_is_consistent_with_error_state(result):
    for row in result("reconcile_tracking").to_pylist():
        assert (row["last_error"] is None) == (row["error_state"] == "none")
        if row["error_state"] == "new":
            assert row["last_error"].startswith(
                f"reconcile upsert failed for {row['table_label']}:"
            )


def test_shard_range_conditions_match_rows_read(result, expected):
    for shard in result("sharded_database_read").to_pylist():
        shard_predicate = f"side = 'source' AND db_name = '{shard['db_name']}' AND {shard['range_condition']}"
        count = expected(
            "raw_table_export", f"SELECT count(*) FROM stated WHERE {shard_predicate}"
        ).fetchall()
        assert count == [(shard["rows_read"],)]


def test_lag_percentiles_are_within_rank_tolerance(result, expected):
    lags = defaultdict(list)
    live_lags_sql = """SELECT mapping_id, table_label, floor(epoch_us(received_at) * 1000 - commit_time)
              FROM stated JOIN feed_mappings USING (mapping_id)
              WHERE commit_time > coalesce(starting_cursor::DECIMAL(29, 10), -1)"""
    for mapping_id, label, lag_ns in expected(
        "accepted_events", live_lags_sql
    ).fetchall():
        lags[mapping_id, label].append(int(lag_ns) // 1_000_000)
    rows = result("delivery_lag_percentiles").to_pylist()
    assert len(rows) == len(lags)
    for row in rows:
        sorted_lags = sorted(lags[row["mapping_id"], row["table_label"]])
        assert (row["event_count"], row["max_ms"]) == (
            len(sorted_lags),
            sorted_lags[-1],
        )
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, lag in enumerate(sorted_lags, start=1)
                if lag == row[f"p{percentile}_ms"]
            ]
            assert any(
                abs(rank - percentile * len(sorted_lags) / 100)
                <= len(sorted_lags) / 100 + 1
                for rank in ranks
            )


def test_churn_estimates_approximate_exact_counts(result, expected):
    exact_counts_sql = """SELECT mapping_id, table_label, coalesce(hour, 'all'), count(*), count(DISTINCT key_text)
               FROM (SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H') AS hour FROM stated)
               WHERE key_text IS NOT NULL GROUP BY mapping_id, table_label, ROLLUP (hour)"""
    exact_counts = {
        row[:4]: row[4]
        for row in expected("accepted_events", exact_counts_sql).fetchall()
    }
    estimates = {row[:4]: row[4] for row in to_multiset(result("feed_churn_estimate"))}
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hot_keys_match_keys_with_at_least_one_percent_of_events(result, expected):
    hot_keys_sql = """SELECT mapping_id, table_label, key_text, sum(upserts + deletes) OVER (PARTITION BY mapping_id) AS total,
                    upserts + deletes AS events FROM stated QUALIFY 100 * events >= total"""
    assert to_multiset(result("hot_row_keys")) == to_multiset(
        expected("collapse_events", hot_keys_sql).fetchall()
    )


def test_balanced_shards_cover_payments_evenly(result, expected):
    ids = [
        row[0]
        for row in expected(
            "convert_with_overrides", "SELECT payment_id FROM stated"
        ).fetchall()
    ]
    shards = sorted(to_multiset(result("balanced_shard_bounds")))
    assert [shard[0] for shard in shards] == list(range(1, 9))
    assert [shard[2] for shard in shards] + [None] == [None] + [
        shard[3] for shard in shards
    ]
    for _, total, start, end, row_count in shards:
        assert total == len(ids)
        assert row_count == sum(
            (start is None or start <= payment_id) and (end is None or payment_id < end)
            for payment_id in ids
        )
        assert abs(row_count - total / 8) <= 0.02 * total + 1


def test_digests_match_if_and_only_if_rows_match(result, expected):
    comparison_sql = """SELECT db_name, table_label, count(source), count(destination), bool_and(kind = 'matching_row')
               FROM stated GROUP BY ALL"""
    digests = result("snapshot_digest").drop_columns(
        ["source_digest", "destination_digest"]
    )
    assert to_multiset(digests) == to_multiset(
        expected("shop_pairs", comparison_sql).fetchall()
    )


def test_cost_models_match_least_squares_fit(result, expected):
    samples_sql = "SELECT table_label, stage, list([num_rows, duration_us]) FROM stated GROUP BY ALL"
    samples = {
        (label, stage): np.array(points)
        for label, stage, points in expected("write_samples", samples_sql).fetchall()
    }
    models = to_multiset(result("apply_cost_model"))
    assert {model[:2] for model in models} == samples.keys()
    for label, stage, *model in models:
        sizes, durations = samples[label, stage].T
        slope, intercept = np.polyfit(sizes, durations, 1)
        rmse = np.sqrt(np.mean((intercept + slope * sizes - durations) ** 2))
        assert model == pytest.approx([len(sizes), intercept, slope, rmse])


def test_unrecovered_changes_come_from_rejected_requests(result, expected):
    unrecovered = to_multiset(
        result("unrecovered_changes"), "request_seq", "error_code"
    )
    rejected = expected(
        "rejected_requests", "SELECT request_seq, error_code FROM stated"
    ).fetchall()
    assert unrecovered and unrecovered.keys() <= set(rejected)
