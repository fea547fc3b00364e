"""Table summaries, pass/fail results and recurring findings from the logs of past verification runs."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_set,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    zeroifnull,
)

from evenkeel.functions.expressions import is_true
from evenkeel.functions.text import full_match, table_label
from evenkeel.logs.records import LINE_KEY, read_records
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import latest_per_key
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize

COMPLETION_MESSAGE = "verification complete"

SUMMARY_COUNTERS = (
    "num_truth_rows",
    "num_success",
    "num_missing",
    "num_mismatch",
    "num_extraneous",
)
DIFFERENCE_COUNTERS = (
    "num_missing",
    "num_mismatch",
    "num_extraneous",
    "num_column_mismatch",
)

_TABLE_KEY = ("table_schema", "table_name")
_SHARD_PATTERN = r"\(shard (\d+)/(\d+)\)\z"


def extract_table_summaries(logs_df: DataFrame) -> DataFrame:
    """Return the table summary records, each with its run's ``completed_line`` if the run completed."""
    records_df = _read_summaries_and_completions(logs_df, SUMMARY_COUNTERS)
    completions_df = (
        records_df.filter(_is_completion())
        .groupBy("run_id")
        .agg(F.max("line_no").alias("completed_line"))
    )
    summaries_df = records_df.filter((col("type") == "summary") & col("has_table_name"))
    projected_df = summaries_df.select(
        *LINE_KEY, "db_name", *_TABLE_KEY, "message", *SUMMARY_COUNTERS
    )
    return Lookup.of(completions_df).join_to(projected_df, ["run_id"], "left")


def evaluate_runs(logs_df: DataFrame, expected_labels: Collection[str]) -> DataFrame:
    """Evaluate whether each verification run ``passed``.

    A run passes if it completed, finished exactly the expected tables, checked at least one row and
    found no differences. Shard counters are cumulative, so only each shard's latest record is used.
    """
    records_df = _read_summaries_and_completions(
        logs_df, ("num_truth_rows", *DIFFERENCE_COUNTERS)
    )
    shard_no, shard_count = (
        regexp_extract("message", _SHARD_PATTERN, group).try_cast("decimal(38,0)")
        for group in (1, 2)
    )
    summaries_df = records_df.filter(col("type") == "summary").select(
        *LINE_KEY,
        *_TABLE_KEY,
        shard_no.alias("shard_no"),
        shard_count.alias("shard_count"),
        col("message").startswith("finished").alias("is_finished"),
        zeroifnull("num_truth_rows").alias("rows_checked"),
        sum(map(zeroifnull, DIFFERENCE_COUNTERS)).alias("differences"),
    )
    shards_df = latest_per_key(
        summaries_df.dropna(), ["run_id", *_TABLE_KEY, "shard_no"], ["line_no"]
    )
    shard_count_lookup = Lookup.of(
        shards_df.groupBy("run_id", *_TABLE_KEY).agg(
            F.max("shard_count").alias("expected")
        )
    )
    is_shard_finished = col("is_finished") & col("shard_no").between(1, col("expected"))
    tables_df = (
        shard_count_lookup.join_to(shards_df, ["run_id", *_TABLE_KEY])
        .groupBy("run_id", *_TABLE_KEY, "expected")
        .agg(
            *_sum_counters(),
            (count_if(is_shard_finished) == col("expected")).alias("is_finished"),
        )
    )

    completions_df = records_df.filter(_is_completion()).select(
        "run_id", lit(True).alias("completed")
    )
    is_expected = table_label(*_TABLE_KEY).isin(list(expected_labels))
    runs_df = (
        union_all(
            [
                tables_df,
                completions_df,
                _filter_verification_logs(logs_df).select("run_id"),
            ]
        )
        .groupBy("run_id")
        .agg(
            *_sum_counters(),
            count_if("is_finished").alias("tables_finished"),
            is_true(bool_or("completed")).alias("completed"),
            bool_and(is_expected).alias("only_expected"),
        )
    )
    all_finished = is_true(col("only_expected")) & (
        col("tables_finished") == len(expected_labels)
    )
    passed = all_finished & expr("completed AND rows_checked > 0 AND differences = 0")
    return runs_df.withColumn("passed", passed).drop("only_expected")


def find_recurring_findings(logs_df: DataFrame) -> DataFrame:
    """Return rows reported by two or more runs, which suggests persistent drift rather than transient lag."""
    findings_df = _read_row_findings(logs_df).dropna().filter(size("primary_key") > 0)
    key_cols = ("db_name", "table_label", "key_text")
    per_run_df = (
        findings_df.withColumns(
            {
                "table_label": table_label(*_TABLE_KEY),
                "key_text": array_join("primary_key", ","),
            }
        )
        .groupBy(*key_cols, "run_id")
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            collect_set("message").alias("messages"),
        )
    )
    per_row_df = (
        per_run_df.select("*", posexplode("messages").alias("place", "message"))
        .groupBy(*key_cols)
        .agg(
            count_if(col("place") == 0).alias("runs"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
            sort_array(collect_set("message")).alias("messages"),
        )
    )
    return per_row_df.filter(col("runs") > 1)


def get_reported_ids(logs_df: DataFrame, label: str) -> DataFrame:
    """Return the distinct ``db_name`` and ``id`` of the rows reported for a table with an integer primary key."""
    table_schema, table_name = label.split(".", 1)
    key = get("primary_key", 0)
    in_table = (col("table_schema") == table_schema) & (col("table_name") == table_name)
    findings_df = _read_row_findings(logs_df).filter(
        in_table & (size("primary_key") == 1) & full_match(key, r"\d+")
    )
    return (
        findings_df.select("db_name", key.try_cast("bigint").alias("id"))
        .dropna()
        .distinct()
    )


def _filter_verification_logs(logs_df: DataFrame) -> DataFrame:
    return logs_df.filter(col("service") == "verify")


def _is_completion() -> Column:
    return col("message") == COMPLETION_MESSAGE


def _sum_counters() -> list[Column]:
    return [
        zeroifnull(F.sum(name)).alias(name) for name in ("rows_checked", "differences")
    ]


def _read_summaries_and_completions(
    logs_df: DataFrame, counters: tuple[str, ...]
) -> DataFrame:
    field_names = ("type", *_TABLE_KEY, "has_table_name", "message", *counters)
    predicate = (col("type") == "summary") | _is_completion()
    return materialize(
        read_records(
            _filter_verification_logs(logs_df),
            field_names,
            predicate,
            clues=("summary", COMPLETION_MESSAGE),
        )
    )


def _read_row_findings(logs_df: DataFrame) -> DataFrame:
    field_names = ("type", *_TABLE_KEY, "primary_key", "time", "message")
    return read_records(
        logs_df, field_names, col("type") == "data", clues=("primary_key",)
    )
