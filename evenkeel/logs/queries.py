"""Predefined reports over the service logs in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.functions.expressions import is_true
from evenkeel.functions.text import redact_uris
from evenkeel.logs import applies, verification
from evenkeel.logs.records import LINE_KEY
from evenkeel.session import materialize, new_scratch_path
from evenkeel.sources.dataset import SHOP_KEYS, Dataset
from evenkeel.sources.export import write_records


def verify_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-table summaries of verification runs as JSON, with each run's completion line."""
    summaries_df = verification.extract_table_summaries(Dataset(spark, data_dir).logs())
    return write_records(summaries_df, new_scratch_path(spark, "log-summary"))


def verify_log_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate past verification runs from their logs. A clean exit alone is not enough to pass."""
    return verification.evaluate_runs(Dataset(spark, data_dir).logs(), SHOP_KEYS)


def recurring_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows reported by multiple verification runs, to distinguish persistent drift from transient lag."""
    return verification.find_recurring_findings(Dataset(spark, data_dir).logs())


def apply_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ingest and reconcile write metrics per database, table and stage."""
    return applies.aggregate_write_metrics(Dataset(spark, data_dir).logs())


def apply_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear models of write duration against row count, and materialize them as a table."""
    return materialize(
        applies.fit_cost_models(Dataset(spark, data_dir).logs()), "cost-models"
    )


def redact_log_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs with the passwords in connection URIs redacted, so that the logs can be shared."""
    logs_df = Dataset(spark, data_dir).logs().select(*LINE_KEY, "line_text").distinct()
    redacted_df = logs_df.withColumn("redacted_text", redact_uris(col("line_text")))
    changed = is_true(col("redacted_text") != col("line_text")).alias("changed")
    return materialize(
        redacted_df.select(*LINE_KEY, "redacted_text", changed), "masked-logs"
    )
