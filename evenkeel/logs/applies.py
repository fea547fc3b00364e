"""Metrics and cost models for ingest and reconcile writes, derived from the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from evenkeel.functions.text import table_label
from evenkeel.logs.records import LINE_KEY, read_records
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize

_LOG_FIELDS = (
    "type",
    "table_schema",
    "table_name",
    "stage",
    "outcome",
    "time",
    "num_rows",
    "duration_us",
)
_MODEL_KEY = ["table_label", "stage"]


def aggregate_write_metrics(logs_df: DataFrame) -> DataFrame:
    """Aggregate write counts, durations and the latest outcome per database, table and stage."""
    succeeded = col("outcome") == "success"
    duration = col("duration_us")
    sort_key = struct("time", *LINE_KEY)
    return (
        _writes(logs_df)
        .dropna(subset="time")
        .groupBy("db_name", *_MODEL_KEY)
        .agg(
            count_if(succeeded).alias("successes"),
            count_if(~succeeded).alias("failures"),
            zeroifnull(F.sum(when(succeeded, duration))).alias("total_duration_us"),
            max_by(duration, when(succeeded, sort_key)).alias("last_duration_us"),
            F.max(when(succeeded, col("time"))).alias("last_success_at"),
            F.max(when(~succeeded, col("time"))).alias("last_error_at"),
            max_by("outcome", sort_key).alias("last_outcome"),
        )
    )


def fit_cost_models(logs_df: DataFrame) -> DataFrame:
    """Fit ``duration_us = fixed_us + per_row_us * num_rows`` by least squares per table and stage.

    All models are fitted in one aggregation. RMSE is computed in a second pass, because deriving it
    from the sums suffers from catastrophic cancellation when the fit is good. Coefficients are null
    for a group whose writes all had the same row count.
    """
    successes_df = _writes(logs_df).filter(col("outcome") == "success")
    samples_df = materialize(
        successes_df.select(*LINE_KEY, *_MODEL_KEY, "num_rows", "duration_us").dropna()
    )
    has_slope = F.min("num_rows") < F.max("num_rows")
    models_df = samples_df.groupBy(*_MODEL_KEY).agg(
        when(has_slope, regr_intercept("duration_us", "num_rows")).alias("fixed_us"),
        when(has_slope, regr_slope("duration_us", "num_rows")).alias("per_row_us"),
    )
    residual = (
        col("duration_us") - col("fixed_us") - col("per_row_us") * col("num_rows")
    )
    return (
        Lookup.of(models_df)
        .join_to(samples_df, _MODEL_KEY)
        .groupBy(*_MODEL_KEY)
        .agg(
            count("*").alias("samples"),
            *(F.max(name).alias(name) for name in ("fixed_us", "per_row_us")),
            sqrt(avg(residual * residual)).alias("rmse_us"),
        )
    )


def _writes(logs_df: DataFrame) -> DataFrame:
    is_write = (col("type") == "apply") & col("outcome").isin("success", "error")
    records_df = read_records(logs_df, _LOG_FIELDS, is_write, clues=("outcome",))
    return records_df.withColumn(
        "table_label", table_label("table_schema", "table_name")
    ).dropna(subset=_MODEL_KEY)
