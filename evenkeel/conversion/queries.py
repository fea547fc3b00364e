"""Built-in type conversion jobs that run on a dataset directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from evenkeel.conversion.convert import count_conversion_losses, convert_table
from evenkeel.conversion.defaults import resolve_default_types
from evenkeel.conversion.rules import (
    parse_rules,
    get_source_types,
    resolve_target_types,
)
from evenkeel.functions.values import SqlType
from evenkeel.plans.copies import SOURCE
from evenkeel.session import materialize
from evenkeel.sources.dataset import PAYMENTS, PAYMENTS_DATABASE, Dataset


def type_conversion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a default target type for every source column, and flag those that need attention."""
    return resolve_default_types(Dataset(spark, data_dir).catalog())


def convert_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments table with the type overrides from ``payment_rules.json`` applied."""
    data = Dataset(spark, data_dir)
    converted = materialize(
        convert_table(data.rows(SOURCE, PAYMENTS), _load_payment_target_types(data)),
        "payments",
    )
    return converted.select(
        "payment_id", "attempt_no", "amount", "legacy_code", "booked_at", "risk_score"
    )


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per payments column that applying ``payment_rules.json`` would lose or change."""
    data = Dataset(spark, data_dir)
    return count_conversion_losses(
        data.rows(SOURCE, PAYMENTS), _load_payment_target_types(data), "payment_id"
    )


def _load_payment_target_types(data: Dataset) -> dict[str, SqlType]:
    rules = parse_rules(files(__package__).joinpath("payment_rules.json").read_text())
    return resolve_target_types(
        rules, PAYMENTS, get_source_types(data.catalog(), PAYMENTS_DATABASE, PAYMENTS)
    )
