"""Built-in, read-only preflight checks for a dataset directory: mapping validation and load order."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.copies import SOURCE
from evenkeel.plans.load_order import compute_row_load_levels, compute_table_load_levels
from evenkeel.plans.table_order import check_mappings
from evenkeel.sources.dataset import CUSTOMERS, CUSTOMER_REFERRER_FK, Dataset


def validate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every mapping against the destination catalog and determine the write order of its tables."""
    return check_mappings(Dataset(spark, data_dir).plan).drop("list_position")


def table_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load level of every destination table and identify those blocked by dependency cycles."""
    return compute_table_load_levels(Dataset(spark, data_dir).catalog())


def self_reference_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer load levels so that each customer is loaded after their referrer."""
    return compute_row_load_levels(
        Dataset(spark, data_dir).rows(SOURCE, CUSTOMERS),
        ["db_name"],
        "id",
        CUSTOMER_REFERRER_FK.column,
    )
