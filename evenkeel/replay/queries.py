"""Predefined replay jobs for the shop table events in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.replay import order_checks, scripts
from evenkeel.replay.events import build_replay_events
from evenkeel.session import materialize, new_scratch_path
from evenkeel.sources.dataset import (
    ITEM_ORDER_FK,
    ORDER_CUSTOMER_FK,
    SHOP_KEYS,
    Dataset,
)

_TABLES = list(SHOP_KEYS)
_FOREIGN_KEYS = (ORDER_CUSTOMER_FK, ITEM_ORDER_FK)


def replay_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as SQL scripts, in arrival order and with parents first within each batch."""
    dataset = Dataset(spark, data_dir)
    return scripts.write_replay(
        _load_events(dataset), dataset.plan, _TABLES, new_scratch_path(spark, "scripts")
    )


def replay_script_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest row per key, and write load scripts that insert parents first."""
    dataset = Dataset(spark, data_dir)
    steps_df = materialize(
        scripts.build_load_steps(_load_events(dataset), dataset.plan, _TABLES)
    )
    scripts.write_scripts(
        steps_df, {"collapsed": "step_no"}, new_scratch_path(spark, "scripts")
    )
    return steps_df


def replay_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes that would violate a foreign key if applied in arrival order."""
    dataset = Dataset(spark, data_dir)
    return order_checks.find_arrival_violations(
        _load_events(dataset), dataset.plan, _FOREIGN_KEYS
    )


def replay_batch_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether applying parents first within each batch would preserve referential integrity."""
    dataset = Dataset(spark, data_dir)
    return order_checks.compare_orderings(
        _load_events(dataset), dataset.plan, _FOREIGN_KEYS
    )


def _load_events(dataset: Dataset) -> DataFrame:
    return build_replay_events(dataset.requests(), dataset.plan, _TABLES)
