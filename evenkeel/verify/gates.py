"""Verification gate and cutover readiness checks for each mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    size,
    sort_array,
    zeroifnull,
)

from evenkeel.feed.control import ControlRecords
from evenkeel.functions.clock import format_clock
from evenkeel.functions.expressions import all_matches, is_true
from evenkeel.functions.text import table_label
from evenkeel.operators.frames import union_all
from evenkeel.plans.copies import CopiedTable
from evenkeel.plans.feeds import FeedPlan
from evenkeel.reconcile.progress import get_stream_progress, get_table_progress
from evenkeel.verify.databases import verify


def evaluate_verification_gate(
    plan: FeedPlan, tables: Sequence[CopiedTable]
) -> DataFrame:
    """Verify each mapping's listed tables and report whether the mapping ``passed``.

    A mapping passes if every table was checked, at least one row was checked and there are no findings.
    An empty database therefore never passes, and completing without an error is not sufficient.
    """
    results = verify(
        plan.mapped_catalog(), tables, table_label().isin(plan.labels)
    ).per_table()
    listed_tables = plan.listed.join(
        results.withColumn("table_label", table_label()),
        ["db_name", "table_label"],
        "left",
    )
    counts = (
        union_all([listed_tables, plan.feeds])
        .groupBy("mapping_id")
        .agg(
            count_distinct("table_label").alias("tables_expected"),
            count_if("row_verifiable").alias("tables_checked"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_checked", "findings")
            ),
        )
    )
    return counts.withColumn(
        "passed",
        expr("tables_checked = tables_expected AND rows_checked > 0 AND findings = 0"),
    )


def evaluate_cutover_readiness(
    gate_results: DataFrame,
    control: ControlRecords,
    messages: DataFrame,
    plan: FeedPlan,
) -> DataFrame:
    """Return each mapping's cutover ``ready`` flag, its three preconditions and any failure ``reasons``."""
    stream_progress = get_stream_progress(control, messages)
    unclean_tables = (
        get_table_progress(control, plan)
        .filter(~col("is_clean"))
        .groupBy("mapping_id")
        .agg(sort_array(collect_list("table_label")).alias("unclean_tables"))
    )
    conditions = {
        "drained": is_true(col("received") == col("reconciled")),
        "tables_clean": col("reconciled").isNotNull() & col("unclean_tables").isNull(),
        "verified": col("passed"),
    }
    reasons = all_matches(
        (~conditions["drained"], "the reconciled watermark is not the received one"),
        (
            ~conditions["tables_clean"],
            "some table has an error or was not reconciled at that watermark",
        ),
        (~conditions["verified"], "verification did not pass"),
    )
    return plan.join_per_mapping(
        plan.join_per_mapping(gate_results, stream_progress), unclean_tables
    ).select(
        "mapping_id",
        format_clock(col("received")).alias("received_watermark"),
        *(condition.alias(name) for name, condition in conditions.items()),
        (size(reasons) == 0).alias("ready"),
        reasons.alias("reasons"),
        "unclean_tables",
        "findings",
    )
