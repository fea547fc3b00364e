"""Tests for repartitioning to balance parsing across cores. Request bodies are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    rpad,
    spark_partition_id,
    timestamp_add,
)

from evenkeel.feed.messages import read_bodies
from evenkeel.operators.frames import repartition_by_text_size
from evenkeel.sources.dataset import FEED_START
from evenkeel.sources.landing import split_by_arrival
from tests.support import to_multiset


@pytest.fixture
def feed(spark):
    """Return a feed of four 15-minute partitions with one 10 kB request per second."""
    return spark.range(0, 3600, 1, 4).select(
        col("id").alias("request_seq"),
        timestamp_add("SECOND", "id", lit(FEED_START)).alias("received_at"),
        rpad(format_string('{"resolved":"%d"}', "id"), 10_000, " ").alias("body"),
    )


def test_period_in_single_partition_is_parsed_on_all_cores(spark, feed):
    (period_df,) = split_by_arrival(feed, [FEED_START + timedelta(minutes=15)])
    parsed = (
        read_bodies(period_df)
        .select(spark_partition_id().alias("task"), "resolved")
        .toArrow()
    )
    assert to_multiset(parsed, "resolved") == to_multiset((str(n),) for n in range(900))
    assert (
        max(to_multiset(parsed, "task").values())
        < 1.25 * 900 / spark.sparkContext.defaultParallelism
    )


def test_balanced_or_small_input_is_not_shuffled(feed):
    for df in (
        feed,
        feed.filter("request_seq < 10"),
        feed.withColumn("body", lit(None).cast("string")),
    ):
        assert repartition_by_text_size(df, "body", "request_seq") is df


def test_repartition_avoids_second_task_wave_for_one_extra_partition(spark):
    num_cores = spark.sparkContext.defaultParallelism

    def make_input(num_partitions):
        return spark.range(0, 1000 * num_partitions, 1, num_partitions).selectExpr(
            "id", "rpad(string(id), 10000, ' ') AS body"
        )

    repartitioned = (
        repartition_by_text_size(make_input(num_cores + 1), "body", "id")
        .select(spark_partition_id().alias("task"), "id")
        .toArrow()
    )
    assert to_multiset(repartitioned, "id") == to_multiset(
        (n,) for n in range(1000 * (num_cores + 1))
    )
    assert len(to_multiset(repartitioned, "task")) == num_cores
    balanced_df = make_input(2 * num_cores)
    assert repartition_by_text_size(balanced_df, "body", "id") is balanced_df
