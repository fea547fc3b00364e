"""Tests for the overhead of running totals beyond their window computations."""

from pyspark.sql.functions import col, lit, when

from evenkeel.operators.running import Cuts, add_running_sums
from tests.support import to_multiset


def test_second_slice_assignment_processes_only_split_groups(spark, monkeypatch):
    original_assign, row_counts = Cuts.assign, []

    def spy_assign(cuts, df):
        row_counts.append(df.count())
        return original_assign(cuts, df)

    monkeypatch.setattr(Cuts, "assign", spy_assign)
    df = spark.range(2000).withColumn("owner", when(col("id") >= 1000, col("id")))
    totals = add_running_sums(df, ["owner"], ["id"], {"total": lit(1)})
    assert to_multiset(totals, "id", "total") == to_multiset(
        (n, n + 1 if n < 1000 else 1) for n in range(2000)
    )
    assert 1000 <= min(row_counts) < 1100
