"""Tests for writing stream requests to the landing zone. The request bodies are synthetic."""

from pyspark.sql.functions import col, concat, format_string, sha2, spark_partition_id

from evenkeel.sources.landing import write_to_landing, read_requests
from tests.support import to_multiset


def test_single_landing_file_can_be_read_in_parallel(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_file = 20_000
    body = concat(*(sha2(format_string(f"{part} %d", "id"), 512) for part in range(16)))
    requests = spark.range(0, num_cores * rows_per_file, 1, num_cores).select(
        col("id").alias("request_seq"), body.alias("body")
    )
    write_to_landing(requests, str(tmp_path))

    landing_df = read_requests(spark, str(tmp_path))
    assert landing_df.count() == num_cores * rows_per_file
    partition_counts = to_multiset(
        read_requests(spark, landing_df.inputFiles()[0]).select(spark_partition_id())
    )
    assert sum(partition_counts.values()) == rows_per_file
    assert max(partition_counts.values()) < rows_per_file / 2
