"""Read log files from previous runs into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from evenkeel.operators.running import add_row_numbers
from evenkeel.session import materialize

LOG_SCHEMA = (
    "run_id bigint, line_no int, db_name string, service string, line_text string"
)

_PARTITION_SCHEMA = "service string, db_name string, run_id bigint"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path/service=S/db_name=D/run_id=N/`` into a DataFrame with ``LOG_SCHEMA``.

    Lines are numbered per run, with files ordered by name. Large files are read in parallel
    splits. Lines are not parsed here, so malformed ones cannot fail the job.
    """
    lines = spark.read.schema(f"value string, {_PARTITION_SCHEMA}").text(path)
    order_columns = {
        "file_name": col("_metadata.file_name"),
        "split_start": col("_metadata.file_block_start"),
        "in_split": monotonically_increasing_id(),
    }
    numbered_df = add_row_numbers(
        materialize(lines.withColumns(order_columns)),
        ["run_id"],
        list(order_columns),
        "line_no",
    )
    return numbered_df.select(
        "run_id",
        col("line_no").cast("int"),
        "db_name",
        "service",
        col("value").alias("line_text"),
    )
