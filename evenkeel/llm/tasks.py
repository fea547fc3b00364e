"""Helpers for running vectorised Python over texts in Spark tasks, in chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.expressions import column, named_struct
from evenkeel.llm.arrays import chunk_by_size
from evenkeel.llm.files import new_file, new_folder
from evenkeel.operators.frames import unique_column_name
from evenkeel.session import get_scratch_root

# Working memory is a few dozen times the chunk size or the longest text, whichever is larger.
CHUNK_BYTES = 4 << 20

_ARCHIVE = "evenkeel-tasks.zip"

# Output columns in schema order, as NumPy arrays, Arrow arrays or lists.
Columns = Sequence[object]


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that identifies a document even with null or duplicate ids. Sorts by id, nulls last."""
    return named_struct(
        is_null=column(id_column).isNull(),
        id=column(id_column),
        text_hash=xxhash64(utf8(text_column)),
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes`` each, never splitting a text."""
    for row_slice in chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield row_slice, texts[row_slice].to_pylist()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a binary column to a struct. Only that column is serialized to Python."""
    build_batch = make_batch_builder(spark, ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                yield build_batch(func(texts)).to_struct_array()

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into filters and evaluating it twice.
    return arrow_udf(process_batches, StructType.fromDDL(ddl)).asNondeterministic()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition, producing any number of rows."""
    build_batch = make_batch_builder(df.sparkSession, ddl)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of rows. The caller must bound the group size."""
    build_batch = make_batch_builder(df.sparkSession, ddl)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), ddl
    )


def make_batch_builder(
    spark: SparkSession, ddl: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that converts columns to a record batch with the given schema."""
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    return build_batch


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it is already deployed as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    folder = f"{get_scratch_root(spark)}/evenkeel-code-{uuid.uuid4().hex}"
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    with new_folder(folder), new_file(f"{folder}/{_ARCHIVE}") as sink:
        sink.write(buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{_ARCHIVE}")
