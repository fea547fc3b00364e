"""Key range partitioning for parallel database reads and for locating differences between table copies.

Comparisons in Spark do not need shards, since joins already hash-partition the rows.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
)

from evenkeel.functions.expressions import column
from evenkeel.functions.text import full_match
from evenkeel.functions.values import UUID, sql_literal, sql_name
from evenkeel.operators.frames import union_all, with_columns_no_pushdown
from evenkeel.operators.lookup import Lookup
from evenkeel.operators.running import Cuts
from evenkeel.sources.database import Database, qualify_table_name

SHARD_KEY = ("db_name", "shard_no")

# With this many sampled keys, the standard error of a shard's share of the rows is below 0.4%.
BALANCING_SAMPLE_SIZE = 20_000

_WIDE_DECIMAL_TYPE = "decimal(21,0)"
_MAX_KEY_BY_TYPE = {
    ByteType: 2**7 - 1,
    ShortType: 2**15 - 1,
    IntegerType: 2**31 - 1,
    LongType: 2**63 - 1,
}


@dataclass(frozen=True)
class Shards:
    """Range partitioning of one key column, defined by sorted split points (``cuts``) per database.

    Each range is half-open: [start, end). The first has no lower bound and the last has no upper bound,
    so every possible key belongs to exactly one shard.
    """

    key: str
    cuts: Lookup

    @classmethod
    def equal_width(cls, rows: DataFrame, key: str, num_shards: int) -> "Shards":
        """Split the range between the minimum and maximum key into equal-width shards.

        Supports integer, floating-point and UUID string keys. Other key types, and keys without a
        finite range, produce a single shard.
        """
        _validate_shard_count(num_shards)
        key_type = rows.schema[key].dataType
        key_col = column(key)
        if isinstance(key_type, FloatType):
            key_type = DoubleType()
            key_col = key_col.cast("double")
        elif isinstance(key_type, StringType):
            key_col = when(full_match(key_col, UUID), key_col)
        bounds = rows.groupBy("db_name").agg(
            F.min(key_col).alias("low"), F.max(key_col).alias("high")
        )
        split_points = _equal_width_split_points(
            col("low"), col("high"), key_type, num_shards
        ).cast(ArrayType(key_type))
        return cls(
            key,
            Lookup.of(
                bounds.select("db_name", coalesce(split_points, array()).alias("cuts"))
            ),
        )

    @classmethod
    def equal_size(
        cls, rows: DataFrame, key: str, num_shards: int, db_name: str
    ) -> "Shards":
        """Split one database's table at sampled key quantiles to balance shards when keys are skewed."""
        _validate_shard_count(num_shards)
        keys_df = rows.filter(col("db_name") == db_name).select(
            column(key).alias("key")
        )
        split_points = Cuts.from_sample(
            keys_df,
            ["key"],
            num_shards,
            BALANCING_SAMPLE_SIZE / max(keys_df.count(), 1),
        ).keys
        # Any split points balance an empty table, so fall back to an arbitrary key.
        key_type = keys_df.schema["key"].dataType
        fallback_key = lit(
            str(uuid.UUID(int=0)) if isinstance(key_type, StringType) else "0"
        ).try_cast(key_type)
        split_points = when(size(split_points) > 0, split_points["key"]).otherwise(
            array_compact(array_repeat(fallback_key, num_shards - 1))
        )
        split_points_df = rows.sparkSession.range(1).select(
            lit(db_name).alias("db_name"), split_points.alias("cuts")
        )
        return cls(key, Lookup.of(split_points_df))

    def ranges(self) -> DataFrame:
        """Return one row per shard: db_name, 1-based shard_no, start_key, end_key and SQL ``range_condition``."""
        key_type = self.cuts.rows.schema["cuts"].dataType.elementType
        key_sql = sql_name(self.key)
        shard_no = col("shard_no")
        bounds = {
            "start_key": get("cuts", shard_no - 2),
            "end_key": get("cuts", shard_no - 1),
        }
        predicates = (
            when(
                bound.isNotNull(),
                concat(lit(f"{key_sql} {operator} "), sql_literal(bound, key_type)),
            )
            for bound, operator in zip(bounds.values(), (">=", "<"))
        )
        condition = when(size("cuts") == 0, "1 = 1").otherwise(
            concat_ws(" AND ", *predicates)
        )
        numbered = self.cuts.rows.withColumn(
            "shard_no", explode(sequence(lit(1), size("cuts") + 1))
        )
        return numbered.withColumns(bounds | {"range_condition": condition}).drop(
            "cuts"
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign a ``shard_no`` to each row. Rows from a database with no split points go to shard 1."""
        shard_no = (
            zeroifnull(
                array_size(F.filter("cuts", lambda point: point <= column(self.key)))
            )
            + 1
        )
        return (
            self.cuts.join_to(rows, ["db_name"], "left")
            .withColumn("shard_no", shard_no)
            .drop("cuts")
        )

    def summarize(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Return the ``ranges`` with per-shard aggregates, which are null for empty shards."""
        shard_stats = (
            self.place(rows)
            .groupBy(*SHARD_KEY)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
        return self.ranges().join(shard_stats, list(SHARD_KEY), "full")

    def sizes(self, rows: DataFrame) -> DataFrame:
        """Return each shard's bounds and row count (``source_rows``)."""
        counts = self.summarize(rows, source_rows=count("*")).fillna(0, "source_rows")
        return counts.select(*SHARD_KEY, "start_key", "end_key", "source_rows")


def read_sharded(
    spark: SparkSession,
    server: Database,
    databases: Sequence[str],
    label: str,
    key: str,
    columns: Sequence[str],
    num_shards: int,
) -> tuple[DataFrame, Shards]:
    """Read a table from one or more live databases in parallel by key range, returning the rows and shards.

    Only the key and the given columns are fetched. The min/max key query is pushed down to each database.
    """

    def read_table(
        db_name: str,
        table: str,
        column_names: Sequence[str],
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        df = (
            server.named(db_name)
            .read(spark, table, predicates)
            .select(*map(column, column_names))
        )
        return with_columns_no_pushdown(df, db_name=lit(db_name))

    table = qualify_table_name(label)
    key_sql = sql_name(key)
    bounds_query = f"(SELECT MIN({key_sql}) AS {key_sql} FROM {table} UNION ALL SELECT MAX({key_sql}) AS {key_sql} FROM {table}) ends"
    shards = Shards.equal_width(
        union_all(read_table(db_name, bounds_query, [key]) for db_name in databases),
        key,
        num_shards,
    )
    db_predicates = (
        shards.ranges()
        .groupBy("db_name")
        .agg(collect_list("range_condition"))
        .collect()
    )
    return (
        union_all(
            read_table(db_name, table, [key, *columns], predicates)
            for db_name, predicates in db_predicates
        ),
        shards,
    )


def _validate_shard_count(num_shards: int) -> None:
    if num_shards < 1:
        raise ValueError("a table needs at least one shard")


def _equal_width_split_points(
    low: Column, high: Column, key_type: DataType, num_shards: int
) -> Column:
    indices = F.slice(sequence(lit(0), lit(num_shards)), 2, num_shards - 1)
    if isinstance(key_type, DoubleType):
        width = (high - low) / num_shards
        return when(
            (width > 0) & (width < float("inf")),
            transform(indices, lambda index: low + width * index),
        )
    if isinstance(key_type, IntegralType):
        split_points = _integer_split_points(
            low.cast(_WIDE_DECIMAL_TYPE),
            high.cast(_WIDE_DECIMAL_TYPE),
            indices,
            num_shards,
        )
        return transform(
            split_points,
            lambda point: least(point, lit(_MAX_KEY_BY_TYPE[type(key_type)])),
        )
    if isinstance(key_type, StringType):
        return transform(
            _integer_split_points(
                _uuid_high_bits(low), _uuid_high_bits(high), indices, num_shards
            ),
            _uuid_from_high_bits,
        )
    return lit(None)


def _integer_split_points(
    low: Column, high: Column, indices: Column, num_shards: int
) -> Column:
    span = high - low
    width = greatest(
        ((span - pmod(span, lit(num_shards))) / num_shards).cast(_WIDE_DECIMAL_TYPE),
        lit(1),
    )
    return when(span > 0, transform(indices, lambda index: low + width * index))


def _uuid_high_bits(uuid_col: Column) -> Column:
    return conv(replace(left(uuid_col, lit(18)), lit("-")), 16, 10).cast(
        _WIDE_DECIMAL_TYPE
    )


def _uuid_from_high_bits(high_bits: Column) -> Column:
    clamped = least(high_bits, lit(str(2**64 - 1)).cast(_WIDE_DECIMAL_TYPE)).cast(
        "string"
    )
    hex_digits = translate(lpad(conv(clamped, 10, 16), 16, "0"), "ABCDEF", "abcdef")
    return regexp_replace(
        hex_digits, "^(.{8})(.{4})(.{4})$", "$1-$2-$3-0000-000000000000"
    )
