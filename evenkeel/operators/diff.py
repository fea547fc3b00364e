"""Diff two copies of a table by key and summarize the differences."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from evenkeel.functions.equality import EXACT, Comparison
from evenkeel.functions.expressions import quoted, named_struct, text_literal
from evenkeel.functions.values import NULL_TEXT, value_text
from evenkeel.functions.variants import allow_duplicate_json_keys
from evenkeel.operators.frames import with_columns_no_pushdown

MATCHING = "matching_row"
MISMATCHING = "mismatching_row"
MISSING = "missing_row"
EXTRANEOUS = "extraneous_row"

# Operations that repair a missing, mismatching and extraneous row, respectively.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

COLUMN_SET = "_column_set"


@dataclass(frozen=True)
class _ColumnPair:
    """A column's aliases on both sides of the join, and the SQL predicates that compare them."""

    name: str
    place: int
    rule: Comparison = EXACT
    skipped_in: Sequence[int] = ()

    @property
    def left(self) -> str:
        return f"_source_{self.place}"

    @property
    def right(self) -> str:
        return f"_destination_{self.place}"

    @property
    def same(self) -> str:
        """The SQL equality predicate. Semantic comparisons are expensive, so they use a precomputed column."""
        return (
            f"{self.left} <=> {self.right}"
            if self.rule is EXACT
            else f"_same_{self.place}"
        )

    @property
    def differs(self) -> str:
        return self._where_counted(f"NOT ({self.same})")

    @property
    def has_values(self) -> str:
        return self._where_counted(
            f"{self.left} IS NOT NULL AND {self.right} IS NOT NULL"
        )

    def _where_counted(self, condition: str) -> str:
        return " AND ".join(
            [
                condition,
                *(f"{COLUMN_SET} != {set_index}" for set_index in self.skipped_in),
            ]
        )


def diff_rows(
    source_df: DataFrame,
    destination_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Mapping[str, Comparison] | Sequence[str] | None = None,
    nullable_key_cols: Sequence[str] = (),
    column_sets: Sequence[Collection[str]] = (),
) -> DataFrame:
    """Diff two DataFrames with a single full outer join, returning one row per key found on either side.

    The result has the key columns, ``kind``, the structs ``source`` and ``destination`` with the
    compared columns, and the sorted names of the ``mismatching_columns``. ``inconclusive_columns``
    lists the columns that are non-null on both sides but whose comparison rule is inconclusive.

    ``compare_cols`` defaults to all non-key source columns, compared exactly; no other columns are read.
    The join key must be unique on each side, so the join is evenly partitioned regardless of data skew.
    Only ``nullable_key_cols`` are joined with null-safe equality. If ``column_sets`` is given, each row
    is compared only on the set indexed by the source row's ``COLUMN_SET`` value.
    """
    allow_duplicate_json_keys(source_df.sparkSession)
    if compare_cols is None:
        compare_cols = [name for name in source_df.columns if name not in key_cols]
    rules = (
        dict(compare_cols)
        if isinstance(compare_cols, Mapping)
        else dict.fromkeys(compare_cols, EXACT)
    )
    key_pairs = [_ColumnPair(name, index) for index, name in enumerate(key_cols)]
    value_pairs = [
        _ColumnPair(
            name,
            index,
            rule,
            [
                set_index
                for set_index, names in enumerate(column_sets)
                if name not in names
            ],
        )
        for index, (name, rule) in enumerate(rules.items(), start=len(key_pairs))
    ]

    left_df = source_df.selectExpr(
        "true AS _in_source",
        *([COLUMN_SET] if column_sets else []),
        *(f"{quoted(pair.name)} AS {pair.left}" for pair in key_pairs + value_pairs),
    )
    right_df = destination_df.selectExpr(
        "true AS _in_destination",
        *(f"{quoted(pair.name)} AS {pair.right}" for pair in key_pairs + value_pairs),
    )
    join_condition = " AND ".join(
        f"{pair.left} {'<=>' if pair.name in nullable_key_cols else '='} {pair.right}"
        for pair in key_pairs
    )
    joined_df = left_df.join(right_df, expr(join_condition), "full")
    if semantic_pairs := [pair for pair in value_pairs if pair.rule is not EXACT]:
        equality_cols = {
            pair.same: pair.rule.same(col(pair.left), col(pair.right))
            for pair in semantic_pairs
        }
        joined_df = with_columns_no_pushdown(joined_df, **equality_cols)

    mismatch_conditions = {pair.name: pair.differs for pair in value_pairs}
    inconclusive_conditions = {
        pair.name: pair.has_values for pair in value_pairs if not pair.rule.conclusive
    }
    is_mismatch = f"_in_source AND _in_destination AND ({' OR '.join(mismatch_conditions.values()) or 'false'})"
    return joined_df.selectExpr(
        *(
            f"coalesce({pair.left}, {pair.right}) AS {quoted(pair.name)}"
            for pair in key_pairs
        ),
        f"struct({', '.join(f'{pair.left} AS {quoted(pair.name)}' for pair in value_pairs)}) AS source",
        f"struct({', '.join(f'{pair.right} AS {quoted(pair.name)}' for pair in value_pairs)}) AS destination",
        f"if({is_mismatch}, {_matching_names_sql(mismatch_conditions)}, array()) AS mismatching_columns",
        f"{_matching_names_sql(inconclusive_conditions)} AS inconclusive_columns",
        f"""CASE WHEN _in_destination IS NULL THEN '{MISSING}' WHEN _in_source IS NULL THEN '{EXTRANEOUS}'
                 WHEN {is_mismatch} THEN '{MISMATCHING}' ELSE '{MATCHING}' END AS kind""",
    )


def differences(diff_df: DataFrame) -> DataFrame:
    """Filter a diff to the rows that do not match."""
    return diff_df.filter(col("kind") != MATCHING)


def row_counter_conditions() -> dict[str, Column]:
    """Return the condition for each counter. ``num_verified`` counts source rows and is the sum of the next three."""
    kind = col("kind")
    return {
        "num_verified": kind != EXTRANEOUS,
        "num_success": kind == MATCHING,
        "num_mismatch": kind == MISMATCHING,
        "num_missing": kind == MISSING,
        "num_extraneous": kind == EXTRANEOUS,
    }


def summarize_diff(diff_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the counters defined by ``row_counter_conditions`` for each group."""
    return diff_df.groupBy(*group_cols).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in row_counter_conditions().items()
        )
    )


def format_side_value(diff_df: DataFrame, side: str, name: str) -> Column:
    """Format a compared column's source or destination value as a string, using ``NULL_TEXT`` for null."""
    return coalesce(
        value_text(col(side)[name], diff_df.schema[side].dataType[name].dataType),
        lit(NULL_TEXT),
    )


def get_value_diffs(diff_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot a diff to one row per differing value, with both sides formatted as strings.

    A missing row yields one row per compared column. An extraneous row yields one row with an empty column name.
    """
    kind = col("kind")
    null_string = lit(None).cast("string")

    def build_cell(
        name: str,
        source_value: Column = null_string,
        destination_value: Column = null_string,
    ) -> Column:
        return named_struct(
            column_name=lit(name),
            source_value=source_value,
            destination_value=destination_value,
        )

    def build_diff_cell(name: str) -> Column:
        destination_value = when(
            kind == MISMATCHING, format_side_value(diff_df, "destination", name)
        )
        is_different = (kind == MISSING) | array_contains("mismatching_columns", name)
        return when(
            is_different,
            build_cell(
                name, format_side_value(diff_df, "source", name), destination_value
            ),
        )

    cells = map(build_diff_cell, diff_df.schema["source"].dataType.names)
    extraneous_cell = when(kind == EXTRANEOUS, build_cell(""))
    return (
        differences(diff_df)
        .select(*key_cols, "kind", inline(array(*cells, extraneous_cell)))
        .filter(col("column_name").isNotNull())
        .select(*key_cols, "column_name", "kind", "source_value", "destination_value")
    )


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for a sorted array of the names whose condition is true."""
    parts = (
        f", if({condition}, array({text_literal(name)}), array())"
        for name, condition in sorted(conditions.items())
    )
    return f"concat(CAST(array() AS ARRAY<STRING>){''.join(parts)})"
