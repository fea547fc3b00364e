"""Compare the source and destination catalogs: table lists, column definitions, keys and collations.

All checks build on ``match_tables``. Its single shuffle collects each table's columns into arrays,
bounded by the database's column limit, so all subsequent checks are projections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    flatten,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    map_from_arrays,
    map_values,
    map_zip_with,
    row_number,
    size,
    sort_array,
    split_part,
    struct,
    transform,
    when,
    zip_with,
)

from evenkeel.functions.expressions import (
    all_matches,
    any_of,
    first_match,
    is_true,
    named_struct,
    translate,
)
from evenkeel.functions.text import table_label
from evenkeel.plans.copies import DESTINATION, SIDES, SOURCE
from evenkeel.plans.selection import JobRequest
from evenkeel.session import materialize

TABLE_NAME = ("db_name", "schema_name", "table_name")

VERIFIED = "verified"
MISSING_TABLE = "missing_table"
EXTRANEOUS_TABLE = "extraneous_table"
MISMATCHING_DEFINITION = "mismatching_table_definition"

# Built-in database schemas, excluded from comparison.
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema", "pg_extension")

TEXT_TYPES = ("text", "varchar", "bpchar")

# Types in a family differ only in size or storage, so they are comparable, as are their array types.
TYPE_FAMILIES = (
    ("int2", "int4", "int8"),
    ("float4", "float8"),
    TEXT_TYPES,
    ("json", "jsonb"),
    ("bit", "varbit"),
)

# Additional type pairs that are compatible in either direction.
CONVERTIBLE_TYPES = (
    ("timestamp", "timestamptz"),
    ("varchar", "uuid"),
    ("int2", "bool"),
    ("varbit", "text"),
    ("jsonb", "text"),
    ("inet", "text"),
)

_DEFINITION_FIELDS = (
    *("pk_position", "column_name", "ordinal", "type_name", "type_kind"),
    *("not_null", "collation_name", "generated_as"),
)


def match_tables(catalog: DataFrame) -> DataFrame:
    """Return one row per matched table pair (``verified``) and per unmatched table (``missing``, ``extraneous``).

    Exact names match first. The rest match case-insensitively, one to one in byte order. Each row has
    the table name (from the source, if present), the ``destination_label``, ``columns`` with each column's
    definition on both sides, and the primary key columns in ``source_key`` and
    ``destination_key``.
    """
    definition = struct(*_DEFINITION_FIELDS)
    side_filters = {side: col("side") == side for side in SIDES}
    tables = (
        catalog.filter(
            col("side").isin(*SIDES) & ~col("schema_name").isin(*SYSTEM_SCHEMAS)
        )
        .withColumn(
            "folded", struct("db_name", lower("schema_name"), lower("table_name"))
        )
        .repartition("folded")
        .groupBy("folded", *TABLE_NAME)
        .agg(
            *(bool_or(side_filters[side]).alias(f"in_{side}") for side in SIDES),
            *(
                collect_list(when(side_filters[side], definition)).alias(side)
                for side in SIDES
            ),
        )
    )
    qualified_name = struct("schema_name", "table_name")
    match_rank = row_number().over(
        Window.partitionBy("folded", "in_source", "in_destination").orderBy(
            qualified_name
        )
    )
    table_pairs = (
        tables.withColumn("turn", match_rank)
        .groupBy("folded", "db_name", col("in_source") & col("in_destination"), "turn")
        .agg(
            *(
                F.max(when(col(f"in_{side}"), qualified_name)).alias(f"{side}_name")
                for side in SIDES
            ),
            *(F.max(side).alias(side) for side in SIDES),
        )
    )
    status = first_match(
        (col("source_name").isNull(), "extraneous"),
        (col("destination_name").isNull(), "missing"),
    )
    return table_pairs.select(
        "db_name",
        *(
            coalesce("source_name", "destination_name")[part].alias(part)
            for part in TABLE_NAME[1:]
        ),
        status.otherwise(VERIFIED).alias("status"),
        table_label(
            "destination_name.schema_name", "destination_name.table_name"
        ).alias("destination_label"),
        "destination_name",
        F.filter(
            DESTINATION, lambda column_def: column_def["generated_as"].isNotNull()
        )["column_name"].alias("generated_columns"),
        _match_columns_by_name(col(SOURCE), col(DESTINATION)).alias("columns"),
        *(_key_columns(col(side)).alias(f"{side}_key") for side in SIDES),
    )


def select_databases(catalog: DataFrame, request: JobRequest) -> DataFrame:
    """Filter a catalog by the request's database globs. Raise ``ValueError`` if no database matches."""
    selected_df = catalog.filter(request.has_database())
    if selected_df.isEmpty():
        raise ValueError("the request matches no database")
    return selected_df


def select_table_pairs(catalog: DataFrame, request: JobRequest) -> DataFrame:
    """Return the ``match_tables`` rows for the databases and tables selected by the request."""
    return match_tables(select_databases(catalog, request)).filter(request.has_table())


def comparable(source: Column, destination: Column) -> Column:
    """Return whether two column definitions have comparable types; false if either is null."""
    families = {
        name + suffix: family[0] + suffix
        for family in TYPE_FAMILIES
        for name in family
        for suffix in ("", "[]")
    }
    left = source["type_name"]
    right = destination["type_name"]
    both_enums = (source["type_kind"] == "enum") & (destination["type_kind"] == "enum")
    sorted_types = array(least(left, right), greatest(left, right))
    return is_true(
        (left == right)
        | (both_enums & (left.endswith("[]") == right.endswith("[]")))
        | (translate(left, families) == translate(right, families))
        | sorted_types.isin([lit(sorted(pair)) for pair in CONVERTIBLE_TYPES])
    )


def compatible_collations(source: Column, destination: Column) -> Column:
    """Return whether two collation names are equal, equal up to their first dot, or both Unicode."""

    def get_part(name: Column, position: int) -> Column:
        return split_part(name, lit("."), lit(position))

    def is_unicode(name: Column) -> Column:
        return name.contains("utf8mb4_") | any_of(
            get_part(name, 2).contains(encoding) for encoding in ("UTF-8", "utf8")
        )

    same_locale = get_part(source, 1) == get_part(destination, 1)
    return source.eqNullSafe(destination) | is_true(
        same_locale | (is_unicode(source) & is_unicode(destination))
    )


def get_type_pairs(table_pairs: DataFrame) -> DataFrame:
    """Count shared columns by source and destination type, and flag whether each type pair is ``comparable``."""
    source = col(SOURCE)
    destination = col(DESTINATION)
    shared_columns = table_pairs.select(inline_outer("columns")).dropna(subset=SIDES)
    return shared_columns.groupBy(
        source["type_name"].alias("source_type"),
        source["type_kind"].alias("source_kind"),
        destination["type_name"].alias("destination_type"),
        destination["type_kind"].alias("destination_kind"),
    ).agg(
        count("*").alias("column_count"),
        bool_and(comparable(source, destination)).alias("comparable"),
    )


def key_collations(table_pairs: DataFrame) -> DataFrame:
    """Return both collations for each text column in a table pair's matching primary key prefix."""
    return (
        compare_table_schemas(table_pairs)
        .select(*TABLE_NAME, inline_outer("key_collations"))
        .dropna(subset="column_name")
    )


def compare_table_schemas(table_pairs: DataFrame) -> DataFrame:
    """Compare each table pair's schemas, returning row comparison metadata and mismatch ``details``.

    ``compared_columns`` lists the shared columns with comparable types, ``key_columns`` first. A
    pair is ``row_verifiable`` if both sides have the same primary key with compatible types and collations.
    """
    has_key = size("source_key") > 0
    key_size = size("source_key")
    key_matches = zip_with(
        "source_key",
        "destination_key",
        lambda left, right: comparable(left, right)
        & (left["column_name"] == right["column_name"]),
    )
    leading_match_count = (
        array_position(array_append(key_matches, False), False).cast("int") - 1
    )
    key_prefix_length = when(
        key_size == size("destination_key"), leading_match_count
    ).otherwise(0)
    same_key = col("agreeing") == key_size
    collation_mismatches = F.filter(
        "key_collations", lambda entry: ~entry["compatible"]
    )["column_name"]
    details = concat(
        flatten(transform("columns", _column_mismatch_details)),
        transform(collation_mismatches, lambda name: concat(lit("collation:"), name)),
        all_matches((~has_key, "no_primary_key"), (has_key & ~same_key, "primary_key")),
    )
    annotated_columns = transform(
        "columns",
        lambda pair: pair.withField(
            "comparable", comparable(pair[SOURCE], pair[DESTINATION])
        ),
    )
    return (
        table_pairs.withColumns(
            {"agreeing": key_prefix_length, "columns": annotated_columns}
        )
        .withColumn("key_collations", _key_collations(col("agreeing")))
        .select(
            *TABLE_NAME,
            "status",
            "destination_name",
            "generated_columns",
            "key_collations",
            col("source_key.column_name").alias("key_columns"),
            _compared_columns(col("columns")).alias("compared_columns"),
            (has_key & same_key & (size(collation_mismatches) == 0)).alias(
                "row_verifiable"
            ),
            when(col("status") == VERIFIED, details)
            .otherwise(array(lit("")))
            .alias("details"),
        )
    )


def compare_catalog_schemas(
    catalog: DataFrame, table_filter: Column | None = None
) -> DataFrame:
    """Compare schemas for table pairs matching ``table_filter`` (all by default); materialize to scratch storage."""
    table_pairs = match_tables(catalog)
    return materialize(
        compare_table_schemas(
            table_pairs if table_filter is None else table_pairs.filter(table_filter)
        ).drop("key_collations"),
        "tables",
    )


def get_schema_findings(comparison_df: DataFrame) -> DataFrame:
    """Return one row per missing table, extraneous table or schema mismatch ``detail``."""
    status_to_kind = {
        VERIFIED: MISMATCHING_DEFINITION,
        "missing": MISSING_TABLE,
        "extraneous": EXTRANEOUS_TABLE,
    }
    kind = translate(col("status"), status_to_kind).alias("kind")
    return comparison_df.select(
        *TABLE_NAME, kind, explode_outer("details").alias("detail")
    ).dropna(subset="detail")


def _match_columns_by_name(source: Column, destination: Column) -> Column:
    column_maps = (
        map_from_arrays(columns["column_name"], columns)
        for columns in (source, destination)
    )
    return map_values(
        map_zip_with(
            *column_maps,
            lambda name, left, right: named_struct(
                column_name=name, source=left, destination=right
            ),
        )
    )


def _key_columns(columns: Column) -> Column:
    return sort_array(
        F.filter(columns, lambda definition: definition["pk_position"].isNotNull())
    )


def _key_collations(key_prefix_length: Column) -> Column:
    def compare_collations(source: Column, destination: Column) -> Column:
        left = source["collation_name"]
        right = destination["collation_name"]
        collations = named_struct(
            column_name=source["column_name"],
            source_collation=left,
            destination_collation=right,
            compatible=compatible_collations(left, right),
        )
        return when(
            source["type_name"].isin(*TEXT_TYPES)
            & destination["type_name"].isin(*TEXT_TYPES),
            collations,
        )

    return array_compact(
        zip_with(
            F.slice("source_key", 1, key_prefix_length),
            "destination_key",
            compare_collations,
        )
    )


def _compared_columns(columns: Column) -> Column:
    def build_sort_key(pair: Column) -> Column:
        pk_position = pair[SOURCE]["pk_position"]
        return named_struct(
            last=pk_position.isNull(),
            rank=coalesce(pk_position, pair[SOURCE]["ordinal"]),
            name=pair["column_name"],
        )

    return sort_array(
        transform(F.filter(columns, lambda pair: pair["comparable"]), build_sort_key)
    )["name"]


def _column_mismatch_details(pair: Column) -> Column:
    source = pair[SOURCE]
    destination = pair[DESTINATION]
    mismatches = all_matches(
        (destination.isNull(), "missing_column"),
        (source.isNull(), "extraneous_column"),
        (source["not_null"] != destination["not_null"], "not_null"),
        (source.isNotNull() & destination.isNotNull() & ~pair["comparable"], "type"),
    )
    return transform(
        mismatches, lambda mismatch: concat(mismatch, lit(":"), pair["column_name"])
    )
