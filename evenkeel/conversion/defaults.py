"""Default target types for source columns, used unless a rule overrides them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract

from evenkeel.functions.expressions import first_match, is_true, translate
from evenkeel.functions.values import INTEGER
from evenkeel.plans.copies import SOURCE

SEVERITIES = {
    "unknown_type": "blocking",
    "invalid_decimal": "blocking",
    "negative_scale": "warning",
}


def resolve_default_types(catalog: DataFrame) -> DataFrame:
    """Return each source column's ``target_type``, with the ``severity`` and ``reason`` of any issue.

    Built-in types are preserved, including length and precision. A numeric with a negative scale gets
    scale 0 and a warning. Other types, and numerics with an invalid precision or scale, block the migration.
    """
    type_name = col("type_name")
    type_args = col("type_args")
    reason = col("reason")
    precision_scale_pattern = rf"\A({INTEGER}),({INTEGER})\z"
    precision, scale = (
        regexp_extract(type_args, precision_scale_pattern, group).try_cast(
            "decimal(38,0)"
        )
        for group in (1, 2)
    )
    is_parameterized_numeric = (type_name == "numeric") & type_args.isNotNull()
    issue = first_match(
        (col("type_kind") != "base", "unknown_type"),
        (is_parameterized_numeric & ~is_true(scale <= precision), "invalid_decimal"),
        (is_parameterized_numeric & (scale < 0), "negative_scale"),
    )
    target_type = first_match(
        (reason == "negative_scale", concat(lit("numeric("), precision, lit(",0)"))),
        (
            reason.isNull(),
            coalesce(concat(type_name, lit("("), type_args, lit(")")), type_name),
        ),
    )
    severity = coalesce(translate(reason, SEVERITIES), lit("ok"))
    source_columns = catalog.filter(col("side") == SOURCE).withColumn("reason", issue)
    identifier_columns = ("db_name", "schema_name", "table_name", "column_name")
    return source_columns.select(
        *identifier_columns,
        target_type.alias("target_type"),
        severity.alias("severity"),
        "reason",
    )
