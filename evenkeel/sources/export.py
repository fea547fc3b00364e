"""Export tables as JSON records for manual inspection and downstream tools."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from evenkeel.functions.values import LOSSLESS_JSON_OPTIONS

_PLAIN_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def write_records(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Write rows as JSON Lines to a new path without loss of precision, and return a DataFrame that reads them back.

    If ``folder_per`` is set, the output is partitioned by that column, which is also kept in the records.
    """
    writer = df.write
    if folder_per:
        writer = df.withColumn("folder", df[folder_per]).write.partitionBy("folder")
    writer.options(**LOSSLESS_JSON_OPTIONS).json(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        **LOSSLESS_JSON_OPTIONS, mode="FAILFAST"
    )
    return reader.json(path, recursiveFileLookup=True)


def export_table(
    sides: Mapping[str, Mapping[str, DataFrame]],
    side: str,
    schema: str,
    table: str,
    path: str,
    enabled: bool = False,
) -> DataFrame:
    """Export the source or destination copy of a table under ``path``, partitioned by database.

    ``sides`` maps each side to its tables, keyed by label. Raw rows may contain personal data, so
    callers must opt in with ``enabled``.
    """
    if not enabled:
        raise PermissionError("raw table output is switched off")
    if side not in sides:
        raise ValueError(f"side must be one of {sorted(sides)}, not {side!r}")
    for name in (schema, table):
        if not _PLAIN_IDENTIFIER.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain identifier")
    label = f"{schema}.{table}"
    if label not in sides[side]:
        raise LookupError(f"the {side} has no table {label}")
    return write_records(
        sides[side][label], f"{path}/{side}/{label}", folder_per="db_name"
    )
