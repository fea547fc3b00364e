"""Reference implementations of the built-in jobs in plain DuckDB SQL, used by the tests to check results.

Each query is a file in the ``sql`` directory next to its job. A ``-- uses: a, b`` line declares its
dependencies: other SQL files that it references as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_plain_sql(name: str, statement: str | None = None) -> str:
    """Build a query over a dataset's tables from the named file or ``statement``, with dependencies as CTEs."""
    sql_files, ctes = list_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                statement
                if statement and cte_name == name
                else sql_files[cte_name].read_text()
            )
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
