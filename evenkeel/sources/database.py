"""JDBC access to live SQL databases. The JDBC driver JAR must be on Spark's classpath."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.values import sql_name


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Fields are excluded from ``repr`` because they may contain passwords.

    ``{db_name}`` in the URL is a placeholder for the database name; see ``named``.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession, side: str) -> "Database | None":
        """Load ``spark.evenkeel.<side>.url``, ``.driver``, ``.user`` and ``.password``. Return None if no URL is set."""
        option_names = ("url", "driver", "user", "password")
        options = {
            name: value
            for name in option_names
            if (value := spark.conf.get(f"spark.evenkeel.{side}.{name}", None))
        }
        return cls(options.pop("url"), options) if "url" in options else None

    def named(self, db_name: str) -> "Database":
        return replace(self, url=self.url.replace("{db_name}", quote(db_name, safe="")))

    def read(
        self, spark: SparkSession, table: str, conditions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, with one partition and one SELECT per condition.

        Spark prunes unused columns. An interrupted read fails its task, and repeated task
        failures fail the job, so rows are never silently dropped.
        """
        predicates = None if conditions is None else list(conditions)
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows into an existing table, using one connection per task."""
        df.write.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes statements in one atomic transaction and returns their affected row counts."""
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement().executeLargeUpdate
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def qualify_table_name(label: str) -> str:
    """Return the quoted, schema-qualified SQL name for a table label."""
    return sql_name(*label.split(".", 1))
