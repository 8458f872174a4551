"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from starloom.operators.conform import conform_to_schema
from starloom.session import is_single_process
from starloom.sources.tables import Table

URL_CONF_KEY = "spark.starloom.database.url"

_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings for a database. Its JDBC driver must be on Spark's classpath.

    Attributes:
        url: The JDBC URL.
        properties: Additional connection properties, such as ``user`` and ``password``.
        batch_size: Number of rows written or fetched per round trip.
        connections: Maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5_000
    connections: int = 8

    @classmethod
    def in_process(cls) -> "Database":
        """Create an in-memory Derby database. It is process-local, so use it only in local mode."""
        return cls(f"jdbc:derby:memory:starloom_{uuid4().hex};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Connect via ``spark.starloom.database.url``, falling back to in-memory in local mode."""
        if url := spark.conf.get(URL_CONF_KEY, None):
            return cls(url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {URL_CONF_KEY} to a database that all executors can reach."
            )
        return cls.in_process()

    def replace(self, table_name: str, rows: DataFrame) -> None:
        """Recreate a table with the schema of ``rows`` and load them in batches.

        Each task commits independently, so a task retried after its commit would insert duplicates.
        The row count is therefore verified after the load, which is retried on a mismatch.
        """
        expected_count = rows.count()
        options = {"batchsize": self.batch_size, "numPartitions": self.connections}
        for _ in range(_MAX_LOAD_ATTEMPTS):
            rows.write.options(**options).jdbc(
                self.url, table_name, "overwrite", dict(self.properties)
            )
            if self._select(rows.sparkSession, "COUNT(*) AS n", table_name) == (
                expected_count,
            ):
                return
        raise RuntimeError(
            f"{table_name} does not hold the {expected_count} rows that were sent."
        )

    def read(self, spark: SparkSession, table_name: str, split_by: str) -> DataFrame:
        """Read a table in parallel, partitioned into equal ranges of integer column ``split_by``."""
        lower_bound, upper_bound = self._select(
            spark, f'MIN("{split_by}") AS lo, MAX("{split_by}") AS hi', table_name
        )
        return spark.read.option("fetchsize", self.batch_size).jdbc(
            self.url,
            table_name,
            column=split_by,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )

    def _select(self, spark: SparkSession, aggregates: str, table_name: str) -> tuple:
        query = f"(SELECT {aggregates} FROM {table_name}) summary"
        (row,) = spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).collect()
        return tuple(row)


@dataclass(frozen=True)
class DatabaseTables:
    """Source that reads a job's tables from a database, optionally within a namespace.

    ``root`` identifies the source in the job's progress file, which must not contain the JDBC URL.
    """

    spark: SparkSession
    database: Database
    root: str = "database"
    namespace: str | None = None

    def _name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}" if self.namespace else table.name

    def write(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the database table with ``rows``."""
        self.database.replace(self._name(table), rows)

    def read(self, table: Table) -> DataFrame:
        """Read the table, partitioned on its first integer column. Missing columns are null."""
        split_by = next(
            f.name for f in table.schema if isinstance(f.dataType, IntegralType)
        )
        df = self.database.read(self.spark, self._name(table), split_by)
        missing_columns = {
            name: lit(None) for name in table.schema.names if name not in df.columns
        }
        return conform_to_schema(df.withColumns(missing_columns), table.schema)
