"""CSV and JSON Lines sources whose data round-trips losslessly."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import Table

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# RFC 4180 quoting: quotes are escaped by doubling and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFolder:
    """A directory that stores each table as a CSV file or directory named ``<table>.csv``.

    Files have a header and Unix line endings. Null is an empty field and an empty string is ``""``.
    ``compression`` is the write codec; reads infer it from the file extension. Multiline CSV is
    not splittable anyway, so gzip does not reduce parallelism.
    """

    spark: SparkSession
    root: str
    compression: str = "none"

    def location(self, table: Table) -> str:
        """Return the path of the table's file or directory."""
        return f"{self.root}/{table.name}.csv"

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        writer = df.select(table.schema.names).write.mode("overwrite")
        writer = writer.options(**_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT)
        writer.csv(self.location(table), compression=self.compression)

    def read(self, table: Table) -> DataFrame:
        """Read the table, failing on a header mismatch or a malformed field."""
        return (
            table.reader(self.spark)
            .options(
                **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
            )
            # An empty field is always read as null. Setting nullValue to a sentinel that appears in
            # no file stops the reader from treating a quoted empty string as null too.
            .option("nullValue", uuid4().hex)
            .csv(self.location(table))
        )


@dataclass(frozen=True)
class JsonLinesFolder:
    """A directory that stores each table as ``<table>.jsonl``, with one JSON record per line."""

    spark: SparkSession
    root: str

    def location(self, table: Table) -> str:
        """Return the path of the table's file or directory."""
        return f"{self.root}/{table.name}.jsonl"

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        writer = df.write.option("timestampFormat", _TIMESTAMP_FORMAT)
        writer.mode("overwrite").json(self.location(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table, failing on a malformed record."""
        return (
            table.reader(self.spark)
            .option("mode", "FAILFAST")
            .json(self.location(table))
        )
