"""Read API responses that a fetcher saved as raw JSON files instead of tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from starloom.operators.conform import conform_to_schema
from starloom.operators.keys import add_surrogate_key
from starloom.plans.weather.tables import WEATHER_PAYLOADS
from starloom.sources.json_arrays import read_array_elements
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table


@dataclass(frozen=True)
class ResponseFiles:
    """Source that reads weather and country responses from ``<root>/<table name>`` directories.

    A country file contains one response (an array of countries) and is named after the requested
    code. A weather file contains one response or an array of any length. A file or element that is
    not valid JSON becomes a single response, which ingestion then rejects. Payload IDs are ordered
    by file modification time and file name, so a later fetch overrides an earlier one.
    """

    spark: SparkSession
    root: str

    def read(self, table: Table) -> DataFrame:
        """Read the responses into the schema of the weather or country payload table."""
        input_dir = f"{self.root}/{table.name}"
        if table is WEATHER_PAYLOADS:
            responses = read_array_elements(self.spark, input_dir)
        else:
            files = self.spark.read.text(input_dir, wholetext=True)
            metadata_columns = "_metadata.file_name", "_metadata.file_modification_time"
            responses = files.select(*metadata_columns, lit(0), "value")
        renamed = responses.toDF("file", "fetched_at", "position", "body")
        # Materialize first, because the sort scans its input twice.
        payloads = add_surrogate_key(
            materialize(renamed), "payload_id", ["fetched_at", "file", "position"]
        )
        requested_code = substring_index("file", ".", 1)
        return conform_to_schema(
            payloads.withColumn("requested_code", requested_code), table.schema
        )
