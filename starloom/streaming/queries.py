"""Entry points that replay an input table through a streaming job and return the stored result.

When rerun with the same ``warehouse``, each resumes from its checkpoint and ingests only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.commerce.tables import ORDER_ITEMS, ORDERS
from starloom.plans.weather.tables import WEATHER_PAYLOADS, WEATHER_RAW
from starloom.sources.merge_table import MergeTable
from starloom.sources.warehouse import Warehouse, open_inputs_and_warehouse
from starloom.streaming import commerce, weather
from starloom.streaming.runner import replay_as_stream

REPLAY_BATCHES = 3


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Validate, flatten and clean streamed weather responses, and return the daily records."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    responses = replay_as_stream(inputs, warehouse, WEATHER_PAYLOADS, batches)
    weather.ingest_responses(responses, warehouse).awaitTermination()
    return warehouse.read(weather.STREAMED_DAYS).drop("batch_id")


def stream_city_month_climate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the staged daily records and return monthly climate metrics per city."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    staged_days = replay_as_stream(inputs, warehouse, WEATHER_RAW, batches)
    weather.track_city_months(staged_days, warehouse).awaitTermination()
    return MergeTable(warehouse, weather.CITY_MONTHS).read()


def stream_heat_waves(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the staged daily records and return the detected heat waves."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    staged_days = replay_as_stream(inputs, warehouse, WEATHER_RAW, batches)
    weather.track_heat_waves(staged_days, warehouse).awaitTermination()
    return weather.read_current_heat_waves(warehouse)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the order headers and return daily order counts and revenue."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse)
    order_headers = replay_as_stream(inputs, warehouse, ORDERS, batches)
    commerce.track_daily_revenue(
        order_headers, inputs.read(ORDER_ITEMS), warehouse
    ).awaitTermination()
    return MergeTable(warehouse, commerce.DAILY_REVENUE).read().drop("batch_id")
