"""Queries that combine the weather and commerce warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from starloom.functions.dates import parse_iso_date
from starloom.functions.decimals import mean
from starloom.plans.commerce import rules
from starloom.plans.commerce.tables import CUSTOMERS, ORDERS
from starloom.plans.weather.cleaning import build_observations
from starloom.plans.weather.tables import WEATHER_RAW
from starloom.sources.tables import InputFolder

COUNTRY_DAY_KEY = ["country_code", "date"]


def join_weather_and_orders(
    days: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the weather and active order counts for each country and observed day.

    Both sides are aggregated by country and day before the join, so orders do not fan out across
    cities.
    """
    weather = days.groupBy(*COUNTRY_DAY_KEY).agg(
        count("*").alias("cities"),
        count_if("is_rainy").alias("rainy_cities"),
        mean("temp_max").alias("avg_max_temp_c"),
    )
    active_orders = orders.filter(rules.is_active("status")).withColumn(
        "date", parse_iso_date("order_date")
    )
    # Pre-aggregate by customer and day so that high-volume customers do not skew the join.
    daily_order_counts = (
        rules.deduplicate_orders(active_orders).groupBy("customer_id", "date").count()
    )
    sales = (
        daily_order_counts.join(
            customers.select("customer_id", "country_code"), "customer_id"
        )
        .groupBy(*COUNTRY_DAY_KEY)
        .agg(F.sum("count").alias("orders"), count("*").alias("buyers"))
    )
    return weather.join(sales, COUNTRY_DAY_KEY, "left").fillna(0, ["orders", "buyers"])


def weather_sales_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inputs in ``data_dir`` and join each country's daily weather to its order counts."""
    inputs = InputFolder(spark, data_dir)
    return join_weather_and_orders(
        build_observations(inputs.read(WEATHER_RAW)),
        inputs.read(ORDERS),
        rules.get_latest_customers(inputs.read(CUSTOMERS)),
    )
