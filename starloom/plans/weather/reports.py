"""Climate reports.

Each report takes a `Climate`, which can be backed by the stored star schema or computed directly
from staging. Both produce the same results.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    min_by,
    month,
    struct,
    trunc,
    when,
)

from starloom.functions import dates
from starloom.functions.decimals import (
    mean,
    percent,
    safe_divide,
    round_decimal,
    exact_sum,
)
from starloom.operators.joins import lookup_join
from starloom.operators.runs import daily_runs
from starloom.operators.summaries import (
    sort_descending,
    sort_ascending,
    percent_of_total,
)
from starloom.plans.weather import cleaning, star
from starloom.plans.weather.conditions import dim_weather_condition
from starloom.plans.weather.tables import CITY_KEY, COUNTRIES_RAW, WEATHER_RAW
from starloom.sources.scratch import materialize
from starloom.sources.tables import Source
from starloom.sources.warehouse import Warehouse

MIN_HEAT_WAVE_DAYS = 3

# Reports group by city and country name, so countries that share a name are aggregated together.
_CITY_NAME_COLUMNS = ["city_name", "country"]
_AVERAGED_MEASURES = (
    "temp_max",
    "temp_min",
    "temp_mean",
    "temp_range",
    "windspeed_max",
)


@dataclass
class Climate:
    """Weather observations for known countries, with a lookup table of location attributes.

    Attributes:
        days: One row per city and day, with its date, weather code, measures, season and flags.
        city_key: Columns of ``days`` that identify a city and sort by city name and country code.
        places: Lookup table for whichever of city, country code, country and region ``days`` lacks.
        place_key: Join key between ``days`` and ``places``.
    """

    days: DataFrame
    city_key: list[str]
    places: DataFrame
    place_key: str

    @classmethod
    def of_star(cls, warehouse: Warehouse) -> "Climate":
        """Load observations from the stored star schema."""
        places_df = star.read_cities_with_country(warehouse).select(
            "sk_city", *CITY_KEY, "country", "region"
        )
        # Spark overestimates join output size; materialize so a small lookup can be broadcast.
        return cls(
            star.read_observations(warehouse),
            ["sk_city"],
            materialize(places_df),
            "sk_city",
        )

    @classmethod
    def of_staging(cls, source: Source) -> "Climate":
        """Derive the same observations from raw staging without building the star schema."""
        countries_df = source.read(COUNTRIES_RAW).select(
            "id", "cca2", "common_name", "region"
        )
        places_df = cleaning.get_latest_countries(countries_df).select(
            col("cca2").alias("country_code"),
            col("common_name").alias("country"),
            "region",
        )
        matched_df = lookup_join(
            source.read(WEATHER_RAW), places_df, "country_code", "left_semi"
        )
        return cls(
            cleaning.build_observations(matched_df), CITY_KEY, places_df, "country_code"
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Join location attributes to a DataFrame with the city key; best done after aggregating."""
        return lookup_join(
            df, self.places, self.place_key, "inner", sample_from=self.days
        )

    @cached_property
    def city_totals(self) -> DataFrame:
        """Per-city aggregates with location attributes. Spark prunes any unused aggregates."""
        totals_df = self.days.groupBy(*self.city_key).agg(
            *(
                exact_sum(measure).alias(f"{measure}_total")
                for measure in _AVERAGED_MEASURES
            ),
            *(
                count(measure).alias(f"{measure}_days")
                for measure in _AVERAGED_MEASURES
            ),
            exact_sum("precipitation").alias("precipitation"),
            F.max("temp_max").alias("record_high"),
            F.min("temp_min").alias("record_low"),
            F.max("windspeed_max").alias("record_wind"),
            count_if("is_rainy").alias("rainy_days"),
            count_if("is_freezing_day").alias("freezing_days"),
            count("*").alias("days"),
        )
        return self.named(totals_df)

    def for_many_reports(self) -> "Climate":
        """Materialize the city totals once to avoid recomputing them in each report."""
        self.city_totals = materialize(self.city_totals)
        return self


def _daily_mean(measure: str) -> Column:
    """Return an aggregate expression for a measure's daily mean from partial sums and counts."""
    return safe_divide(F.sum(f"{measure}_total"), F.sum(f"{measure}_days"))


def _join_conditions(df: DataFrame, how: str) -> DataFrame:
    conditions_df = broadcast(dim_weather_condition(df.sparkSession))
    return df.join(conditions_df, col("weathercode") == col("wmo_code"), how)


def hottest_cities(climate: Climate, limit: int = 5) -> DataFrame:
    """Return the cities with the highest mean daily maximum temperature."""
    group_cols = [*_CITY_NAME_COLUMNS, "region"]
    cities_df = climate.city_totals.groupBy(*group_cols).agg(
        _daily_mean("temp_max").alias("avg_max_temp_c"),
        round_decimal(F.max("record_high")).alias("record_high_c"),
    )
    return sort_descending(cities_df, "avg_max_temp_c", group_cols).limit(limit)


def coldest_cities(climate: Climate, limit: int = 5) -> DataFrame:
    """Return the cities with the lowest mean daily minimum temperature."""
    cities_df = climate.city_totals.groupBy(*_CITY_NAME_COLUMNS).agg(
        _daily_mean("temp_min").alias("avg_min_temp_c"),
        round_decimal(F.min("record_low")).alias("record_low_c"),
    )
    return sort_ascending(cities_df, "avg_min_temp_c", _CITY_NAME_COLUMNS).limit(limit)


def precipitation_by_city(climate: Climate) -> DataFrame:
    """Return total precipitation and rainy day count and percentage per city, wettest first."""
    cities_df = climate.city_totals.groupBy(*_CITY_NAME_COLUMNS).agg(
        round_decimal(F.sum("precipitation"), 1).alias("total_precip_mm"),
        F.sum("rainy_days").alias("rainy_days"),
        percent(F.sum("rainy_days"), F.sum("days")).alias("pct_rainy"),
    )
    return sort_descending(cities_df, "total_precip_mm", _CITY_NAME_COLUMNS)


def freezing_days(climate: Climate) -> DataFrame:
    """Return the freezing day count and lowest temperature per city, highest count first."""
    cities_df = climate.city_totals.groupBy(*_CITY_NAME_COLUMNS).agg(
        F.sum("freezing_days").alias("freezing_days"),
        round_decimal(F.min("record_low"), 1).alias("coldest_temp_c"),
    )
    return sort_descending(cities_df, "freezing_days", _CITY_NAME_COLUMNS)


def windiest_cities(climate: Climate) -> DataFrame:
    """Return the mean and maximum wind speed per city, windiest first."""
    cities_df = climate.city_totals.groupBy(*_CITY_NAME_COLUMNS).agg(
        _daily_mean("windspeed_max").alias("avg_wind_kmh"),
        round_decimal(F.max("record_wind")).alias("record_wind_kmh"),
    )
    return sort_descending(cities_df, "avg_wind_kmh", _CITY_NAME_COLUMNS)


def regional_climate(climate: Climate) -> DataFrame:
    """Return temperature, precipitation and wind aggregates per world region, warmest first."""
    regions_df = climate.city_totals.groupBy("region").agg(
        _daily_mean("temp_mean").alias("avg_temp_c"),
        round_decimal(F.sum("precipitation"), 0).alias("total_precip_mm"),
        _daily_mean("windspeed_max").alias("avg_wind_kmh"),
        F.sum("days").alias("observation_days"),
    )
    return sort_descending(regions_df, "avg_temp_c", ["region"])


def monthly_climate(climate: Climate) -> DataFrame:
    """Return mean temperature and precipitation per calendar month across all cities and years."""
    monthly_df = climate.days.groupBy(
        month("date").cast("smallint").alias("month")
    ).agg(
        mean("temp_mean").alias("global_avg_temp_c"),
        mean("precipitation").alias("global_avg_precip_mm"),
    )
    return monthly_df.select(
        "month",
        dates.month_name("month").alias("month_name"),
        "global_avg_temp_c",
        "global_avg_precip_mm",
    ).orderBy("month")


def seasonal_summary(climate: Climate) -> DataFrame:
    """Return weather averages and day counts per local season, warmest first."""
    seasonal_df = climate.days.groupBy("season").agg(
        mean("temp_mean").alias("avg_temp_c"),
        mean("precipitation").alias("avg_daily_precip_mm"),
        mean("windspeed_max").alias("avg_wind_kmh"),
        count_if("is_rainy").alias("rainy_days"),
        count("*").alias("total_city_days"),
    )
    return sort_descending(seasonal_df, "avg_temp_c", ["season"])


def quarterly_climate(climate: Climate) -> DataFrame:
    """Return mean temperature and precipitation per city and quarter, merging same-name cities."""
    by_city_quarter = climate.days.groupBy(
        *climate.city_key, trunc("date", "quarter").alias("start")
    )
    totals_df = by_city_quarter.agg(
        *(
            exact_sum(measure).alias(f"{measure}_total")
            for measure in ("temp_mean", "precipitation")
        ),
        *(
            count(measure).alias(f"{measure}_days")
            for measure in ("temp_mean", "precipitation")
        ),
    )
    return (
        climate.named(totals_df)
        .groupBy("city_name", dates.quarter_label("start").alias("quarter_label"))
        .agg(
            _daily_mean("temp_mean").alias("avg_temp_c"),
            _daily_mean("precipitation").alias("avg_precip_mm"),
        )
        .orderBy("city_name", "quarter_label")
    )


def condition_distribution(climate: Climate) -> DataFrame:
    """Return day count and percentage per category, most frequent first; ignore unknown codes."""
    code_counts_df = _join_conditions(
        climate.days.groupBy("weathercode").count(), "inner"
    )
    categories_df = (
        code_counts_df.groupBy("category")
        .agg(F.sum("count").alias("observation_days"))
        .withColumn("pct_of_total", percent_of_total("observation_days"))
    )
    return sort_descending(categories_df, "observation_days", ["category"])


def hottest_days(climate: Climate, limit: int = 10) -> DataFrame:
    """Return the hottest days across all cities, with the weather condition for known codes."""
    non_null_df = climate.days.filter(col("temp_max").isNotNull())
    hottest_df = sort_descending(
        non_null_df, "temp_max", ["date", *climate.city_key]
    ).limit(limit)
    enriched_df = _join_conditions(
        hottest_df.join(climate.places, climate.place_key), "left"
    )
    return sort_descending(enriched_df, "temp_max", ["date", *CITY_KEY]).select(
        col("date").alias("full_date"),
        *_CITY_NAME_COLUMNS,
        col("temp_max").alias("max_temp_c"),
        col("description").alias("weather_condition"),
    )


def heat_waves(climate: Climate, min_days: int = MIN_HEAT_WAVE_DAYS) -> DataFrame:
    """Return streaks of consecutive hot days per city, longest first. A date gap ends a streak."""
    hot_days_df = climate.days.filter("is_hot_day")
    streaks_df = daily_runs(hot_days_df, climate.city_key, "date", "consecutive_days")
    heat_waves_df = climate.named(
        streaks_df.filter(col("consecutive_days") >= min_days)
    )
    result_df = heat_waves_df.select(
        *CITY_KEY, "start_date", "end_date", "consecutive_days"
    )
    return sort_descending(result_df, "consecutive_days", ["start_date", *CITY_KEY])


def hot_day_spans(climate: Climate, min_days: int = MIN_HEAT_WAVE_DAYS) -> DataFrame:
    """Return the first, last and count of hot days per city name, consecutive or not.

    Legacy heat wave reports labeled this count ``consecutive_days``. It is kept for reconciliation
    with those reports; use `heat_waves` to find actual streaks.
    """
    spans_df = (
        climate.named(climate.days.filter("is_hot_day"))
        .groupBy("city_name")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("consecutive_days"),
        )
        .filter(col("consecutive_days") >= min_days)
    )
    return sort_descending(spans_df, "consecutive_days", ["start_date", "city_name"])


def findings(climate: Climate) -> DataFrame:
    """Return the top city for each of eight metrics, ignoring nulls and breaking ties by name."""
    metrics = {
        "hottest": safe_divide("temp_max_total", "temp_max_days"),
        "coldest": safe_divide("temp_min_total", "temp_min_days"),
        "wettest": round_decimal("precipitation"),
        "most_rainy_days": round_decimal("rainy_days"),
        "windiest": safe_divide("windspeed_max_total", "windspeed_max_days"),
        "most_freezing_days": round_decimal("freezing_days"),
        "hottest_day": round_decimal("record_high"),
        "most_varied": safe_divide("temp_range_total", "temp_range_days"),
    }
    value = col("value")
    sort_key = when(col("insight") == "coldest", value).otherwise(-value)
    return (
        climate.city_totals.withColumns(metrics)
        .unpivot([*CITY_KEY, "country"], list(metrics), "insight", "value")
        .filter(value.isNotNull())
        .groupBy("insight")
        .agg(
            min_by(
                struct(*CITY_KEY, "country", value), struct(sort_key, *CITY_KEY)
            ).alias("leader")
        )
        .select("insight", "leader.*")
        .orderBy("insight")
    )


def longest_spells(observations_df: DataFrame) -> DataFrame:
    """Return each city's longest hot, freezing, rainy and dry spell, and spell counts by type."""
    spell_types = array(
        when(col("is_hot_day"), "hot"),
        when(col("is_freezing_day"), "freezing"),
        when(col("is_rainy"), "rainy").otherwise("dry"),
    )
    exploded_df = observations_df.select(
        *CITY_KEY, "date", explode(spell_types).alias("kind")
    ).dropna()
    spells_df = daily_runs(exploded_df, [*CITY_KEY, "kind"], "date", "length_days")
    spell = struct("start_date", "end_date", "length_days")
    longest_then_earliest = struct(-col("length_days"), "start_date")
    return (
        spells_df.groupBy(*CITY_KEY, "kind")
        .agg(
            min_by(spell, longest_then_earliest).alias("longest"),
            count("*").alias("spells"),
        )
        .select(*CITY_KEY, "kind", "longest.*", "spells")
    )
