"""Tests for climate clustering and mean temperature regression, using NumPy as the reference."""

import numpy as np
import pytest

from starloom.plans.weather import cleaning, models, queries, tables
from tests.support import make_df, listed, collect_sorted
from tests.weather.rows import make_weather_row


def make_city_observations(points):
    rows = [
        make_weather_row(
            "2023-07-01",
            temp_max,
            city=f"City {i}",
            temp_min=temp_min,
            precipitation=precipitation,
        )
        for i, (temp_max, temp_min, precipitation) in enumerate(points)
    ]
    return cleaning.build_observations(make_df(tables.WEATHER_RAW, rows))


def assert_cities_assigned_to_nearest_centroid(clustered_df):
    cities_pdf = clustered_df.toPandas()
    features = cities_pdf[list(models.CLIMATE_FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cities_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [
            scaled[cities_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    nearest_cluster = np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_cluster == cities_pdf.cluster).all()


def test_sample_cities_are_assigned_to_nearest_centroid(spark, data_dir):
    assert_cities_assigned_to_nearest_centroid(
        queries.city_climate_clusters(spark, data_dir)
    )


def test_clustering_is_independent_of_row_order_and_partitioning(configure):
    points = (
        np.random.default_rng(3).uniform([0, -30, 0], [50, 0, 900], (200, 3)).round(2)
    )
    observations_df = make_city_observations(points)
    baseline_df = models.cluster_cities_by_climate(observations_df)
    assert_cities_assigned_to_nearest_centroid(baseline_df)
    configure("spark.sql.adaptive.enabled", "false")
    assert collect_sorted(
        models.cluster_cities_by_climate(observations_df.repartition(5))
    ) == collect_sorted(baseline_df)


def test_four_distinct_points_form_four_clusters_even_if_close_or_duplicated():
    points = [(0.1, 0.1, None)] * 30 + [
        (0.11, 0.1, 0),
        (0.12, 0.1, 0),
        (60, 0.1, 0),
        (None, 0, 0),
    ]
    clustered_df = models.cluster_cities_by_climate(make_city_observations(points))
    assert collect_sorted(clustered_df.groupBy("cluster").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (30,),
    ]


@pytest.mark.parametrize("cities", [0, 1, 3])
def test_too_few_distinct_cities_share_one_cluster(cities):
    clustered_df = models.cluster_cities_by_climate(
        make_city_observations([(20, 10, 1)] * cities)
    )
    assert listed(clustered_df, "cluster") == [(0,)] * cities


def fit_least_squares(readings):
    temp_max, temp_min, temp_mean = np.array(readings, dtype=float).T
    design_matrix = np.column_stack([np.ones_like(temp_max), temp_max, temp_min])
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, temp_mean, rcond=1e-10)
    model = [
        *coefficients,
        np.sqrt(np.mean((design_matrix @ coefficients - temp_mean) ** 2)),
    ]
    if len(temp_mean) < 30 or rank < 3:
        model = [np.nan] * 4
    return (
        len(temp_mean),
        *model,
        np.sqrt(np.mean(((temp_max + temp_min) / 2 - temp_mean) ** 2)),
    )


def assert_matches_least_squares(fitted_df, readings_by_country):
    results = {
        code: np.array(values, dtype=float) for code, *values in fitted_df.collect()
    }
    assert results.keys() == readings_by_country.keys()
    for code, readings in readings_by_country.items():
        expected = fit_least_squares(readings)
        np.testing.assert_allclose(
            results[code], expected, rtol=1e-7, atol=1e-7, err_msg=code
        )


def test_regression_matches_least_squares_on_sample_data(spark, duck, data_dir):
    training_data = duck.sql(
        """SELECT country_code, list([temp_max, temp_min, temp_mean]) FROM weather_raw
        WHERE COLUMNS('temp_') BETWEEN -80 AND 60 GROUP BY ALL"""
    )
    assert_matches_least_squares(
        queries.temp_mean_model(spark, data_dir), dict(training_data.fetchall())
    )


def test_regression_handles_small_samples_collinearity_and_perfect_fits():
    random_readings = np.random.default_rng(5).uniform(-80, 60, (30, 3)).round(1)
    readings_by_country = {
        "OK": random_readings,
        "FW": random_readings[:29],
        "CL": [
            (high / 10, round(high / 5 - 3.3, 2), mean)
            for high, _, mean in random_readings
        ],
        "CO": [(7.77, low, mean) for _, low, mean in random_readings],
        "MP": [
            (high, low, round((high + low) / 2, 2)) for high, low, _ in random_readings
        ],
        "HI": [(high, low, high) for high, low, _ in random_readings],
    }
    invalid_readings = {"OK": [(1, 1, None), (1, 1, 60.01)], "NO": [(None, 1, 1)]}
    rows = [
        make_weather_row("2023-07-01", high, country=code, temp_min=low, temp_mean=mean)
        for code, readings in [*readings_by_country.items(), *invalid_readings.items()]
        for high, low, mean in readings
    ]
    assert_matches_least_squares(
        models.fit_mean_temperature(make_df(tables.WEATHER_RAW, rows)),
        readings_by_country,
    )
