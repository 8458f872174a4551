"""Weather models: city climate clustering and a regression to impute daily mean temperature."""

from itertools import combinations_with_replacement
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from starloom.functions.decimals import exact_sum
from starloom.plans.weather.cleaning import VALID_TEMPERATURE_RANGE
from starloom.plans.weather.tables import CITY_KEY
from starloom.sources.scratch import cached, materialize

CLIMATE_FEATURES = {
    "avg_max_temp_c": "temp_max",
    "avg_min_temp_c": "temp_min",
    "avg_precip_mm": "precipitation",
}
MIN_TRAINING_ROWS = 30

_MIN_PARTITIONS = 8
_CITIES_PER_PARTITION = 100_000
_KMEANS_SEEDS = range(10)
# Two predictors are treated as collinear unless their unexplained variance ratio exceeds this.
# It is just above the rounding error of the determinant.
_COLLINEARITY_TOLERANCE = 2e-15


def _standardize_features(cities_df: DataFrame) -> Column:
    """Return the features as an array of z-scores. Constant features become 0."""
    feature_stats = cities_df.agg(
        *(array(avg(f), stddev_pop(f)) for f in CLIMATE_FEATURES)
    ).first()
    return array(
        *(
            (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(CLIMATE_FEATURES, feature_stats)
        )
    )


def _fit_k_means(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed until no cluster is empty."""
    for seed in _KMEANS_SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"No seed gave {num_clusters} clusters.")


def cluster_cities_by_climate(
    observations_df: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster cities with k-means on their standardized average high, low and precipitation."""
    mean_exprs = [
        try_divide(exact_sum(measure), count(measure)).cast("double").alias(feature)
        for feature, measure in CLIMATE_FEATURES.items()
    ]
    cities_df = materialize(
        observations_df.groupBy(*CITY_KEY).agg(*mean_exprs).dropna()
    )
    effective_k = (
        cities_df.select(*CLIMATE_FEATURES).distinct().limit(num_clusters).count()
    )
    if effective_k < 2:
        return cities_df.withColumn("cluster", lit(0))

    # K-means samples its initial centroids per partition. Partitioning and sorting by key keeps
    # the result deterministic regardless of Spark cluster size or input order.
    num_partitions = max(
        ceil(cities_df.count() / _CITIES_PER_PARTITION), _MIN_PARTITIONS
    )
    partitioned_df = cities_df.repartition(
        num_partitions, *CITY_KEY
    ).sortWithinPartitions(*CITY_KEY)
    with cached(partitioned_df):
        features = array_to_vector(_standardize_features(partitioned_df)).alias(
            "features"
        )
        model = _fit_k_means(partitioned_df.select(features), effective_k)
    predictions_df = model.transform(cities_df.select("*", features))
    return predictions_df.select(*cities_df.columns, col("prediction").alias("cluster"))


def _compute_moments_by_country(staged_df: DataFrame) -> DataFrame:
    """Compute per-country row count ``n``, sums and sums of products of ``x``, ``y`` and ``e``.

    These are the maximum temperature, minimum temperature and midpoint error, scaled to integer
    units of 1/200 degree. This keeps the sums exact and avoids catastrophic cancellation.
    """
    temp_max, temp_min, temp_mean = (
        col(column) for column in ("temp_max", "temp_min", "temp_mean")
    )
    training_df = staged_df
    for column in (temp_max, temp_min, temp_mean):
        training_df = training_df.filter(column.between(*VALID_TEMPERATURE_RANGE))
    scaled_cols = {
        "x": temp_max * 200,
        "y": temp_min * 200,
        "e": temp_mean * 200 - (temp_max + temp_min) * 100,
    }
    terms = {name: col(name) for name in scaled_cols} | {
        a + b: col(a) * col(b) for a, b in combinations_with_replacement(scaled_cols, 2)
    }
    return (
        training_df.withColumns(
            {name: value.cast("bigint") for name, value in scaled_cols.items()}
        )
        # Per-partition sums fit in 64 bits; only the final aggregation needs wide decimals.
        .groupBy("country_code", spark_partition_id())
        .agg(
            count("*").alias("n"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
        .groupBy("country_code")
        .agg(
            *(
                F.sum(col(name).cast("decimal(28,0)")).alias(name)
                for name in ["n", *terms]
            )
        )
    )


def fit_mean_temperature(
    staged_df: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Fit ``mean = intercept + coef_max * max + coef_min * min`` per country by least squares.

    One aggregation yields the normal equations for all countries, which are solved in closed form.
    The model is fitted to the residuals of the midpoint baseline, and the RMSE of both is
    reported. Countries with too few rows or collinear predictors get null coefficients.
    """
    n = col("n")

    def average(term: str) -> Column:
        return col(term).cast("double") / n

    def covariance(a: str, b: str) -> Column:
        return (n * col(a + b) - col(a) * col(b)).cast("double") / (n * n)

    xx, xy, yy, xe, ye, ee = (
        covariance(*pair) for pair in ("xx", "xy", "yy", "xe", "ye", "ee")
    )
    determinant = xx * yy - xy * xy
    is_solvable = (n >= min_rows) & (determinant > xx * yy * _COLLINEARITY_TOLERANCE)
    slopes_df = _compute_moments_by_country(staged_df).withColumns(
        {
            "slope_x": when(is_solvable, (xe * yy - ye * xy) / determinant),
            "slope_y": when(is_solvable, (ye * xx - xe * xy) / determinant),
        }
    )

    slope_x = col("slope_x")
    slope_y = col("slope_y")
    scaled_intercept = average("e") - slope_x * average("x") - slope_y * average("y")
    residual_variance = ee - slope_x * xe - slope_y * ye
    mse = least(greatest(residual_variance, lit(0.0)), average("ee"))
    return slopes_df.select(
        "country_code",
        n.cast("bigint").alias("train_rows"),
        (scaled_intercept / 200).alias("intercept"),
        (slope_x + 0.5).alias("coef_max"),
        (slope_y + 0.5).alias("coef_min"),
        when(slope_x.isNotNull(), sqrt(mse) / 200).alias("model_rmse"),
        (sqrt(average("ee")) / 200).alias("midpoint_rmse"),
    )
