"""Lightweight statistical temperature models, fitted on aggregates without collecting readings to the driver."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.stats import exact_mean, exact_std_dev, least_squares
from skytally.functions.times import count_distinct_hours_of_day, fraction_of_day
from skytally.operators.trends import daily_stats

CLIMATE_FEATURES = ["avg_temp", "temp_std_dev", "avg_humidity", "avg_wind"]
_CLUSTERING_SEEDS = range(10)


def fit_daily_cycles(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit `temperature = a + b sin x + c cos x` per location, where x is the time of day as an angle.

    `typical_error` is the RMSE of the fit. Locations with readings in fewer than `min_hours` distinct hours of the
    day are excluded, because they cover too little of the cycle.
    """
    return (
        _with_cycle_features(readings)
        .groupBy("location_id")
        .agg(
            count_distinct_hours_of_day("reading_time").alias("hours"),
            least_squares(F.col("degrees"), F.col("sine"), F.col("cosine")).alias(
                "fit"
            ),
        )
        .filter(F.col("hours") >= min_hours)
        .select(
            "location_id",
            "fit.a",
            "fit.b",
            "fit.c",
            F.col("fit.rms_error").alias("typical_error"),
        )
    )


def flag_cycle_anomalies(
    readings: DataFrame,
    cycles: DataFrame,
    rmse_factor: float = 3.0,
    min_residual: float = 0.1,
) -> DataFrame:
    """Flag readings whose absolute residual exceeds both `rmse_factor * typical_error` and `min_residual` degrees."""
    expected = F.col("a") + F.col("b") * F.col("sine") + F.col("c") * F.col("cosine")
    is_anomaly = F.abs(F.col("degrees") - expected) > F.greatest(
        F.col("typical_error") * rmse_factor, F.lit(min_residual)
    )
    return (
        _with_cycle_features(readings)
        .join(cycles, "location_id")
        .withColumns({"expected_temp": expected, "is_anomaly": is_anomaly})
        .select(
            "id",
            "location_id",
            "reading_time",
            "temperature_c",
            "expected_temp",
            "typical_error",
            "is_anomaly",
        )
    )


def build_forecast_examples(readings: DataFrame) -> DataFrame:
    """Return each location's daily mean (`actual_temp`) with lag features, where both prior calendar days have data."""
    date_window = Window.partitionBy("location_id").orderBy("date")
    return (
        daily_stats(readings.filter(F.col("temperature_c").isNotNull()))
        .select(
            "location_id",
            "date",
            F.col("avg_temp").alias("actual_temp"),
            F.lag("avg_temp", 1).over(date_window).alias("day_before"),
            F.lag("avg_temp", 2).over(date_window).alias("two_days_before"),
            F.datediff("date", F.lag("date", 2).over(date_window)).alias("span"),
        )
        .filter(F.col("span") == 2)
        .drop("span")
    )


def fit_forecast(examples: DataFrame, cutoff: date) -> DataFrame:
    """Fit `actual_temp = a + b * day_before + c * two_days_before` on examples before `cutoff`, returning one row."""
    fit = least_squares(
        F.col("actual_temp"), F.col("day_before"), F.col("two_days_before")
    )
    fitted = examples.filter(F.col("date") < cutoff).agg(
        fit.alias("fit"), F.count("*").alias("examples")
    )
    return fitted.select("fit.a", "fit.b", "fit.c", "examples")


def with_forecast(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_temp`, which is null if the model could not be fitted."""
    coefficients = model.select(F.struct("a", "b", "c")).scalar()
    predicted = (
        F.col("fit.a")
        + F.col("fit.b") * F.col("day_before")
        + F.col("fit.c") * F.col("two_days_before")
    )
    return examples.withColumn("fit", coefficients).select(
        *examples.columns, predicted.alias("predicted_temp")
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a persistence baseline that predicts the previous day's value."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_temp")) ** 2))

    return forecasts.agg(
        F.count("*").alias("examples"),
        rmse("predicted_temp").alias("model_error"),
        rmse("day_before").alias("previous_day_error"),
    )


def build_climate_features(readings: DataFrame) -> DataFrame:
    """Compute the four `CLIMATE_FEATURES` per location, dropping locations with a missing feature."""
    features = readings.groupBy("location_id").agg(
        exact_mean("temperature_c").alias("avg_temp"),
        exact_std_dev("temperature_c").alias("temp_std_dev"),
        F.avg("humidity_percent").alias("avg_humidity"),
        exact_mean("wind_speed_kmh").alias("avg_wind"),
    )
    return features.dropna()


def fit_feature_scaler(features: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each feature."""
    moments = (
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("mean"),
            F.stddev_pop(name).alias("deviation"),
        )
        for name in CLIMATE_FEATURES
    )
    return features.agg(F.array(*moments).alias("moments")).select(F.inline("moments"))


def standardise_features(features: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add `point`, the array of feature z-scores. A constant feature becomes 0."""
    feature_stats = {row.feature: row for row in scaler.collect()}

    def z_score(name: str) -> Column:
        std_dev = feature_stats[name].deviation or 0.0
        return (
            (F.col(name) - feature_stats[name].mean) / std_dev
            if std_dev > 1e-12
            else F.lit(0.0)
        )

    return features.withColumn("point", F.array(*map(z_score, CLIMATE_FEATURES)))


def with_clusters(
    points: DataFrame, num_clusters: int, max_passes: int = 1000
) -> DataFrame:
    """Add each `point`'s k-means `cluster_id`.

    Retries with a new seed if a run leaves a cluster empty or does not converge within `max_passes` iterations.
    Raises `RuntimeError` if every seed fails.
    """
    k = points.select("point").distinct().limit(num_clusters).count()
    if k < 2:
        return points.withColumn("cluster_id", F.lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    for seed in _CLUSTERING_SEEDS:
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=max_passes,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(vectors)
        if (
            sum(size > 0 for size in model.summary.clusterSizes) == k
            and model.summary.numIter < max_passes
        ):
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"k-means did not settle on {k} clusters from any of {len(_CLUSTERING_SEEDS)} starts"
    )


def compute_cluster_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size and its centroid in the standardised feature space."""
    centroid = F.array(
        *(F.avg(F.col("point")[index]) for index in range(len(CLIMATE_FEATURES)))
    )
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("members"), centroid.alias("centre")
    )


def _with_cycle_features(readings: DataFrame) -> DataFrame:
    angle = fraction_of_day("reading_time") * math.tau
    return readings.filter(F.col("temperature_c").isNotNull()).withColumns(
        {
            "degrees": F.col("temperature_c").cast("double"),
            "sine": F.sin(angle),
            "cosine": F.cos(angle),
        }
    )
