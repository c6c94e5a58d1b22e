"""Fit the models, persist their parameters, and score using the persisted copy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators import models
from skytally.schemas import READINGS, TableSpec
from skytally.sources.files import checkpoint
from skytally.sources.store import Store

_COEFFICIENT_COLUMNS = dict.fromkeys("abc", "double")
DAILY_CYCLES = TableSpec(
    "daily_cycles",
    {"location_id": "bigint", **_COEFFICIENT_COLUMNS, "typical_error": "double"},
)
FORECAST_MODEL = TableSpec(
    "forecast_model", {**_COEFFICIENT_COLUMNS, "examples": "bigint"}
)
FORECAST_ERRORS = TableSpec(
    "forecast_errors",
    {"examples": "bigint", "model_error": "double", "previous_day_error": "double"},
)
CLIMATE_SCALING = TableSpec(
    "climate_scaling", {"feature": "string", "mean": "double", "deviation": "double"}
)
CLIMATE_CENTRES = TableSpec(
    "climate_centres",
    {"cluster_id": "int", "members": "bigint", "centre": "array<double>"},
)


def find_cycle_anomalies(store: Store) -> DataFrame:
    """Fit and save each location's daily cycle, and return the readings scored against it."""
    readings = store.read(READINGS)
    return models.flag_cycle_anomalies(
        readings,
        _save_and_reload(store, DAILY_CYCLES, models.fit_daily_cycles(readings)),
    )


def backtest_forecast(store: Store, cutoff: date) -> DataFrame:
    """Fit the next-day model on data before `cutoff`, save it and its holdout error, and return holdout forecasts."""
    examples = checkpoint(models.build_forecast_examples(store.read(READINGS)))
    model = _save_and_reload(
        store, FORECAST_MODEL, models.fit_forecast(examples, cutoff)
    )
    forecasts = models.with_forecast(examples.filter(F.col("date") >= cutoff), model)
    store.table(FORECAST_ERRORS).replace(models.evaluate_forecast(forecasts))
    return forecasts


def cluster_climates(store: Store, num_clusters: int = 5) -> DataFrame:
    """Cluster locations by climate, save the feature scaler and centroids, and return each location's cluster."""
    features = checkpoint(models.build_climate_features(store.read(READINGS)))
    scaled_features = models.standardise_features(
        features,
        _save_and_reload(store, CLIMATE_SCALING, models.fit_feature_scaler(features)),
    )
    clustered = models.with_clusters(scaled_features, num_clusters)
    store.table(CLIMATE_CENTRES).replace(models.compute_cluster_centroids(clustered))
    return clustered.drop("point")


def _save_and_reload(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    store.table(spec).replace(df)
    return store.read(spec)
