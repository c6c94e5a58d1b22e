"""Test fitted models against in-memory NumPy reference implementations."""

import math
from datetime import date

import numpy as np
import pytest

from skytally.jobs import train
from skytally.operators.models import CLIMATE_FEATURES, with_clusters
from skytally.plans.monitoring import daily_cycle_anomalies
from skytally.schemas import READINGS
from skytally.sources.store import Store
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    make_readings,
    collect_rows,
    values,
)

CUTOFF_DATE = date(2026, 1, 7)


def test_daily_cycles_match_least_squares_fit(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    series_query = """
        SELECT list(id), list(epoch_us(reading_time) % 86400000000 / 86400000000), list(temperature_c::DOUBLE)
        FROM weather_readings WHERE temperature_c IS NOT NULL
        GROUP BY location_id HAVING count(DISTINCT hour(reading_time AT TIME ZONE 'UTC')) >= 12
    """
    for ids, day_fractions, temperatures in (
        connect_duckdb(data_dir).execute(series_query).fetchall()
    ):
        angles = np.array(day_fractions) * math.tau
        design_matrix = np.column_stack(
            [np.ones(len(ids)), np.sin(angles), np.cos(angles)]
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, temperatures)[0]
        rmse = float(np.sqrt(np.mean((fitted - temperatures) ** 2)))
        anomaly_flags = abs(fitted - temperatures) > max(3 * rmse, 0.1)
        expected += zip(ids, fitted.tolist(), [rmse] * len(ids), anomaly_flags.tolist())
    scored_rows = collect_rows(
        daily_cycle_anomalies(spark, str(data_dir)),
        "id",
        "expected_temp",
        "typical_error",
        "is_anomaly",
    )
    assert any(is_anomaly for *_, is_anomaly in scored_rows)
    assert_same_rows(scored_rows, expected, tolerance=1e-6)


def test_daily_cycle_requires_twelve_distinct_hours_and_constant_series_has_no_anomalies(
    spark, store
):
    eleven_hour_series = [(day * 24 + hour, 5) for day in (0, 1) for hour in range(11)]
    series = {1: [(hour, 33.3) for hour in range(12)], 2: eleven_hour_series}
    store.table(READINGS).append(make_readings(spark, series))
    scored_rows = collect_rows(
        train.find_cycle_anomalies(store),
        "location_id",
        "expected_temp",
        "typical_error",
        "is_anomaly",
    )
    assert_same_rows(scored_rows, [(1, 33.3, 0, False)] * 12)
    assert_same_rows(collect_rows(store.read(train.DAILY_CYCLES)), [(1, 33.3, 0, 0, 0)])


def test_stored_forecast_error_beats_persistence_baseline_on_linear_trend(spark, store):
    trends = {
        slope: [(day * 24, day * slope) for day in range(-5, 5)] for slope in (1, 2, 3)
    }
    store.table(READINGS).append(make_readings(spark, trends))
    train.backtest_forecast(store, CUTOFF_DATE)
    assert_same_rows(collect_rows(store.read(train.FORECAST_MODEL)), [(0, 2, -1, 15)])
    assert_same_rows(
        collect_rows(store.read(train.FORECAST_ERRORS)), [(9, 0, math.sqrt(14 / 3))]
    )


@pytest.mark.parametrize("slope", [0, 0.1])
def test_forecast_is_null_for_rank_deficient_training_data(spark, store, slope):
    linear_series = [(day * 24, round(20.3 + day * slope, 1)) for day in range(-9, 5)]
    store.table(READINGS).append(make_readings(spark, {1: linear_series}))
    assert (
        values(train.backtest_forecast(store, CUTOFF_DATE), "predicted_temp")
        == [None] * 3
    )


def test_climate_clustering_converges_and_stores_centroids(spark, data_root):
    store = Store(spark, str(data_root / "sf0.1")).working_copy()
    clustered_rows = np.array(
        collect_rows(train.cluster_climates(store), *CLIMATE_FEATURES, "cluster_id")
    )
    features = clustered_rows[:, :-1]
    cluster_ids = clustered_rows[:, -1]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [
            scaled_features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    assert (
        np.mean(
            np.linalg.norm(scaled_features[:, None] - centroids, axis=2).argmin(axis=1)
            == cluster_ids
        )
        >= 0.98
    )
    assert np.allclose(
        values(store.read(train.CLIMATE_CENTRES).orderBy("cluster_id"), "centre"),
        centroids,
    )
    assert np.allclose(
        values(store.read(train.CLIMATE_SCALING), "deviation"), features.std(axis=0)
    )


@pytest.mark.parametrize("climates", [1, 3])
def test_each_climate_gets_own_cluster_when_fewer_climates_than_clusters(
    spark, store, climates
):
    series = {
        location_id: [(0, location_id % climates, 50, 0.1), (1, 9, 50, 0.1)]
        for location_id in range(12)
    }
    store.table(READINGS).append(make_readings(spark, series | {99: [(0, 1, 50, 0.1)]}))
    cluster_ids = collect_by_key(
        train.cluster_climates(store), "location_id", "cluster_id"
    )
    assert cluster_ids == {
        location_id: cluster_ids[location_id % climates] for location_id in range(12)
    }
    assert len(set(cluster_ids.values())) == climates


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("skytally.operators.models._CLUSTERING_SEEDS", range(2))
    with pytest.raises(RuntimeError, match="did not settle"):
        with_clusters(
            spark.range(200).selectExpr("array(sin(id), cos(3 * id)) AS point"),
            5,
            max_passes=1,
        )
