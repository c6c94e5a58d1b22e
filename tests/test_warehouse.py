"""Tests for warehouse sync, merge, cleanup and approximate reports."""

import math

import pytest
from skytally.operators import reconciling, warehouse_reports
from skytally.plans import warehouse as plans
from skytally.schemas import LOCATIONS, READINGS, WAREHOUSE
from skytally.settings import MissingSettingError
from tests.helpers import (
    assert_same_rows,
    time_at,
    collect_by_key,
    connect_duckdb,
    make_df,
    make_locations,
    get_executed_plan,
    make_readings,
    collect_rows,
    values,
)


@pytest.fixture
def source(spark, store):
    store.table(LOCATIONS).append(make_locations(spark, "Aldmoor", "Brackwell"))
    store.table(READINGS).append(make_readings(spark, {1: [(0, 1), (100, 2)]}))
    return store


@pytest.fixture
def warehouse(output):
    return output.table(WAREHOUSE)


def make_reading(name="Aldmoor", hours=0, temperature=1, **overrides):
    time = None if hours is None else time_at(hours)
    return (
        dict(
            location_name=name,
            latitude=1,
            longitude=1,
            reading_time=time,
            temperature_c=temperature,
        )
        | overrides
    )


def test_median_is_not_interpolated_and_nan_sorts_above_infinity(spark):
    nan, inf = math.nan, math.inf
    groups = {
        "even": [1, 2, 3, 5],
        "nan": [1, nan, nan],
        "inf": [1, inf, nan],
        "low": [nan, 2, 1],
        None: [None],
    }
    df = make_df(
        spark,
        WAREHOUSE,
        (
            make_reading(name, temperature=value)
            for name in groups
            for value in groups[name]
        ),
    )
    expected = [("even", 2.0), ("nan", nan), ("inf", inf), ("low", 2.0), (None, None)]
    assert_same_rows(collect_rows(warehouse_reports.approx_medians(df)), expected)


def test_approximate_median_rank_error_is_within_one_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    medians = collect_by_key(
        plans.approx_median_temp(spark, str(data_dir)), "location_name", "median_temp"
    )
    reference_sql = """
        SELECT location_name, list(temperature_c) FILTER (temperature_c IS NOT NULL) FROM warehouse_readings GROUP BY 1
    """
    for name, temps in connect_duckdb(data_dir).execute(reference_sql).fetchall():
        median = medians.pop(name)
        assert median in (temps or [None])
        if temps:
            assert max(
                sum(x < median for x in temps), sum(x > median for x in temps)
            ) <= 0.51 * len(temps)
    assert not medians


def test_approximate_location_counts_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(plans.approx_reporting_locations(spark, str(data_dir)))
    }
    reference_sql = """
        SELECT ['country_week', 'country', 'week', 'all'][grouping(country, sunday) + 1], country, sunday,
               count(*), count(DISTINCT location_name)
        FROM (SELECT *, (reading_time AT TIME ZONE 'UTC')::DATE AS day, day - dayofweek(day)::INTEGER AS sunday
              FROM warehouse_readings WHERE location_name IS NOT NULL AND reading_time IS NOT NULL)
        GROUP BY CUBE (country, sunday)
    """
    for *key, reading_count, location_count in (
        connect_duckdb(data_dir).execute(reference_sql).fetchall()
    ):
        assert estimates.pop(tuple(key)) == (
            reading_count,
            pytest.approx(location_count, rel=0.05, abs=2),
        )
    assert not estimates


def test_empty_name_counts_as_distinct_location(spark):
    df = make_df(
        spark, WAREHOUSE, [make_reading(""), make_reading(" "), make_reading(" ")]
    )
    counts = collect_rows(
        warehouse_reports.approx_reporting_locations(df),
        "reading_count",
        "approx_locations",
    )
    assert set(counts) == {(3, 2)}


def test_merge_reconciles_all_keys_in_single_shuffle(spark):
    source_df = make_df(
        spark, WAREHOUSE, [make_reading(hours=hour, temperature=1) for hour in range(4)]
    )
    target_rows = [(0, 1), (1, 1), (1, 1), (2, 1), (2, 9), (4, 7), (4, 7)]
    target_df = make_df(
        spark,
        WAREHOUSE,
        [make_reading(hours=hour, temperature=value) for hour, value in target_rows],
    )
    merged_df = reconciling.merge_rows(source_df, target_df, size=11)
    assert get_executed_plan(merged_df).count("Exchange") == 1
    expected = [
        (time_at(0), 1, None, 1),
        (time_at(1), 1, "repeated", 2),
        (time_at(2), 1, "differs", 2),
        (time_at(3), 1, "pending", 0),
    ]
    actual = collect_rows(
        merged_df, "reading_time", "temperature_c", "finding", "warehouse_rows"
    )
    assert_same_rows(actual, expected + [(time_at(4), 7, "extra", 2)] * 2)
    assert merged_df.filter("is_first").count() == 5
