"""Tests for edge cases and sort order in the temperature, sensor and coverage reports."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from skytally.jobs import rollup
from skytally.operators import coverage, sensors
from skytally.operators.resampling import resample_hourly
from skytally.plans import dashboard, monitoring, warehouse
from skytally.schemas import READINGS, MEASURE_TYPES
from tests.helpers import (
    time_at,
    collect_by_key,
    connect_duckdb,
    make_locations,
    get_executed_plan,
    make_readings,
    collect_rows,
)


@pytest.fixture(scope="module")
def places(spark):
    return make_locations(spark, *"abcdefghijkl", country="Verland")


def test_null_deltas_displace_top_jumps_unless_sorted_last(spark, places):
    readings_df = make_readings(
        spark,
        {
            location_id: [(0, 0), (1, location_id * (-1) ** location_id)]
            for location_id in range(1, 13)
        },
    )
    columns = "location_name", "temp_diff_from_previous_reading"
    assert collect_rows(
        sensors.find_top_jumps(readings_df, places, unknown_first=True), *columns
    ) == [(name, None) for name in "abcdefghij"]
    assert collect_rows(
        sensors.find_top_jumps(readings_df, places, limit=3), *columns
    ) == [("l", 12), ("k", -11), ("j", 10)]


def test_spike_detection_requires_both_neighbours_and_skips_nulls(spark, places):
    readings_df = make_readings(
        spark, {1: enumerate([50, 10, 10, None, 15, 10, 10, 5.1, 10, 20, 30, 30, -40])}
    )
    assert collect_rows(
        sensors.find_spikes(readings_df, places),
        "temperature_c",
        "previous_temp",
        "next_temp",
    ) == [(15, 10, 10)]


def test_gaps_must_exceed_ninety_minutes(spark, places):
    readings_df = make_readings(
        spark, {1: [(0,), (1.5,), (3.0001,), (3.1,)], 2: [(100,)]}
    )
    assert collect_rows(coverage.find_gaps(readings_df, places)) == [
        ("a", time_at(1.5), time_at(3.0001), 5400)
    ]


def test_missed_hours_include_empty_days_and_exclude_hours_outside_observed_range(
    spark, places
):
    readings_df = make_readings(
        spark, {1: [(21.1,), (21.9,), (23,), (50.5,)], 2: [(5,)]}
    )
    assert sorted(collect_rows(coverage.count_missed_hours(readings_df, places))) == [
        ("a", date(2026, 1, 5), 3, 2, 1),
        ("a", date(2026, 1, 6), 24, 0, 24),
        ("a", date(2026, 1, 7), 3, 1, 2),
        ("b", date(2026, 1, 5), 1, 1, 0),
    ]


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    stats_by_group = {
        row[:2]: row[2:]
        for row in collect_rows(
            monitoring.approx_latency_percentiles(spark, str(data_dir))
        )
    }
    latency_query = """
        SELECT country, (reading_time AT TIME ZONE 'UTC')::DATE,
               list((epoch_us(fetched_at) - epoch_us(reading_time)) // 1000000)
        FROM weather_readings JOIN locations ON locations.id = location_id WHERE fetched_at IS NOT NULL GROUP BY ALL
    """
    for country, day, latencies in (
        connect_duckdb(data_dir).execute(latency_query).fetchall()
    ):
        count, *percentiles, max_latency = stats_by_group.pop((country, day))
        assert (count, max_latency) == (len(latencies), max(latencies))
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert value in latencies
            assert (
                sum(latency < value for latency in latencies)
                <= (quantile + 0.005) * count
            )
            assert (
                sum(latency > value for latency in latencies)
                <= (1 - quantile + 0.005) * count
            )
    assert not stats_by_group


def date_desc_nulls_last_key(column):
    return lambda row: (row[column] is None, -(row[column] or date.min).toordinal())


def value_desc_nulls_first_key(column):
    return lambda row: (row[column] is not None, -(row[column] or 0))


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (warehouse.daily_avg_temp, date_desc_nulls_last_key("date")),
        (warehouse.weekly_averages, date_desc_nulls_last_key("week_start")),
        (warehouse.filter_since, lambda row: row["reading_time"]),
        (dashboard.dashboard_snapshot, lambda row: row["reading_time"]),
        (dashboard.reading_history, lambda row: time_at(0) - row["reading_time"]),
        (dashboard.country_options, lambda row: row["country"]),
    ],
)
def test_report_has_expected_sort_order(spark, data_root, plan, order):
    sort_keys = [
        order(row)
        for row in plan(spark, str(data_root / "sf0.01")).toArrow().to_pylist()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_rollup_refresh_includes_late_arrivals_and_is_idempotent(spark, store, output):
    readings_table = store.table(READINGS)
    rollup_table = output.keyed_table(rollup.DAILY_ROLLUP)
    readings_table.append(make_readings(spark, {1: [(0, 10), (24, 20)], 2: [(0, 1)]}))
    rollup.build_rollup(rollup_table, readings_table.read())
    new_readings_df = make_readings(
        spark, {1: [(1, 13), (2, None), (48, 30)]}, first_id=10
    )
    readings_table.append(new_readings_df)
    for _ in range(2):
        assert rollup.refresh_rollup(rollup_table, readings_table, new_readings_df) == 2
        assert collect_rows(
            rollup_table.read().orderBy("location_id", "date").drop("date")
        ) == [
            (1, 3, 11.5, 10, 13),
            (1, 1, 20, 20, 20),
            (1, 1, 30, 30, 30),
            (2, 1, 1, 1, 1),
        ]


def test_resample_hourly_interpolates_only_gaps_up_to_three_hours(spark):
    series = [
        (-0.5, 0, 50),
        (0.5, 2, None),
        (1, None, 80),
        (3.5, 8, None),
        (6.5001, 1, 10),
    ]
    resampled_df = resample_hourly(
        make_readings(spark, {1: series, 2: [(0.1, 5), (0.9, 5)]})
    )
    assert collect_by_key(
        resampled_df, "grid_time", "temperature_c", "humidity_percent"
    ) == {
        time_at(0): (1, 60),
        time_at(1): (3, 80),
        time_at(2): (5, None),
        time_at(3): (7, None),
        **dict.fromkeys([time_at(4), time_at(5), time_at(6)], (None, None)),
    }


def test_resample_hourly_uses_at_most_seven_aggregates_and_scales_partitions_with_input(
    spark,
):
    columns = {
        "location_id": F.col("id") % 1000,
        "reading_time": F.timestamp_seconds("id"),
    }
    measures = {
        name: (F.col("id") % 50).cast(data_type)
        for name, data_type in MEASURE_TYPES.items()
    }
    num_partitions = spark.sparkContext.defaultParallelism + 13
    plan = get_executed_plan(
        resample_hourly(
            spark.range(400_000 * num_partitions).withColumns(columns | measures)
        )
    )
    assert (
        re.search(rf"hashpartitioning\(location_id#\d+L, {num_partitions}\)", plan)
        and plan.count("partial_") <= 7
    )


def test_resample_hourly_is_exact_for_extreme_values_at_hour_boundaries(spark):
    series = [
        (0, -999.9, -(2**31)),
        (1 - 1 / 3.6e9, 999.9, 2**31 - 1),
        (2, 999.9, 2**31 - 1),
    ]
    measures_by_hour = collect_by_key(
        resample_hourly(make_readings(spark, {1: series})),
        "grid_time",
        "temperature_c",
        "humidity_percent",
    )
    assert measures_by_hour == {
        time_at(0): (-999.9, -(2**31)),
        time_at(1): (999.9, 2**31 - 1),
        time_at(2): (999.9, 2**31 - 1),
    }
