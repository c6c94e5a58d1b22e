"""Tests for the dashboard snapshot and views."""

from datetime import datetime

import pytest

from skytally.jobs.dashboard import Dashboard
from skytally.operators import views
from skytally.plans.dashboard import LOCAL_TIME_VIEW, local_time_view
from skytally.schemas import LOCATIONS, READINGS
from tests.helpers import (
    time_at,
    collect_by_key,
    make_df,
    get_executed_plan,
    make_readings,
    collect_rows,
    values,
)


@pytest.fixture
def stocked(spark, store):
    locations = [
        ("b", "Verland"),
        ("Z", "Verland"),
        ("é", None),
        ("a", ""),
        ("silent", "Ostrel"),
    ]
    records = (
        dict(zip(LOCATIONS.columns, (location_id, *location, 0, 0)))
        for location_id, location in enumerate(locations)
    )
    store.table(LOCATIONS).append(make_df(spark, LOCATIONS, records))
    readings_by_location = {
        0: [(0, 10, 50), (1, None, 60)],
        1: [(0, 1)],
        2: [(0, 2)],
        3: [(20, 3)],
    }
    store.table(READINGS).append(make_readings(spark, readings_by_location))
    return store


@pytest.mark.parametrize("cache", [False, True])
def test_new_readings_appear_only_after_snapshot_expires(spark, stocked, cache):
    now = [0]
    dashboard = Dashboard(stocked, cache=cache, clock=lambda: now[0])
    cached_df = dashboard.latest()
    stocked.table(READINGS).append(make_readings(spark, {1: [(5, 5)]}, first_id=100))
    now[0] = 299
    assert (
        dashboard.snapshot().count()
        == sum(values(dashboard.overview(), "reading_count"))
        == 5
    )
    assert ("InMemoryTableScan" in get_executed_plan(dashboard.snapshot())) == cache
    assert dashboard.latest() is cached_df and cached_df.storageLevel.useMemory
    now[0] = 300
    assert (
        dashboard.snapshot().count()
        == sum(values(dashboard.latest(), "reading_count"))
        == 6
    )
    dashboard.release()
    assert not cached_df.storageLevel.useMemory


def test_page_shows_selected_location_or_falls_back_to_first_listed(stocked):
    dashboard = Dashboard(stocked)
    page = collect_rows(dashboard.page("Verland", "b").orderBy("section", "position"))
    assert [row[2:] for row in page if row[0] == "summary"] == [
        ("temperature_c", time_at(1), None),
        ("humidity_percent", time_at(1), 60),
        ("wind_speed_kmh", time_at(1), None),
        ("reading_count", time_at(1), 2),
    ]
    assert [row[1:] for row in page if row[0] == "temperature_c"] == [
        (1, "b", time_at(0), 10),
        (2, "b", time_at(1), None),
    ]
    assert values(
        dashboard.page("Verland", "a").filter("section = 'temperature_c'"), "label"
    ) == ["Z"]
    assert set(values(dashboard.page("Ostrel"), "section")) == {"countries"}


def test_snapshot_views_return_expected_rows(stocked):
    dashboard = Dashboard(stocked)
    assert collect_rows(dashboard.countries()) == [("", 1), ("Verland", 2)]
    assert collect_rows(dashboard.locations()) == [
        ("Z", 1),
        ("a", 2),
        ("b", 3),
        ("é", 4),
    ]
    assert collect_rows(dashboard.locations("Verland")) == [("Z", 1), ("b", 2)]
    assert collect_by_key(
        dashboard.latest(), "location_name", "temperature_c", "reading_count"
    )["b"] == (None, 2)
    assert values(dashboard.series("b"), "value") == [50, 60, 10, None, None, None]
    assert values(dashboard.history("b", "Verland"), "reading_time") == [
        time_at(1),
        time_at(0),
    ]


def test_country_filter_is_optional(stocked):
    tables = stocked.read(READINGS), stocked.read(LOCATIONS)
    filter_args = [("é", None), ("é", "Verland"), ("b", "Verland"), ("B", None)]
    assert [
        views.get_location_history(*tables, *args).count() for args in filter_args
    ] == [1, 0, 2, 0]


def test_local_time_view_is_queryable_by_name(spark, stocked):
    local_time_view(spark, stocked.root)
    result_df = spark.sql(
        f"SELECT reading_time, local_time FROM {LOCAL_TIME_VIEW} WHERE local_date = DATE '2026-01-06'"
    )
    assert collect_rows(result_df) == [(time_at(20), datetime(2026, 1, 6, 3))]
