"""Test that migrations and repairs are lossless and idempotent."""

import pytest

from skytally.jobs import migrate, repair
from skytally.operators.constraints import ConstraintViolation
from skytally.operators.flatten import with_location
from skytally.schemas import (
    EMBEDDINGS,
    LEGACY_READINGS,
    LOCATIONS,
    POLL_POINTS,
    READINGS,
    STAGED_READINGS,
)
from tests.helpers import (
    time_at,
    collect_by_key,
    make_df,
    make_locations,
    make_readings,
    collect_rows,
    stop_at_publishing,
    values,
)


def make_legacy_df(spark, *entries):
    """Build denormalized legacy readings from `(id, name, latitude, reading_hour, fetched_hour)` tuples."""
    records = (
        dict(
            id=reading_id,
            location_name=name,
            latitude=lat,
            longitude=0,
            reading_time=time_at(reading_hour),
        )
        | dict(fetched_at=None if fetched_hour is None else time_at(fetched_hour))
        for reading_id, name, lat, reading_hour, fetched_hour in entries
    )
    return make_df(spark, LEGACY_READINGS, records)


def test_interrupted_migration_preserves_location_ids_and_all_readings(spark, store):
    legacy_df = make_legacy_df(
        spark,
        (7, "Aldmoor", 2, 0, 1),
        (3, "Aldmoor", 1, 1, None),
        (9, "aldmoor", 5, 0, 1),
    )
    with stop_at_publishing(READINGS.name):
        migrate.normalize_legacy(store, legacy_df)
    locations = collect_rows(store.read(LOCATIONS))
    assert [migrate.normalize_legacy(store, legacy_df) for _ in range(2)] == [3, 0]
    assert collect_rows(store.read(LOCATIONS)) == locations
    joined_df = with_location(store.read(READINGS), store.read(LOCATIONS))
    assert collect_by_key(
        joined_df, "id", "location_name", "country", "latitude", "reading_time"
    ) == {
        7: ("Aldmoor", None, 1, time_at(0)),
        3: ("Aldmoor", None, 1, time_at(1)),
        9: ("aldmoor", None, 5, time_at(0)),
    }


def test_duplicate_location_and_time_fails_migration_before_publishing(spark, store):
    with pytest.raises(ConstraintViolation, match="location_time_unique"):
        migrate.normalize_legacy(
            store,
            make_legacy_df(spark, (1, "Aldmoor", 1, 0, 1), (2, "Aldmoor", 2, 0, 1)),
        )
    assert not store.table(READINGS).exists()


def test_migration_rejects_store_with_potential_id_collisions(spark, store):
    store.table(READINGS).append(make_readings(spark, {1: [(50, 10)]}))
    with pytest.raises(ValueError, match="already holds other readings"):
        migrate.normalize_legacy(store, make_legacy_df(spark, (1, "Aldmoor", 1, 0, 1)))


def test_migration_rejects_wrong_embedding_dimension(spark, store):
    store.table(READINGS).append(make_readings(spark, {1: [(0, 10)]}))
    with pytest.raises(Exception, match="expected a vector of 384 values, got 3"):
        migrate.add_embedding_columns(
            store, make_df(spark, EMBEDDINGS, [dict(id=1, embedding=[1.0] * 3)])
        )
    assert store.read(READINGS).columns == list(READINGS.columns)


def test_backfill_updates_only_null_location_ids(spark, store):
    store.table(LOCATIONS).append(make_locations(spark, "Aldmoor"))
    entries = enumerate(
        [(None, "Aldmoor"), (77, "Aldmoor"), (None, "aldmoor"), (None, None)]
    )
    staged_records = (
        dict(stage_id=stage_id, location_id=location_id, location_name=name)
        for stage_id, (location_id, name) in entries
    )
    store.table(STAGED_READINGS).append(make_df(spark, STAGED_READINGS, staged_records))
    assert [repair.backfill_location_ids(store) for _ in range(2)] == [2, 2]
    backfilled = collect_by_key(
        store.read(STAGED_READINGS), "stage_id", "location_id", "was_filled"
    )
    assert backfilled == {
        0: (1, True),
        1: (77, False),
        2: (None, False),
        3: (None, False),
    }


def test_missing_country_is_filled_only_when_unambiguous(spark, store):
    store.table(LOCATIONS).append(
        make_locations(spark, "agreed", "disputed", "unlisted")
    )
    countries_by_name = {
        "agreed": ["Verland", "Verland", None, "x" * 101],
        "disputed": ["Verland", "verland"],
        "new": ["Verland"],
    }
    records = (
        dict(name=name, country=country)
        for name in countries_by_name
        for country in countries_by_name[name]
    )
    points_df = make_df(spark, POLL_POINTS, records)
    repair.fill_missing_countries(store, points_df)
    repair.fill_missing_countries(
        store, make_df(spark, POLL_POINTS, [dict(name="agreed", country="Other")])
    )
    assert collect_by_key(store.read(LOCATIONS), "name", "country") == {
        "agreed": "Verland",
        "disputed": None,
        "unlisted": None,
    }


def test_timezone_repair_is_idempotent_and_drops_shifted_duplicates(spark, store):
    entries = [
        (1, "a", 0, 8, 1),
        (2, "a", 0, 1, 2),
        (3, "a", 0, 15, 2),
        (4, "b", 0, 8, 1),
        (5, "b", 0, 30, None),
    ]
    store.table(LEGACY_READINGS).append(make_legacy_df(spark, *entries))
    assert [repair.repair_timezone_shift(store) for _ in range(2)] == [1, 0]
    assert collect_by_key(
        store.read(LEGACY_READINGS), "id", "reading_time", "repaired"
    ) == {
        2: (time_at(1), False),
        3: (time_at(8), True),
        4: (time_at(1), True),
        5: (time_at(30), False),
    }
    assert values(store.read(repair.DROPPED_LEGACY_READINGS), "id") == [1]
