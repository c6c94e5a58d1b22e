"""Tests for reading ingestion: the first write wins, and reruns or interruptions do not create duplicates."""

from decimal import Decimal

import pytest
from skytally.jobs.daily import ingest_sync_report
from skytally.operators.flatten import flatten
from skytally.plans import loading, migration
from skytally.schemas import LOCATIONS, READINGS
from skytally.sources.store import Store
from tests.helpers import (
    time_at,
    make_response_body,
    collect_by_key,
    make_locations,
    make_readings,
    make_response,
    values,
)

RUN_RESPONSES = [
    make_response(1, "Aldmoor", make_response_body("2026-01-05T00:00", temperature=1)),
    make_response(
        2,
        "Aldmoor",
        make_response_body(
            "2026-01-05T01:00", temperature=27.95, humidity=70.5, latitude=None
        ),
        country="Other",
    ),
    make_response(
        3, "Aldmoor", make_response_body("2026-01-05T01:00+07:00", temperature=3)
    ),
    make_response(
        4,
        "Brackwell",
        make_response_body("2026-01-05T00:00", latitude="north"),
        country="x" * 101,
    ),
    make_response(
        5,
        "Brackwell",
        make_response_body("2026-01-05T01:00", temperature=5, latitude=-23.5505),
        country="Verland",
    ),
    make_response(
        6,
        "Brackwell",
        make_response_body("2026-01-05T02:00", temperature=None, latitude=1000),
    ),
    make_response(
        7, "Corrin", make_response_body("2026-01-06T00:00", temperature=60.04)
    ),
    make_response(8, "Corrin", make_response_body()[:20]),
    make_response(9, "Corrin", make_response_body(time="junk")),
]
EXPECTED_STORED_ROWS = {
    ("Aldmoor", None, 1, time_at(0), 10, None),
    ("Aldmoor", None, 1, time_at(1), 28, 70),
    ("Brackwell", "Verland", Decimal("-23.5505"), time_at(1), 5, 50),
    ("Brackwell", "Verland", Decimal("-23.5505"), time_at(2), None, 50),
}


@pytest.fixture
def stocked(spark, store):
    store.table(LOCATIONS).append(make_locations(spark, "Aldmoor"))
    store.table(READINGS).append(make_readings(spark, {1: [(0, 10)]}, first_id=500))
    return store


@pytest.mark.parametrize(
    ("plan", "spec", "key"),
    [
        (loading.ingest_readings, READINGS, ["location_id", "reading_time"]),
        (loading.insert_ignore, READINGS, ["location_id", "reading_time"]),
        (loading.get_or_create_locations, LOCATIONS, ["name"]),
        (migration.extract_locations, LOCATIONS, ["name"]),
    ],
)
def test_existing_ids_are_preserved_and_new_ids_are_unique_and_higher(
    spark, data_root, plan, spec, key
):
    data_dir = str(data_root / "sf0.01")
    before = collect_by_key(Store(spark, data_dir).read(spec), "id", *key)
    after = collect_by_key(plan(spark, data_dir), "id", *key)
    assert before.items() < after.items()
    assert min(after.keys() - before.keys()) > max(before)
