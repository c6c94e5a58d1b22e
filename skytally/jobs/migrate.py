"""Schema migrations: normalize the flat table into dimension and fact tables, and add the embedding columns."""

from pyspark.sql import DataFrame

from skytally.jobs.insert import add_locations
from skytally.operators.constraints import (
    enforce_constraints,
    build_location_checks,
    build_reading_checks,
)
from skytally.operators.embeddings import attach
from skytally.operators.locations import fill_location_ids, legacy_locations
from skytally.schemas import EMBEDDING_COLUMNS, LOCATIONS, READINGS
from skytally.sources.store import Store

EMBEDDED_READINGS = READINGS.with_columns(**EMBEDDING_COLUMNS)


def normalize_legacy(store: Store, legacy: DataFrame) -> int:
    """Split the flat table into the store's dimension and fact tables, and return the number of readings written.

    Reading ids are preserved, so the store must contain no other readings. The fact table is published only if all
    constraints pass, and the flat table is never modified. A rerun reuses the existing locations and their ids.
    """
    add_locations(store, legacy_locations(legacy))
    locations = store.read(LOCATIONS)
    table = store.table(READINGS)
    facts = fill_location_ids(legacy, locations).select(*READINGS.columns)
    if table.exists() and not table.read().isEmpty():
        if facts.subtract(table.read().select(facts.columns)).isEmpty():
            return 0
        raise ValueError(
            f"{table.path} already holds other readings; migrate into a store without any"
        )

    def audit(written: DataFrame) -> None:
        enforce_constraints(
            {
                LOCATIONS.name: build_location_checks(locations),
                READINGS.name: build_reading_checks(written, locations),
            }
        )

    return table.append(facts, audit=audit)


def add_embedding_columns(store: Store, embeddings: DataFrame) -> int:
    """Publish a new version of the readings table that includes each reading's text and embedding."""
    return store.table(EMBEDDED_READINGS).replace(
        attach(store.read(READINGS), embeddings)
    )
