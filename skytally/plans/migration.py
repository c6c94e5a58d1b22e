"""Plans for schema migrations and one-off data repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs import migrate, repair
from skytally.jobs.insert import add_locations
from skytally.operators import locations
from skytally.operators.flatten import with_location
from skytally.operators.frames import add_missing_columns
from skytally.schemas import (
    EMBEDDINGS,
    LEGACY_READINGS,
    LOCATIONS,
    POLL_POINTS,
    READINGS,
    STAGED_READINGS,
    WAREHOUSE,
)
from skytally.sources.store import Store, create_empty_store


def normalize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the flat legacy table into new dimension and fact tables and return their join."""
    store = create_empty_store(spark)
    migrate.normalize_legacy(store, Store(spark, data_dir).read(LEGACY_READINGS))
    return with_location(store.read(READINGS), store.read(LOCATIONS)).select(
        "id", "location_id", *WAREHOUSE.columns
    )


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the legacy table's locations into the dimension, skipping those that already exist."""
    store = Store(spark, data_dir).working_copy()
    add_locations(store, locations.legacy_locations(store.read(LEGACY_READINGS)))
    return store.table(LOCATIONS).read_marking_appended("created")


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coordinate drift per legacy location, before the migration reduces each name to one coordinate pair."""
    return locations.coordinate_drift(Store(spark, data_dir).read(LEGACY_READINGS))


def evolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy rows to the latest schema: location id where known, null embedding, no location attributes."""
    store = Store(spark, data_dir)
    target_columns = migrate.EMBEDDED_READINGS.columns
    readings = locations.fill_location_ids(
        store.read(LEGACY_READINGS), store.read(LOCATIONS)
    )
    return add_missing_columns(readings, target_columns).select(*target_columns)


def migrate_embedding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the readings table with description and embedding columns, populated from the existing embeddings."""
    store = Store(spark, data_dir).working_copy()
    migrate.add_embedding_columns(store, store.read(EMBEDDINGS))
    return store.read(READINGS)


def backfill_location_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing location ids in the staged batch by looking up the location name."""
    store = Store(spark, data_dir).working_copy()
    repair.backfill_location_ids(store)
    return store.read(STAGED_READINGS)


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null countries in the location dimension from the polling catalog."""
    store = Store(spark, data_dir).working_copy()
    before_df = store.read(LOCATIONS).select(
        "id", F.isnull("country").alias("was_missing")
    )
    repair.fill_missing_countries(store, store.read(POLL_POINTS))
    was_filled = F.col("was_missing") & F.col("country").isNotNull()
    return (
        store.read(LOCATIONS)
        .join(before_df, "id")
        .select(*LOCATIONS.columns, was_filled.alias("was_filled"))
    )


def repair_timezone_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct legacy reading timestamps that were stored seven hours ahead, without creating duplicates."""
    store = Store(spark, data_dir).working_copy()
    repair.repair_timezone_shift(store)
    return store.read(LEGACY_READINGS)
