"""Plans for loading readings into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs import insert, setup
from skytally.jobs.ingest import REJECTED_RESPONSES, ingest
from skytally.operators import keys, screening
from skytally.operators.flatten import with_location
from skytally.operators.frames import repartition_small_scan
from skytally.schemas import (
    LOCATIONS,
    PARSED_RECORDS,
    READINGS,
    RESPONSES,
    STAGED_READINGS,
    WAREHOUSE,
)
from skytally.sources.files import checkpoint
from skytally.sources.store import Store, create_empty_store


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the tables in an empty store, rerun table creation, and describe the stored columns."""
    store = create_empty_store(spark)
    setup.create_tables(store)
    setup.load_tables(store, Store(spark, data_dir))
    setup.create_tables(store)
    return setup.describe_tables(store)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw responses and return all stored readings joined to their locations."""
    store = Store(spark, data_dir).working_copy()
    ingest(store, store.read(RESPONSES))
    return with_location(store.read(READINGS), store.read(LOCATIONS)).select(
        "id", "location_id", *WAREHOUSE.columns
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw responses and return the rejected ones with all of their rejection reasons."""
    store = Store(spark, data_dir).working_copy()
    ingest(store, store.read(RESPONSES))
    return store.read(REJECTED_RESPONSES)


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each raw response: saved, or the stage at which it fails."""
    store = Store(spark, data_dir)
    screened_df = checkpoint(
        screening.screen(repartition_small_scan(store.read(RESPONSES)))
    )
    outcomes = screening.admit_known_locations(screened_df, store.read(LOCATIONS))
    return outcomes.select(
        "request_id", "attempt", "run_time", "location_name", "outcome"
    )


def get_or_create_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from the parsed records and return the dimension with a record count per name."""
    store = Store(spark, data_dir).working_copy()
    records = store.read(PARSED_RECORDS)
    insert.register_locations(store, records)
    by_name = records.groupBy(F.col("location_name").alias("name"))
    counts = by_name.agg(F.count_distinct("record_id").alias("record_count"))
    dimension = store.table(LOCATIONS).read_marking_appended("created")
    return (
        dimension.join(counts, "name", "left")
        .select(*dimension.columns, "record_count")
        .fillna(0, "record_count")
    )


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged batch, skipping rows that already exist, and return the updated readings table."""
    store = Store(spark, data_dir).working_copy()
    insert.insert_staged(store, store.read(STAGED_READINGS))
    return store.table(READINGS).read_marking_appended("inserted")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged row a new reading id greater than the highest stored id."""
    store = Store(spark, data_dir)
    staged_df = store.read(STAGED_READINGS).distinct()
    return keys.assign_ids(
        staged_df, ["stage_id"], after=store.table(READINGS).highest_id()
    )
