"""Plans for loading, reconciling and reporting on the denormalized warehouse table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import instant
from skytally.jobs import correct, daily, sync
from skytally.operators import warehouse_reports
from skytally.operators.flatten import flatten
from skytally.operators.frames import add_missing_columns
from skytally.operators.reconciling import WAREHOUSE_KEY, has_key, with_findings
from skytally.schemas import (
    LEGACY_READINGS,
    LOCATIONS,
    READINGS,
    RESPONSES,
    STAGED_READINGS,
    WAREHOUSE,
)
from skytally.sources.store import Store, create_empty_store

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its location attributes."""
    store = Store(spark, data_dir)
    return flatten(store.read(READINGS), store.read(LOCATIONS))


def filter_since(
    spark: SparkSession, data_dir: str, since: datetime | None = NEW_YEAR
) -> DataFrame:
    """Return the denormalized readings strictly after `since`, oldest first."""
    store = Store(spark, data_dir)
    return flatten(store.read_after(READINGS, since), store.read(LOCATIONS)).orderBy(
        "reading_time"
    )


def warehouse_scan(
    spark: SparkSession, data_dir: str, table: str = WAREHOUSE.name
) -> DataFrame:
    """Read the given warehouse table using its declared schema."""
    return Store(spark, data_dir).read(WAREHOUSE.named(table))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading time in the warehouse and the number of stored readings after it."""
    store = Store(spark, data_dir)
    max_reading_time = sync.high_water_mark(store.table(WAREHOUSE))
    new_df = store.read_after(READINGS, max_reading_time)
    return new_df.agg(
        F.lit(max_reading_time).cast("timestamp").alias("mark"),
        F.count("*").alias("pending_readings"),
    )


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy readings to the warehouse as is. Their all-null `country` column keeps its string type."""
    store = Store(spark, data_dir).working_copy()
    store.table(WAREHOUSE).append(
        add_missing_columns(store.read(LEGACY_READINGS), WAREHOUSE.columns)
    )
    return store.read(WAREHOUSE)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings newer than the warehouse's high-water mark and return the updated table."""
    store = Store(spark, data_dir).working_copy()
    sync.sync(store, store.table(WAREHOUSE))
    return store.read(WAREHOUSE)


def sync_with_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sync with a lookback window to pick up late-arriving readings that earlier loads missed."""
    store = Store(spark, data_dir).working_copy()
    sync.sync(store, store.table(WAREHOUSE), lookback)
    return store.read(WAREHOUSE)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load by syncing the store into a warehouse table that does not exist yet."""
    warehouse = create_empty_store(spark).table(WAREHOUSE)
    sync.sync(Store(spark, data_dir), warehouse)
    return warehouse.read()


def sync_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that differ between store and warehouse, including late arrivals that no sync will load."""
    store = Store(spark, data_dir)
    return sync.reconcile(store, store.table(WAREHOUSE))


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all stored readings into the warehouse and return each warehouse row with its merge action."""
    store = Store(spark, data_dir).working_copy()
    findings = sync.merge(store, store.table(WAREHOUSE), reports=store)
    action = (
        F.when(F.col("finding").isNull(), "unchanged")
        .when(F.col("finding") == "extra", "unmatched")
        .when(F.col("warehouse_rows") == 0, "inserted")
        .otherwise("replaced")
    )
    keyed_df = with_findings(store.read(WAREHOUSE, has_key()), findings)
    null_key_df = store.read(WAREHOUSE, ~has_key()).withColumn(
        "action", F.lit("unmatched")
    )
    return null_key_df.unionByName(
        keyed_df.select(*WAREHOUSE.columns, action.alias("action"))
    )


def sync_corrections(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2026, 1, 13, 12, tzinfo=UTC),
) -> DataFrame:
    """Load a new warehouse, apply the staged rows as corrections in two batches split at `cut`, and return it."""
    store = Store(spark, data_dir).working_copy()
    output = create_empty_store(spark)
    sync.sync(store, output.table(WAREHOUSE))
    warehouse = output.table(correct.CORRECTED_WAREHOUSE)
    is_before_cutoff = F.col("fetched_at") < instant(cut)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        correct.apply_corrections(
            store, warehouse, store.read(STAGED_READINGS, batch_filter)
        )
    return warehouse.read().drop("correction_id")


def warehouse_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse by location and time and return its rows with the original row count per key."""
    store = Store(spark, data_dir).working_copy()
    duplicate_counts = sync.deduplicate(store.table(WAREHOUSE), reports=store)
    deduplicated_df = store.read(WAREHOUSE).join(
        duplicate_counts, WAREHOUSE_KEY, "left"
    )
    return deduplicated_df.select(*WAREHOUSE.columns, "copies").fillna(1, "copies")


def ingest_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest the raw responses, sync the warehouse, and report its daily means."""
    store = Store(spark, data_dir).working_copy()
    return daily.ingest_sync_report(
        store, store.table(WAREHOUSE), store.read(RESPONSES)
    )


def daily_avg_temp(
    spark: SparkSession, data_dir: str, table: str = WAREHOUSE.name
) -> DataFrame:
    """Compute the daily mean temperature per location from the warehouse, newest day first."""
    daily_means = warehouse_reports.compute_daily_means(
        warehouse_scan(spark, data_dir, table)
    )
    return daily_means.drop("reading_count").orderBy(F.desc_nulls_last("date"))


def weekly_averages(
    spark: SparkSession, data_dir: str, table: str = WAREHOUSE.name
) -> DataFrame:
    """Compute the weekly mean temperature and humidity per location from the warehouse. Weeks start on Sunday."""
    return warehouse_reports.compute_weekly_means(
        warehouse_scan(spark, data_dir, table)
    )


def approx_median_temp(
    spark: SparkSession, data_dir: str, table: str = WAREHOUSE.name
) -> DataFrame:
    """Compute the approximate median temperature per location from the warehouse."""
    return warehouse_reports.approx_medians(warehouse_scan(spark, data_dir, table))


def approx_reporting_locations(
    spark: SparkSession, data_dir: str, table: str = WAREHOUSE.name
) -> DataFrame:
    """Compute the approximate distinct count of reporting locations per country and week, with totals."""
    return warehouse_reports.approx_reporting_locations(
        warehouse_scan(spark, data_dir, table)
    )
