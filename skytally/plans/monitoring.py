"""Plans for monitoring sensor anomalies, data completeness and ingestion latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs.train import find_cycle_anomalies
from skytally.operators import coverage, sensors
from skytally.operators.flatten import with_location
from skytally.operators.resampling import MAX_INTERPOLATION_GAP, resample_hourly
from skytally.plans.inputs import load_readings_and_locations
from skytally.schemas import MEASURES
from skytally.sources.store import Store


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed temperature change from the previous reading at the same location."""
    return sensors.reading_deltas(*load_readings_and_locations(spark, data_dir))


def top_temp_jumps(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the largest temperature changes between consecutive readings, ranking nulls first."""
    return sensors.find_top_jumps(
        *load_readings_and_locations(spark, data_dir), limit, unknown_first=True
    )


def top_temp_jumps_nulls_last(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the largest temperature changes between consecutive readings, ranking nulls last."""
    return sensors.find_top_jumps(*load_readings_and_locations(spark, data_dir), limit)


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperature spikes at least five degrees from both adjacent readings."""
    return sensors.find_spikes(*load_readings_and_locations(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with the same temperature."""
    return sensors.find_stuck_runs(*load_readings_and_locations(spark, data_dir))


def daily_cycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with the value predicted by its location's daily cycle and flag anomalies."""
    return find_cycle_anomalies(Store(spark, data_dir).working_copy())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 90 minutes in each location's readings."""
    return coverage.find_gaps(*load_readings_and_locations(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing hourly readings per location and day, including days with no readings."""
    return coverage.count_missed_hours(*load_readings_and_locations(spark, data_dir))


def hourly_resample(
    spark: SparkSession, data_dir: str, max_gap: timedelta = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample each location's measures to an hourly grid, interpolating over late or missed runs but not outages."""
    readings, locations = load_readings_and_locations(spark, data_dir)
    return with_location(resample_hourly(readings, max_gap), locations).select(
        "location_name", "grid_time", *MEASURES
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's latency from measurement to fetch, to detect late data and time zone errors."""
    latency_df = coverage.with_latency(
        with_location(*load_readings_and_locations(spark, data_dir))
    )
    return latency_df.select(
        "id", "location_name", "reading_time", "fetched_at", "latency_seconds"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ingestion latency percentiles per country and day."""
    return coverage.compute_latency_percentiles(
        *load_readings_and_locations(spark, data_dir)
    )
