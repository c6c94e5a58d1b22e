"""Plans for validating parsed records and auditing table constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs.ingest import QUARANTINED_RECORDS, VALID_RECORDS, quarantine_invalid
from skytally.operators import constraints, validation
from skytally.operators.conforming import conform
from skytally.schemas import (
    LEGACY_READINGS,
    LOCATIONS,
    PARSED_RECORDS,
    READINGS,
    STAGED_READINGS,
)
from skytally.sources.store import Store, create_empty_store


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed records into valid and quarantine tables and return each record's status and errors."""
    output = create_empty_store(spark)
    quarantine_invalid(output, Store(spark, data_dir).read(PARSED_RECORDS))
    quarantined_df = output.read(QUARANTINED_RECORDS).select(
        "record_id", F.lit(False).alias("is_valid"), "errors"
    )
    return quarantined_df.union(
        output.read(VALID_RECORDS).select("record_id", F.lit(True), F.array())
    )


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records that pass all five validation rules."""
    return validation.filter_valid_records(
        Store(spark, data_dir).read(PARSED_RECORDS)
    ).distinct()


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one readable line per validation error, with the field, the invalid value and the reason."""
    return validation.build_error_report(Store(spark, data_dir).read(PARSED_RECORDS))


def check_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose temperature is not between -60 and 60 degrees Celsius."""
    return _report_field_violations(spark, data_dir, "temperature_c")


def check_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose humidity is not between 0 and 100 percent."""
    return _report_field_violations(spark, data_dir, "humidity_percent")


def check_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose wind speed is negative or above 500 km/h."""
    return _report_field_violations(spark, data_dir, "wind_speed_kmh")


def check_future_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose reading time is later than their fetch time."""
    return _report_field_violations(spark, data_dir, "reading_time")


def check_blank_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose location name is null, empty or only whitespace."""
    return _report_field_violations(spark, data_dir, "location_name")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and cast the parsed records to the storage types, flagging those that the store would reject."""
    return conform(Store(spark, data_dir).read(PARSED_RECORDS)).distinct()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the not-null, unique and foreign key constraints on the stored tables and the staged batch."""
    store = Store(spark, data_dir)
    locations = store.read(LOCATIONS)
    return constraints.audit_constraints(
        {
            STAGED_READINGS.name: constraints.build_reading_checks(
                store.read(STAGED_READINGS), locations, "stage_id"
            ),
            READINGS.name: constraints.build_reading_checks(
                store.read(READINGS), locations
            ),
            LEGACY_READINGS.name: constraints.build_legacy_checks(
                store.read(LEGACY_READINGS)
            ),
            LOCATIONS.name: constraints.build_location_checks(locations),
        }
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each key column of the staged readings."""
    return constraints.count_nulls(
        Store(spark, data_dir).read(STAGED_READINGS), "location_id", "reading_time"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate `(location_id, reading_time)` keys in the staged batch."""
    return constraints.find_duplicate_keys(
        Store(spark, data_dir).read(STAGED_READINGS), "location_id", "reading_time"
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids in the staged batch that are missing from the location dimension."""
    store = Store(spark, data_dir)
    return constraints.find_orphan_keys(
        store.read(STAGED_READINGS), "location_id", store.read(LOCATIONS)
    )


def _report_field_violations(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    violations = validation.find_field_violations(
        Store(spark, data_dir).read(PARSED_RECORDS), field
    )
    return violations.select("record_id", field, "reason").distinct()
