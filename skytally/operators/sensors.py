"""Detect sensor faults: sudden jumps, isolated spikes and stuck values."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.flatten import with_location
from skytally.operators.keys import top_n_per_key
from skytally.operators.sequences import find_constant_runs, with_lag_and_lead

JUMP_THRESHOLD_DEGREES = Decimal("5.0")
_DELTA_COLUMN = "temp_diff_from_previous_reading"


def reading_deltas(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the signed temperature change since the location's previous reading; null if either value is null."""
    return _join_delta_locations(_with_temperature_delta(readings), locations)


def find_top_jumps(
    readings: DataFrame,
    locations: DataFrame,
    limit: int = 10,
    unknown_first: bool = False,
) -> DataFrame:
    """Return the largest absolute temperature changes. `unknown_first` sorts nulls first, as many databases do."""
    magnitude_desc = (
        F.abs(_DELTA_COLUMN).desc_nulls_first()
        if unknown_first
        else F.abs(_DELTA_COLUMN).desc_nulls_last()
    )
    # Names only break ties between locations, so take the top rows per location before joining the names.
    candidates = top_n_per_key(
        _with_temperature_delta(readings),
        ["location_id"],
        [magnitude_desc, "reading_time"],
        limit,
    )
    return (
        _join_delta_locations(candidates, locations)
        .orderBy(magnitude_desc, "location_name", "reading_time")
        .limit(limit)
    )


def find_spikes(
    readings: DataFrame,
    locations: DataFrame,
    threshold: Decimal = JUMP_THRESHOLD_DEGREES,
) -> DataFrame:
    """Find temperatures at least `threshold` above, or below, both adjacent non-null temperatures."""
    non_null = readings.select(
        "id", "location_id", "reading_time", "temperature_c"
    ).filter(F.isnotnull("temperature_c"))
    with_neighbours = with_lag_and_lead(
        non_null, {"previous_temp": "temperature_c"}, {"next_temp": "temperature_c"}
    )
    is_peak = (
        F.col("temperature_c") - F.greatest("previous_temp", "next_temp") >= threshold
    )
    is_dip = F.least("previous_temp", "next_temp") - F.col("temperature_c") >= threshold
    spikes = with_neighbours.dropna(subset=["previous_temp", "next_temp"]).filter(
        is_peak | is_dip
    )
    return with_location(spikes, locations).select(
        "id",
        "location_name",
        "reading_time",
        "temperature_c",
        "previous_temp",
        "next_temp",
    )


def find_stuck_runs(
    readings: DataFrame, locations: DataFrame, min_length: int = 6
) -> DataFrame:
    """Find runs of at least `min_length` consecutive readings with the same temperature."""
    return with_location(
        find_constant_runs(readings, "temperature_c", min_length), locations
    ).select("location_name", "run_start", "run_end", "reading_count", "temperature_c")


def _with_temperature_delta(readings: DataFrame) -> DataFrame:
    lagged = with_lag_and_lead(
        readings.select("location_id", "reading_time", "temperature_c"),
        {"before": "temperature_c"},
    )
    return lagged.withColumn(_DELTA_COLUMN, F.col("temperature_c") - F.col("before"))


def _join_delta_locations(deltas: DataFrame, locations: DataFrame) -> DataFrame:
    return with_location(deltas, locations).select(
        "location_name", "reading_time", "temperature_c", _DELTA_COLUMN
    )
