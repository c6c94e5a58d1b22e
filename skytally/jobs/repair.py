"""One-off repairs of stored tables. Each is idempotent and publishes a new table version."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import to_micros
from skytally.jobs.insert import append_unseen
from skytally.operators.frames import add_missing_columns
from skytally.operators.locations import fill_countries, fill_location_ids
from skytally.schemas import LEGACY_READINGS, LOCATIONS, STAGED_READINGS, TableSpec
from skytally.sources.store import Store

log = logging.getLogger(__name__)

FILLED_STAGED_READINGS = STAGED_READINGS.with_columns(was_filled="boolean")
REPAIRED_LEGACY_READINGS = LEGACY_READINGS.with_columns(repaired="boolean")
DROPPED_LEGACY_READINGS = TableSpec("dropped_legacy_readings", LEGACY_READINGS.columns)


def backfill_location_ids(store: Store) -> int:
    """Backfill null location ids in the staged rows by location name, and return the number still unmatched."""
    store.table(FILLED_STAGED_READINGS).replace(
        fill_location_ids(store.read(STAGED_READINGS), store.read(LOCATIONS))
    )
    unmatched_count = store.read(STAGED_READINGS, F.col("location_id").isNull()).count()
    if unmatched_count:
        log.warning(
            "%d staged rows still lack a location id and cannot be inserted",
            unmatched_count,
        )
    return unmatched_count


def fill_missing_countries(store: Store, points: DataFrame) -> None:
    """Use the polling list to backfill countries left null by the migration. Readings do not need to be rewritten."""
    store.table(LOCATIONS).replace(fill_countries(store.read(LOCATIONS), points))


def repair_timezone_shift(store: Store, shift: timedelta = timedelta(hours=7)) -> int:
    """Shift back legacy readings whose local time was stored as UTC, and return the number of duplicates dropped.

    Affected rows have a `reading_time` later than `fetched_at`. If a correct copy also exists, the shifted one is moved
    to `dropped_legacy_readings`. The persisted `repaired` flag prevents a rerun from shifting a row twice.
    """
    legacy = add_missing_columns(
        store.read(LEGACY_READINGS), {"repaired": "boolean"}
    ).fillna({"repaired": False})
    is_shifted = (F.col("reading_time") > F.col("fetched_at")).eqNullSafe(
        True
    ) & ~F.col("repaired")
    true_time = F.timestamp_micros(F.unix_micros("reading_time") - to_micros(shift))

    valid = legacy.filter(~is_shifted)
    shifted = legacy.filter(is_shifted).withColumn("true_time", true_time)
    existing_keys = valid.select(
        "location_name", F.col("reading_time").alias("true_time")
    )
    dropped_table = store.table(DROPPED_LEGACY_READINGS)
    dropped_count = append_unseen(
        dropped_table,
        shifted.join(existing_keys, ["location_name", "true_time"], "left_semi"),
        "id",
    )

    to_repair = shifted.join(dropped_table.read(), "id", "left_anti")
    repaired = to_repair.withColumns(
        {"reading_time": true_time, "repaired": F.lit(True)}
    )
    store.table(REPAIRED_LEGACY_READINGS).replace(
        valid.unionByName(repaired.drop("true_time"))
    )
    return dropped_count
