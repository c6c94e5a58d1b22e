"""Build and incrementally refresh a rollup table of daily statistics."""

from pyspark.sql import DataFrame

from skytally.functions.times import utc_date
from skytally.operators.trends import daily_stats
from skytally.schemas import TableSpec
from skytally.sources.parts import collect_distinct_days
from skytally.sources.tables import KeyedTable, Table

DAILY_ROLLUP = TableSpec(
    "daily_rollup",
    {
        "location_id": "bigint",
        "date": "date",
        "reading_count": "bigint",
        "avg_temp": "double",
        "min_temp": "decimal(4,1)",
        "max_temp": "decimal(4,1)",
    },
    key=("location_id", "date"),
    partitioned_by="date",
)


def build_rollup(rollup: KeyedTable, readings: DataFrame) -> int:
    """Aggregate the readings by location and day, and upsert the results."""
    return rollup.upsert(daily_stats(readings))


def refresh_rollup(rollup: KeyedTable, readings: Table, new_readings: DataFrame) -> int:
    """Upsert the rollup rows affected by newly stored readings, including late arrivals, and return the row count.

    Affected days are recomputed from their stored partitions, so replaying a batch does not double-count.
    """
    affected_keys = new_readings.select(
        "location_id", utc_date("reading_time").alias("date")
    ).distinct()
    stats = daily_stats(
        readings.read(collect_distinct_days(new_readings, "reading_time"))
    )
    return rollup.upsert(stats.join(affected_keys, ["location_id", "date"]))
