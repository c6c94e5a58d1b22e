"""Denormalise readings by joining them to the location dimension.

The dimension grows with the data, so no broadcast hint is used. Spark broadcasts it while it is below the session's
auto-broadcast threshold, and otherwise uses a sort-merge join and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.schemas import WAREHOUSE


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Join on `location_id` to add `location_name` and the other location attributes."""
    return df.join(
        locations.withColumnsRenamed({"id": "location_id", "name": "location_name"}),
        "location_id",
    )


def flatten(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Denormalise readings into the nine warehouse columns, keeping their stored data types."""
    return with_location(readings, locations).select(*WAREHOUSE.columns)


def warehouse_rows(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Flatten readings and cast them to the warehouse schema."""
    flattened = flatten(readings, locations)
    return flattened.select(
        [F.col(name).cast(data_type) for name, data_type in WAREHOUSE.columns.items()]
    )
