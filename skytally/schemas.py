"""Explicit schemas for the shared tables. Types are never inferred from data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.times import utc_date

NAME_LENGTH = 100
EMBEDDING_DIMENSION = 384
COORDINATE_TYPE = "decimal(9,6)"

MEASURE_TYPES = {
    "temperature_c": "decimal(4,1)",
    "humidity_percent": "int",
    "wind_speed_kmh": "decimal(4,1)",
}
MEASURES = tuple(MEASURE_TYPES)
EMBEDDING_COLUMNS = {"weather_description": "string", "embedding": "array<float>"}


@dataclass(frozen=True)
class DerivedColumn:
    """A computed column stored only for partition pruning or data skipping."""

    data_type: str
    expression: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and SQL types, constraints and storage layout.

    `serial` names the monotonically increasing id column. When `gathered` is true, rows are shuffled by table
    partition before writing, which produces fewer, larger files.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    derived: Mapping[str, DerivedColumn] = field(default_factory=dict)
    partitioned_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    gathered: bool = True
    day_of: str | None = None
    serial: str | None = None

    def named(self, name: str) -> "TableSpec":
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})

    def by_day_of(self, timestamp_column: str) -> "TableSpec":
        """Return a copy of this spec partitioned by `day`, the UTC date of `timestamp_column`."""
        day = DerivedColumn("date", lambda: utc_date(timestamp_column))
        return replace(
            self,
            derived={**self.derived, "day": day},
            partitioned_by="day",
            day_of=timestamp_column,
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


POLL_POINTS = TableSpec(
    "poll_points",
    {"name": "string", "country": "string", "lat": "double", "lon": "double"},
)

RESPONSES = TableSpec(
    "api_responses",
    {
        "request_id": "bigint",
        "attempt": "int",
        "run_time": "timestamp",
        "location_name": "string",
        "country": "string",
        "transport_error": "string",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
    required=("request_id", "attempt", "run_time", "fetched_at"),
    serial="request_id",
).by_day_of("run_time")

PARSED_RECORDS = TableSpec(
    "parsed_records",
    {
        "record_id": "bigint",
        "location_name": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
        "reading_time": "timestamp",
        **dict.fromkeys(MEASURES, "double"),
        "fetched_at": "timestamp",
    },
    required=("record_id", "fetched_at"),
)

STAGED_READINGS = TableSpec(
    "staged_readings",
    {
        "stage_id": "bigint",
        "location_id": "bigint",
        "location_name": "string",
        "reading_time": "timestamp",
        **MEASURE_TYPES,
        "fetched_at": "timestamp",
    },
    required=("stage_id",),
)

LEGACY_READINGS = TableSpec(
    "legacy_readings",
    {
        "id": "bigint",
        "location_name": "string",
        "latitude": COORDINATE_TYPE,
        "longitude": COORDINATE_TYPE,
        "reading_time": "timestamp",
        **MEASURE_TYPES,
        "fetched_at": "timestamp",
    },
    required=("id", "location_name", "latitude", "longitude", "reading_time"),
    sorted_by=("location_name", "reading_time"),
).by_day_of("reading_time")

LOCATIONS = TableSpec(
    "locations",
    {
        "id": "bigint",
        "name": "string",
        "country": "string",
        "latitude": COORDINATE_TYPE,
        "longitude": COORDINATE_TYPE,
    },
    required=("id", "name", "latitude", "longitude"),
    serial="id",
)

READINGS = TableSpec(
    "weather_readings",
    {
        "id": "bigint",
        "location_id": "bigint",
        "reading_time": "timestamp",
        **MEASURE_TYPES,
        "fetched_at": "timestamp",
    },
    required=("id", "location_id", "reading_time"),
    sorted_by=("location_id", "reading_time"),
    serial="id",
).by_day_of("reading_time")

WAREHOUSE = TableSpec(
    "warehouse_readings",
    {
        "location_name": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
        "reading_time": "timestamp",
        "temperature_c": "double",
        "humidity_percent": "bigint",
        "wind_speed_kmh": "double",
        "fetched_at": "timestamp",
    },
    sorted_by=("location_name", "reading_time"),
).by_day_of("reading_time")

# The few null embeddings get their own partition: backfills rewrite only those rows and find them without decoding vectors.
EMBEDDINGS = TableSpec(
    "reading_embeddings",
    {"id": "bigint", **EMBEDDING_COLUMNS},
    required=("id",),
    derived={
        "has_vector": DerivedColumn("boolean", lambda: F.col("embedding").isNotNull())
    },
    partitioned_by="has_vector",
    gathered=False,
)

SEARCH_PHRASES = TableSpec(
    "search_phrases", {"phrase_id": "bigint", "phrase": "string"}
)

SHARED_TABLES = (
    *(POLL_POINTS, RESPONSES, PARSED_RECORDS, STAGED_READINGS, LEGACY_READINGS),
    *(LOCATIONS, READINGS, WAREHOUSE, EMBEDDINGS, SEARCH_PHRASES),
)
