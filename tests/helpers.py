"""Test data builders and assertion helpers. All locations, readings and API responses in the tests are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schemas import LOCATIONS, READINGS, TableSpec, to_ddl
from skytally.sources.files import FileSystem

START = datetime(2026, 1, 5, tzinfo=UTC)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def time_at(hours: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Monday, 5 January 2026."""
    return START + timedelta(hours=hours, **offset)


def make_df(spark: SparkSession, spec: TableSpec, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of `spec`. Columns missing from a record are null."""

    def cast_value(value, data_type: str):
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        return float(value) if value is not None and data_type == "double" else value

    data = [
        {name: cast_value(value, spec.columns[name]) for name, value in record.items()}
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            data, to_arrow_schema(StructType.fromDDL(to_ddl(spec.columns)))
        )
    )


def make_readings(
    spark: SparkSession, series: dict[int, Iterable[tuple]], first_id: int = 1
) -> DataFrame:
    """Build readings from `{location_id: [(hours, temperature, humidity, wind), ...]}`; trailing measures are optional."""
    rows = [
        (location_id, *entry)
        for location_id, entries in series.items()
        for entry in entries
    ]
    columns = (
        "id",
        "location_id",
        "reading_time",
        "temperature_c",
        "humidity_percent",
        "wind_speed_kmh",
    )
    indexed = enumerate(rows, start=first_id)
    records = (
        dict(zip(columns, (n, loc_id, time_at(hours), *measures)))
        for n, (loc_id, hours, *measures) in indexed
    )
    return make_df(spark, READINGS, records)


def make_locations(
    spark: SparkSession, *names: str, country: str | None = None
) -> DataFrame:
    """Build locations with sequential IDs starting at 1."""
    records = (
        dict(id=n, name=name, country=country, latitude=n, longitude=n)
        for n, name in enumerate(names, start=1)
    )
    return make_df(spark, LOCATIONS, records)


def make_response_body(
    time="2026-01-05T00:00",
    temperature=20.0,
    humidity=50,
    wind=10.0,
    latitude=1.5,
    longitude=2.5,
) -> str:
    current = {
        "time": time,
        "temperature_2m": temperature,
        "relative_humidity_2m": humidity,
        "wind_speed_10m": wind,
    }
    return json.dumps(
        {"latitude": latitude, "longitude": longitude, "current": current}
    )


def make_response(
    request_id: int,
    name: str | None = "Aldmoor",
    body: str | None = make_response_body(),
    **overrides,
) -> dict:
    """Build a raw API response record. Higher request IDs have later fetch times."""
    metadata = dict(
        request_id=request_id,
        attempt=1,
        run_time=time_at(12),
        fetched_at=time_at(12, seconds=request_id),
    )
    return metadata | dict(location_name=name, http_status=200, body=body) | overrides


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as timezone-aware datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect columns into a dict by `key`, which must be unique. Values are tuples, or scalars for a single column."""
    rows = collect_rows(df, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal, ignoring order. Floats may differ by `tolerance`, and NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at_publishing(table: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before the block publishes rows to `table`, or just after if `after` is set."""
    original_publish = FileSystem.publish

    def publish_with_crash(fs: FileSystem, staging_path: str, target_path: str) -> None:
        should_crash = f"/{table}/" in target_path and any(
            Path(staging_path.removeprefix("file:")).rglob("*.parquet")
        )
        if after or not should_crash:
            original_publish(fs, staging_path, target_path)
        if should_crash:
            raise SimulatedCrash(f"stopped at {table}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"stopped at {table}"
    ):
        patch.setattr(FileSystem, "publish", publish_with_crash)
        yield


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    def to_canonical_str(value) -> str:
        if isinstance(value, float | int | Decimal):
            return f"{round(float(value), 7) + 0.0:.7f}"
        return str(
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [to_canonical_str(value) for value in row]
