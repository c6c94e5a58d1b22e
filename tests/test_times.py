"""Tests for UTC arithmetic and timestamp parsing."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from skytally.functions import times
from tests.helpers import time_at, collect_by_key, collect_rows, values


def apply_to_timestamps(spark, func, *timestamps):
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "time timestamp"
    )
    return values(df.select(func("time").alias("result")), "result")


def test_utc_date_and_hour_handle_midnight_and_pre_epoch_timestamps(spark):
    timestamps = (
        time_at(0),
        time_at(0, microseconds=-1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    )
    assert apply_to_timestamps(spark, times.utc_date, *timestamps) == [
        date(2026, 1, 5),
        date(2026, 1, 4),
        date(1969, 12, 31),
    ]
    assert apply_to_timestamps(spark, times.utc_hour, *timestamps) == [0, 23, 23]


def test_week_starts_on_sunday_across_year_boundary(spark):
    saturday = datetime(2024, 1, 6, 23, tzinfo=UTC)
    sunday = datetime(2024, 1, 7, tzinfo=UTC)
    assert apply_to_timestamps(spark, times.week_start, saturday, sunday) == [
        date(2023, 12, 31),
        date(2024, 1, 7),
    ]


def test_seconds_between_truncates_towards_zero(spark):
    def seconds_since_start(column):
        return times.seconds_between(times.instant(time_at(0)), column)

    assert apply_to_timestamps(
        spark, seconds_since_start, time_at(seconds=1.9), time_at(seconds=-1.9), None
    ) == [1, -1, None]


def test_to_local_time_preserves_microseconds_and_applies_dst(spark):
    timestamps = time_at(20, microseconds=5), datetime(2026, 7, 1, tzinfo=UTC)
    assert apply_to_timestamps(
        spark, lambda column: times.to_local_time(column, "Asia/Bangkok"), timestamps[0]
    ) == [datetime(2026, 1, 6, 3, 0, 0, 5)]
    assert apply_to_timestamps(
        spark, lambda column: times.to_local_time(column, "Europe/Paris"), *timestamps
    ) == [
        datetime(2026, 1, 5, 21, 0, 0, 5),
        datetime(2026, 7, 1, 2),
    ]


def test_parse_as_utc_ignores_offsets_and_returns_null_for_invalid_input(spark):
    timestamp = datetime(2026, 8, 4, 14, 15, tzinfo=UTC)
    valid = [
        "2026-08-04T14:15",
        "2026-08-04 14:15:00",
        "2026-08-04T14:15Z",
        "2026-08-04T14:15+07:00",
    ]
    invalid = [
        "2026",
        "",
        "soon",
        "2025-02-30T10:15",
        "2026-08-04",
        "2026-08-04T24:00",
        "2026-08-04T14:15:60",
    ]
    invalid += [
        "2026-08-04T14:15\n",
        " 2026-08-04T14:15",
        "2026-08-04T14:15.5",
        "2026-08-04T14:15+07",
        "0000-01-01T00:00",
    ]
    expected = dict.fromkeys(valid, timestamp) | dict.fromkeys(invalid)
    expected["2026-08-04T14:15:09.1234567891-03:30"] = timestamp.replace(
        second=9, microsecond=123456
    )

    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        collect_by_key(
            df.withColumn("time", times.parse_as_utc(F.col("text"))), "text", "time"
        )
        == expected
    )


def test_instant_rejects_naive_datetime(spark):
    assert collect_rows(spark.range(1).select(times.instant(time_at(3)))) == [
        (time_at(3),)
    ]
    with pytest.raises(ValueError, match="no time zone"):
        times.instant(datetime(2026, 1, 1))
