"""Test that skew-resistant deduplication, row numbering and sequence operators match their naive equivalents."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytally.operators import keys, sequences
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    make_readings,
    collect_rows,
    session_settings,
    values,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def uneven(spark):
    """Return skewed readings: a dense location with a burst, a sparse one spanning the Unix epoch, and one with a single row."""
    rng = random.Random(7)

    def make_series(hours):
        temperature, entries = 1, []
        for hour in sorted(hours):
            temperature = (
                temperature if rng.random() < 0.8 else rng.choice([1, 2, None])
            )
            entries.append((hour, temperature))
        return entries

    dense_hours = {step / 4 for step in rng.sample(range(2000), 900)} | {
        100.01 + step / 36000 for step in range(200)
    }
    return make_readings(
        spark,
        {
            1: make_series(dense_hours),
            2: make_series(range(-500_000, -480_000, 400)),
            3: [(5, 9)],
        },
    )


def test_first_per_key_keeps_entire_row_and_sorts_nulls_last(spark):
    data = [
        ("a", None, 1, "no time"),
        ("a", 5, 3, None),
        ("a", 5, 4, "higher id"),
        (None, None, 9, "null key"),
    ]
    source_df = spark.createDataFrame(data, "key string, time int, id int, note string")
    assert set(
        collect_rows(keys.first_per_key(source_df, ["key"], ["time", "id"]))
    ) == {data[1], data[3]}


def test_assigned_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    source_df = spark.range(20_000).toDF("key")
    ids = collect_by_key(keys.assign_ids(source_df, ["key"], after=1000), "key", "id")
    assert len(set(ids.values())) == 20_000
    assert 1000 < min(ids.values()) and max(ids.values()) < 25_000
    assert (
        collect_by_key(
            keys.assign_ids(source_df.repartition(5), ["key"], after=1000), "key", "id"
        )
        == ids
    )


def test_row_numbers_continue_across_partitions_and_include_null_group(spark):
    skewed_group = F.when(F.col("id") > 2000, F.col("id") % 3)
    source_df = spark.range(3000).select(
        skewed_group.alias("group"), F.hex("id").alias("name")
    )
    expected_df = source_df.withColumn(
        "position", F.row_number().over(Window.partitionBy("group").orderBy("name"))
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            collect_rows(keys.with_row_number(source_df, ["name"], ["group"])),
            collect_rows(expected_df),
        )


@pytest.mark.parametrize("slice_rows", [2, 40, 10_000])
def test_lag_and_lead_cross_slice_boundaries(uneven, slice_rows):
    location_window = Window.partitionBy("location_id").orderBy("reading_time")
    expected_df = uneven.select(
        "*",
        F.lag("reading_time").over(location_window),
        F.lag("temperature_c").over(location_window),
        F.lead("temperature_c").over(location_window),
    )
    lag_columns = {"since": "reading_time", "before": "temperature_c"}
    lead_columns = {"after": "temperature_c"}
    assert_same_rows(
        collect_rows(
            sequences.with_lag_and_lead(uneven, lag_columns, lead_columns, slice_rows)
        ),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize(
    ("slice_rows", "min_length"), [(2, 6), (40, 1), (40, 3), (10_000, 6)]
)
def test_constant_runs_are_merged_across_slices(uneven, slice_rows, min_length):
    sorted_rows = collect_rows(
        uneven.orderBy("location_id", "reading_time"),
        "location_id",
        "temperature_c",
        "reading_time",
    )
    runs = (
        (key, [time for *_, time in run_rows])
        for key, run_rows in groupby(sorted_rows, key=lambda row: row[:2])
    )
    expected = [
        (location_id, times[0], times[-1], len(times), value)
        for (location_id, value), times in runs
        if value is not None and len(times) >= min_length
    ]
    assert_same_rows(
        collect_rows(
            sequences.find_constant_runs(
                uneven, "temperature_c", min_length, slice_rows
            )
        ),
        expected,
    )


def test_time_slices_split_hot_key_with_all_readings_in_one_minute(spark):
    burst_df = spark.range(60_000).select(
        F.lit(1).alias("location_id"), F.timestamp_millis("id").alias("reading_time")
    )
    assert (
        max(
            values(
                sequences.with_time_slices(burst_df, slice_rows=1000)
                .groupBy("_slice")
                .count(),
                "count",
            )
        )
        <= 1000
    )


def test_shuffle_partition_count_scales_with_input_size(spark):
    columns = {
        "location_id": F.col("id") % 1000,
        "reading_time": F.timestamp_seconds("id"),
        "value": F.col("id") % 7,
    }
    num_partitions = spark.sparkContext.defaultParallelism + 13
    large_df = spark.range(400_000 * num_partitions).withColumns(columns)
    for result_df in sequences.find_constant_runs(
        large_df, "value", 6
    ), sequences.with_lag_and_lead(large_df, {"before": "value"}):
        assert re.search(
            rf"hashpartitioning\(location_id#\d+L, _slice#\d+, {num_partitions}\)",
            get_executed_plan(result_df),
        )
