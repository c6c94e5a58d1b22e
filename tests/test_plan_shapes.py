"""Test the physical plan properties required to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from skytally.operators import keys
from skytally.operators.frames import salted_join
from skytally.plans.catalog import PLANS
from tests.helpers import get_executed_plan, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
SEQUENCE_REPORTS = ["reading_deltas", "sensor_spikes", "stuck_sensor_runs"]
RECORD_REPORTS = [
    "parse_payloads",
    "payload_schema_drift",
    "validation_report",
    "conform_types",
    "describe_readings",
]


@pytest.fixture
def planned(spark, data_root):
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: get_executed_plan(
            PLANS[name](spark, str(data_root / "sf0.001"))
        )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has the same key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(150_000, numPartitions=8).select("id", key.alias("location_id"))


@pytest.mark.parametrize("name", SEQUENCE_REPORTS)
def test_time_ordered_windows_are_not_partitioned_by_location_alone(planned, name):
    assert not re.search(
        r"windowspecdefinition\(location_id#\d+L, reading_time", planned(name)
    )


@pytest.mark.parametrize("name", [*SEQUENCE_REPORTS, "top_temp_jumps"])
def test_sequence_reports_scan_and_shuffle_readings_once(spark, data_root, name):
    result_df = PLANS[name](spark, str(data_root / "sf0.01"))
    result_df.toArrow()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*reading_time", final_plan)) == 1
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(location_id#\d+L, _slice", final_plan
            )
        )
        == 1
    )


def test_valid_payload_is_parsed_once(planned):
    plan_split_at_fallback = planned("parse_payloads").partition("least(isnotnull(")
    assert (
        plan_split_at_fallback[1] and plan_split_at_fallback[0].count("from_json(") == 1
    )


def test_constraint_check_scans_readings_twice(planned):
    assert planned("check_constraints").count("weather_readings.parquet") == 2


def test_time_and_name_filters_are_pushed_down(planned):
    assert "GreaterThan(reading_time" in planned("filter_since")
    assert "EqualTo(name," in planned("reading_history")


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(keys.top_n_per_key(skewed, ["location_id"], ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed):
    lookup_df = spark.range(4000).select(
        F.col("id").alias("location_id"), F.hex("id").alias("name")
    )
    with session_settings(
        spark,
        NO_BROADCAST_CONF
        | SMALL_PARTITIONS_CONF
        | {"spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = salted_join(skewed, lookup_df, "location_id", "id", "left")
        assert (
            max(
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 150_000 / 16
        )
    assert (
        joined_df.exceptAll(skewed.join(lookup_df, "location_id", "left")).isEmpty()
        and joined_df.count() == 150_000
    )
