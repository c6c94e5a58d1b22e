"""Tests for validation rules, rounding to storage types, and constraint checks."""

import math
import sys

import pytest
from pyspark.sql import functions as F

from skytally.functions.text import is_blank
from skytally.operators import constraints, validation
from skytally.schemas import PARSED_RECORDS, READINGS
from tests.helpers import (
    time_at,
    collect_by_key,
    make_df,
    make_locations,
    collect_rows,
    values,
)

VALID_RECORD = dict(
    location_name="Aldmoor",
    latitude=1,
    longitude=2,
    reading_time=time_at(0),
    fetched_at=time_at(1),
)


def make_records_df(spark, *overrides):
    return make_df(
        spark,
        PARSED_RECORDS,
        (
            VALID_RECORD | {"record_id": n} | override
            for n, override in enumerate(overrides)
        ),
    )


def collect_error_reasons(validated_df):
    return [
        [error["reason"] for error in errors]
        for errors in values(validated_df, "errors")
    ]


def test_boundary_values_and_nulls_are_valid(spark):
    valid_df = make_records_df(
        spark,
        dict(
            temperature_c=60,
            humidity_percent=100,
            wind_speed_kmh=500,
            reading_time=time_at(1),
        ),
        dict(
            temperature_c=-60,
            humidity_percent=0,
            wind_speed_kmh=-0.0,
            location_name=" Aldmoor ",
        ),
        dict(reading_time=None),
    )
    assert (
        collect_rows(validation.with_errors(valid_df), "is_valid", "errors")
        == [(True, [])] * 3
    )
    assert collect_rows(validation.filter_valid_records(valid_df)) == collect_rows(
        valid_df
    )


def test_rules_apply_to_unrounded_values(spark):
    cases = [
        (dict(temperature_c=60.04), "out_of_range"),
        (dict(temperature_c=math.nan), "out_of_range"),
        (dict(humidity_percent=-0.01), "out_of_range"),
        (dict(wind_speed_kmh=-math.inf), "negative"),
        (dict(wind_speed_kmh=500.01), "too_high"),
        (dict(wind_speed_kmh=math.nan), "too_high"),
        (dict(reading_time=time_at(1, microseconds=1)), "in_future"),
        (dict(location_name=""), "blank"),
    ]
    validated_df = validation.with_errors(
        make_records_df(spark, *(override for override, _ in cases))
    )
    assert collect_error_reasons(validated_df) == [[reason] for _, reason in cases]


def test_custom_limits_are_applied(spark):
    limits = validation.MeasureLimits(temperature_c=(5, 50))
    assert collect_error_reasons(
        validation.with_errors(make_records_df(spark, dict(temperature_c=0)), limits)
    ) == [["out_of_range"]]


def test_is_blank_matches_python_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0xD800)]
    names_df = spark.createDataFrame(
        [(character,) for character in characters], "name string"
    )
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not chr(code_point).strip()
    }
    assert set(values(names_df.filter(is_blank(F.col("name"))), "name")) == whitespace


def test_error_report_lists_all_errors_in_rule_order(spark):
    invalid = dict(
        temperature_c=999,
        humidity_percent=150,
        wind_speed_kmh=-5,
        reading_time=time_at(2.5),
        location_name=None,
    )
    report = validation.build_error_report(
        make_records_df(spark, invalid, invalid | {"record_id": 0})
    )
    assert collect_by_key(report, "error_number", "message") == {
        1: "field='temperature_c' value=999.0 reason='out_of_range'",
        2: "field='humidity_percent' value=150.0 reason='out_of_range'",
        3: "field='wind_speed_kmh' value=-5.0 reason='negative'",
        4: "field='reading_time' value=2026-01-05 02:30:00+00:00 reason='in_future'",
        5: "field='location_name' value=None reason='blank'",
    }


def test_enforce_constraints_reports_all_violations(spark):
    keys = [
        (1, 1, time_at(0)),
        (1, 1, time_at(0)),
        (2, 1, time_at(0)),
        (3, None, time_at(0)),
        (4, None, time_at(0)),
        (5, 9, time_at(0)),
    ]
    readings = make_df(
        spark,
        READINGS,
        (dict(zip(("id", "location_id", "reading_time"), key)) for key in keys),
    )
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        constraints.enforce_constraints(
            {
                "t": constraints.build_reading_checks(
                    readings, make_locations(spark, "Aldmoor")
                )
            }
        )
    assert str(exc_info.value) == (
        "broken rules: t.id_unique (1), t.location_id_not_null (2), t.location_time_unique (2), t.location_exists (1)"
    )
