"""Resample irregular readings to a regular hourly grid."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import HOUR, to_micros, period_number
from skytally.operators.frames import SORTED_ROWS_PER_TASK, compute_num_partitions
from skytally.schemas import MEASURES, MEASURE_TYPES

MAX_INTERPOLATION_GAP = timedelta(hours=3)
_SCALE_FACTORS = {"decimal(4,1)": 10, "int": 1}


def resample_hourly(
    readings: DataFrame, max_gap: timedelta = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample each location's measures to every full UTC hour (`grid_time`) from its first reading to its last.

    Each measure is linearly interpolated between its nearest non-null readings. It is null if those are more than
    `max_gap` apart, so gaps from delayed or dropped runs are filled but outages are not. Only the first and last value
    of each clock hour are needed, so the window processes one row per hour however often a location reports. The
    measures must have their stored types.
    """
    offset_micros = F.pmod(F.unix_micros("reading_time"), F.lit(to_micros(HOUR)))
    grid_micros = F.col("hour") * to_micros(HOUR)
    endpoint_aggs, endpoint_columns = [], {}
    for measure in MEASURES:
        for name, agg_func in ((f"first_{measure}", F.min), (f"last_{measure}", F.max)):
            endpoint_aggs.append(
                agg_func(_pack_time_value(offset_micros, measure)).alias(name)
            )
            endpoint_columns[name] = _unpack_time_value(
                F.col(name), F.col("observed") * to_micros(HOUR), measure
            )
    observed_hours = (
        readings.groupBy(
            "location_id", period_number("reading_time", HOUR).alias("observed")
        )
        .agg(F.min(offset_micros).alias("earliest"), *endpoint_aggs)
        .repartition(
            compute_num_partitions(
                readings.sparkSession, readings.count(), SORTED_ROWS_PER_TASK
            ),
            "location_id",
        )
        .withColumns(endpoint_columns)
    )

    # Each observed hour also generates the rows for any missing hours since the previous observed hour.
    window = Window.partitionBy("location_id").orderBy("observed")
    max_gap_hours = max(1, math.ceil(max_gap / HOUR))
    neighbour_columns = {}
    for measure in MEASURES:
        neighbour_columns[f"before_{measure}"] = F.last(f"last_{measure}", True).over(
            window.rowsBetween(-max_gap_hours, -1)
        )
        neighbour_columns[f"after_{measure}"] = F.first(f"first_{measure}", True).over(
            window.rowsBetween(0, max_gap_hours)
        )

    def interpolate(measure: str) -> Column:
        before = F.col(f"before_{measure}")
        after = F.col(f"after_{measure}")
        gap = after["time"] - before["time"]
        interpolated = before["value"] + (after["value"] - before["value"]) * (
            (grid_micros - before["time"]) / gap
        )
        return (
            F.when(after["time"] == grid_micros, after["value"])
            .when(gap <= to_micros(max_gap), interpolated)
            .alias(measure)
        )

    return (
        observed_hours.withColumns(
            {"previous": F.lag("observed").over(window), **neighbour_columns}
        )
        .filter(F.col("previous").isNotNull() | (F.col("earliest") == 0))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.coalesce(F.col("previous") + 1, "observed"), "observed")
            ),
        )
        .select(
            "location_id",
            F.timestamp_micros(grid_micros).alias("grid_time"),
            *map(interpolate, MEASURES),
        )
    )


def _pack_time_value(offset_micros: Column, measure: str) -> Column:
    """Pack the offset within the hour and the exact value into a bigint that sorts by time; null for a null value.

    Each fits in 32 bits. Most hours have a single reading, so a task holds about as many groups as input rows.
    """
    scaled_value = (F.col(measure) * _SCALE_FACTORS[MEASURE_TYPES[measure]]).cast(
        "bigint"
    )
    return F.shiftleft(offset_micros - 2**31, 32).bitwiseOR(scaled_value + 2**31)


def _unpack_time_value(packed: Column, hour_start: Column, measure: str) -> Column:
    time = hour_start + F.shiftright(packed, 32) + 2**31
    value = (packed.bitwiseAND(2**32 - 1) - 2**31) / _SCALE_FACTORS[
        MEASURE_TYPES[measure]
    ]
    return F.when(
        packed.isNotNull(), F.struct(time.alias("time"), value.alias("value"))
    )
