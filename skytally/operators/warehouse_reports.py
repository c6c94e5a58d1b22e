"""Reports on the denormalised warehouse. It has no key or constraints, so null groups, duplicates and NaN all occur."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import utc_date, week_start

_GROUPING_LEVELS = ["country_week", "country", "week", "all"]


def compute_daily_means(warehouse: DataFrame) -> DataFrame:
    """Compute the row count and mean temperature per location and UTC date."""
    return warehouse.groupBy(
        "location_name", utc_date("reading_time").alias("date")
    ).agg(F.count("*").alias("reading_count"), F.avg("temperature_c").alias("avg_temp"))


def compute_weekly_means(warehouse: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity per location and week (starting on Sunday), newest week first."""
    return (
        warehouse.groupBy(
            "location_name", week_start("reading_time").alias("week_start")
        )
        .agg(
            F.avg("temperature_c").alias("avg_temp"),
            F.avg("humidity_percent").alias("avg_humidity"),
        )
        .orderBy(F.desc_nulls_last("week_start"))
    )


def approx_medians(warehouse: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median temperature per location using a mergeable sketch with rank error 1/`accuracy`.

    The sketch cannot order NaN, so NaN is replaced with infinity, and counts distinguish the two afterwards.
    """
    temperature = F.col("temperature_c")
    infinity = F.lit(math.inf)
    median = F.percentile_approx(F.nanvl(temperature, infinity), 0.5, accuracy)
    mostly_nan = F.count_if(F.isnan(temperature)) * 2 > F.count(temperature)
    is_nan = (median == infinity) & (mostly_nan | ~F.bool_or(temperature == infinity))
    return warehouse.groupBy("location_name").agg(
        F.when(is_nan, math.nan).otherwise(median).alias("median_temp")
    )


def approx_reporting_locations(
    warehouse: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count rows and estimate distinct locations per country and week, with totals. Error is about 0.8% at 14 bits.

    A single scan builds one HyperLogLog sketch per country and week. The totals are unions of those sketches.
    """
    sketches = (
        warehouse.filter(
            F.col("location_name").isNotNull() & F.col("reading_time").isNotNull()
        )
        .groupBy("country", week_start("reading_time").alias("week_start"))
        .agg(
            F.count("*").alias("rows"),
            # Hash the name first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("location_name"), precision_bits).alias(
                "sketch"
            ),
        )
    )
    return (
        sketches.cube("country", "week_start")
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("rows").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_locations"),
        )
        .select("level", "country", "week_start", "reading_count", "approx_locations")
    )
