"""Data coverage and timeliness metrics for readings: gaps, missed hours, sessions and latency.

Readings are pre-aggregated to one row per location and time bucket. The size of each per-location window partition
is therefore bounded by the length of the history, regardless of how often a location reports.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import times
from skytally.operators.flatten import with_location
from skytally.operators.sequences import consecutive_run_id

MAX_GAP = timedelta(minutes=90)
_LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def build_partial_sessions(
    readings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Build one partial session per location and `max_gap`-wide time bucket, which is too short to contain a gap."""
    period = times.period_number("reading_time", max_gap).alias("period")
    partial_sessions = readings.groupBy("location_id", period).agg(
        F.min("reading_time").alias("session_start"),
        F.max("reading_time").alias("session_end"),
        F.count("*").alias("reading_count"),
    )
    return partial_sessions.drop("period")


def merge_sessions(sessions: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Merge each location's sessions that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy("location_id").orderBy("session_start", "session_end")
    covered_until = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "goes_on",
            times.micros_between(covered_until, "session_start")
            <= times.to_micros(max_gap),
        )
        .withColumn("session", consecutive_run_id("goes_on", window))
        .groupBy("location_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
    )


def find_gaps(
    readings: DataFrame, locations: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return the gaps longer than `max_gap` between each location's consecutive readings."""
    previous_end = F.lag("session_end").over(
        Window.partitionBy("location_id").orderBy("session_start")
    )
    gaps = (
        build_partial_sessions(readings, max_gap)
        .select(
            "location_id",
            previous_end.alias("gap_start"),
            F.col("session_start").alias("gap_end"),
        )
        .filter(times.micros_between("gap_start", "gap_end") > times.to_micros(max_gap))
    )
    return with_location(gaps, locations).select(
        "location_name",
        "gap_start",
        "gap_end",
        times.seconds_between("gap_start", "gap_end").alias("gap_seconds"),
    )


def count_missed_hours(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Count expected, covered and missed clock hours per day, from each location's first reading to its last."""
    daily_coverage = readings.groupBy(
        "location_id", times.utc_date("reading_time").alias("observed")
    ).agg(
        times.count_distinct_hours_of_day("reading_time").alias("hours"),
        times.utc_hour(F.min("reading_time")).alias("first_hour"),
        times.utc_hour(F.max("reading_time")).alias("last_hour"),
    )
    date_window = Window.partitionBy("location_id").orderBy("observed")
    # Each observed day is later exploded to fill in the missing dates before the next observed day.
    date_spans = daily_coverage.withColumns(
        {
            "is_first": F.row_number().over(date_window) == 1,
            "days": F.datediff(F.lead("observed").over(date_window), "observed"),
        }
    )
    is_observed = F.col("offset") == 0
    from_hour = F.when(F.col("is_first") & is_observed, F.col("first_hour")).otherwise(
        0
    )
    to_hour = F.when(F.col("days").isNull(), F.col("last_hour")).otherwise(23)
    return (
        with_location(date_spans, locations)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.coalesce("days", F.lit(1)) - 1))
        )
        .select(
            "location_name",
            F.date_add("observed", "offset").alias("date"),
            (to_hour - from_hour + 1).alias("expected_hours"),
            F.when(is_observed, F.col("hours")).otherwise(0).alias("covered_hours"),
        )
        .withColumn("missed_hours", F.col("expected_hours") - F.col("covered_hours"))
    )


def with_latency(readings: DataFrame) -> DataFrame:
    """Add `latency_seconds`, the time from measurement to fetch. A negative value suggests a time zone error."""
    return readings.withColumn(
        "latency_seconds", times.seconds_between("reading_time", "fetched_at")
    )


def compute_latency_percentiles(
    readings: DataFrame, locations: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate latency percentiles per country and day, using mergeable sketches with rank error 1/`accuracy`."""
    latencies = with_latency(readings.filter(F.col("fetched_at").isNotNull()))
    return (
        with_location(latencies, locations)
        .groupBy("country", times.utc_date("reading_time").alias("date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx(
                "latency_seconds", list(_LATENCY_QUANTILES.values()), accuracy
            ).alias("quantiles"),
            F.max("latency_seconds").alias("max_seconds"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(_LATENCY_QUANTILES)
            }
        )
        .select("country", "date", "reading_count", *_LATENCY_QUANTILES, "max_seconds")
    )
