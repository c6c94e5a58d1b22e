"""Window operations on skewed readings, where one location may hold a third of the table.

A window over `location_id` would sort all of a location's readings in one task. Instead, as in range partitioning, a
small random sample provides boundaries that split the histories into similarly sized slices, regardless of skew across
locations and time. The table is then scanned and shuffled once. `(location_id, reading_time)` must be unique.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.stats import in_sample
from skytally.operators.frames import SORTED_ROWS_PER_TASK, compute_num_partitions

MIN_SLICE_ROWS = 10_000
# With this many boundaries per `slice_rows` readings, only one slice in ten million exceeds `slice_rows`.
_CUTS_PER_SLICE = 16


def with_time_slices(readings: DataFrame, slice_rows: float | None = None) -> DataFrame:
    """Add `_slice`, the per-location time slice index, and `_is_cut`, which flags the boundary reading ending a slice.

    A slice holds at most about `slice_rows` rows, which defaults to the average rows per task. That gives about 16
    boundaries per task, which are broadcast.
    """
    spark = readings.sparkSession
    time_micros = F.unix_micros("reading_time")
    sample_fraction = _CUTS_PER_SLICE / (
        slice_rows or _get_task_count_and_slice_size(readings)[1]
    )
    sampled = readings.filter(
        in_sample(F.struct("location_id", "reading_time"), sample_fraction)
    )
    boundaries = (
        sampled.groupBy("location_id")
        .agg(F.sort_array(F.collect_list(time_micros)).alias("_cuts"))
        .toArrow()
    )

    df = readings.join(
        F.broadcast(spark.createDataFrame(boundaries)), "location_id", "left"
    ).withColumn("_slice", F.lit(0))
    # Binary search for the number of boundaries before each reading.
    for bit in reversed(
        range(max(map(len, boundaries["_cuts"]), default=0).bit_length())
    ):
        candidate = F.col("_slice") + (1 << bit)
        df = df.withColumn(
            "_slice",
            F.when(F.get("_cuts", candidate - 1) < time_micros, candidate).otherwise(
                F.col("_slice")
            ),
        )
    return df.select(
        *readings.columns,
        "_slice",
        F.get("_cuts", "_slice").eqNullSafe(time_micros).alias("_is_cut"),
    )


def with_lag_and_lead(
    readings: DataFrame,
    lag_columns: Mapping[str, str],
    lead_columns: Mapping[str, str] | None = None,
    slice_rows: float | None = None,
) -> DataFrame:
    """Add values from the location's previous and next reading. Both mappings are `{new column: source column}`.

    Each boundary reading is duplicated into the next slice, so slices can be processed independently.
    """
    window_columns = {
        name: F.lag(source).over(_slice_window())
        for name, source in lag_columns.items()
    }
    window_columns |= {
        name: F.lead(source).over(_slice_window())
        for name, source in (lead_columns or {}).items()
    }
    num_partitions, default_slice_rows = _get_task_count_and_slice_size(readings)
    windowed = (
        with_time_slices(readings, slice_rows or default_slice_rows)
        .withColumn(
            "_lent",
            F.explode(F.when(F.col("_is_cut"), F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn("_slice", F.col("_slice") + F.col("_lent"))
        .repartition(num_partitions, "location_id", "_slice")
        .withColumns(window_columns)
    )
    if not lead_columns:
        return windowed.filter(F.col("_lent") == 0).select(
            *readings.columns, *window_columns
        )
    # Merge the two copies of each boundary row: one has the lag values and the other the lead values.
    boundary_rows = (
        windowed.filter("_is_cut")
        .groupBy(readings.columns)
        .agg(*(F.max(name).alias(name) for name in window_columns))
    )
    return (
        windowed.filter(~F.col("_is_cut"))
        .select(boundary_rows.columns)
        .union(boundary_rows)
    )


def find_constant_runs(
    readings: DataFrame, measure: str, min_length: int, slice_rows: float | None = None
) -> DataFrame:
    """Find maximal runs of at least `min_length` consecutive readings with the same non-null `measure`."""
    value = F.col(measure)
    slice_window = _slice_window()
    is_slice_edge = (
        F.lag("reading_time").over(slice_window).isNull()
        | F.lead("reading_time").over(slice_window).isNull()
    )
    num_partitions, default_slice_rows = _get_task_count_and_slice_size(readings)
    partial_runs = (
        with_time_slices(
            readings.select("location_id", "reading_time", measure),
            slice_rows or default_slice_rows,
        )
        .repartition(num_partitions, "location_id", "_slice")
        .withColumns(
            {
                "goes_on": value == F.lag(value).over(slice_window),
                "at_end": is_slice_edge,
            }
        )
        .withColumn("piece", consecutive_run_id("goes_on", slice_window))
        .groupBy("location_id", "_slice", "piece", measure)
        .agg(
            F.min("reading_time").alias("run_start"),
            F.max("reading_time").alias("run_end"),
            F.count("*").alias("reading_count"),
            F.bool_or("at_end").alias("at_end"),
        )
        .filter(F.col("at_end") | (F.col("reading_count") >= min_length))
    )

    # Runs at a slice edge may continue in the adjacent slice, so merge them per location. The rest are complete.
    merge_window = Window.partitionBy("location_id", "home").orderBy("run_start")
    crosses_boundary = F.col("_slice") != F.lag("_slice").over(merge_window)
    return (
        partial_runs.withColumn("home", F.when(~F.col("at_end"), F.col("_slice")))
        .withColumn(
            "goes_on", crosses_boundary & (value == F.lag(value).over(merge_window))
        )
        .withColumn("run", consecutive_run_id("goes_on", merge_window))
        .groupBy("location_id", "home", "run", measure)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reading_count").alias("reading_count"),
        )
        .filter(value.isNotNull() & (F.col("reading_count") >= min_length))
        .select("location_id", "run_start", "run_end", "reading_count", measure)
    )


def consecutive_run_id(continues_run: str, window: WindowSpec) -> Column:
    """Return a run id that increments whenever the boolean column `continues_run` is false or null."""
    is_run_start = ~F.coalesce(continues_run, F.lit(False))
    return F.count_if(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _get_task_count_and_slice_size(readings: DataFrame) -> tuple[int, float]:
    """Return the number of sort tasks and the maximum slice size. Larger inputs get more tasks, not larger ones."""
    row_count = readings.count()
    num_partitions = compute_num_partitions(
        readings.sparkSession, row_count, SORTED_ROWS_PER_TASK
    )
    return num_partitions, max(MIN_SLICE_ROWS, row_count / num_partitions)


def _slice_window() -> WindowSpec:
    return Window.partitionBy("location_id", "_slice").orderBy("reading_time")
