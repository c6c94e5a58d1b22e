"""Partition pruning by UTC day, so that job cost scales with the batch rather than the table's full history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import DAY, EPOCH, to_micros, period_number, utc_date

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark pushes filters down using the hybrid Julian/Gregorian calendar, which skips 5 to 14 October 1582.
_GREGORIAN_CUTOVER_DAYS = range(-141437, -141427)


@dataclass(frozen=True)
class DayPartitions:
    """A set of day partitions, held both as date strings (`names`) and as half-open ranges of epoch days (`spans`).

    A span whose end is None is unbounded. Days are stored as strings and integers because a malformed response may
    contain a year that PySpark cannot represent as a date literal.
    """

    names: frozenset[str]
    spans: list[tuple[int, int | None]]

    def includes(self, day: str) -> bool:
        """Return whether the partition for `day` must be read."""
        if day in self.names or not self.spans or self.spans[-1][1] is not None:
            return day in self.names
        return day != NULL_PARTITION and all(
            (len(day), day) > (len(name), name) for name in self.names
        )

    def of(self, time_col: str) -> Column:
        """Build a filter for timestamps on these days, using simple range comparisons to allow predicate pushdown."""
        widened_spans = [
            (
                (
                    _GREGORIAN_CUTOVER_DAYS[0] - 1
                    if start in _GREGORIAN_CUTOVER_DAYS
                    else start
                ),
                (
                    _GREGORIAN_CUTOVER_DAYS[-1] + 1
                    if end in _GREGORIAN_CUTOVER_DAYS
                    else end
                ),
            )
            for start, end in self.spans
        ]
        range_filter = _build_span_filter(
            F.col(time_col),
            widened_spans,
            lambda day: F.timestamp_micros(F.lit(day * to_micros(DAY))),
        )
        return (
            range_filter
            if widened_spans == self.spans
            else range_filter
            & _build_span_filter(period_number(time_col, DAY), self.spans, F.lit)
        )


def get_days_since(since: datetime) -> DayPartitions:
    """Return the partitions for the UTC day of `since` and all later days."""
    return DayPartitions(
        frozenset([since.astimezone(UTC).date().isoformat()]),
        [((since - EPOCH).days, None)],
    )


def collect_distinct_days(df: DataFrame, time_col: Column | str) -> DayPartitions:
    """Collect the distinct non-null UTC days in `time_col`. The result is bounded by the date range, not row count."""
    days_df = df.select(utc_date(time_col).alias("day")).dropna().distinct()
    days = dict(
        days_df.select(F.col("day").cast("string"), F.unix_date("day")).collect()
    )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(days.values())), lambda entry: entry[1] - entry[0]
        )
    )
    return DayPartitions(frozenset(days), [(run[0][1], run[-1][1] + 1) for run in runs])


def _build_span_filter(
    column: Column,
    spans: Sequence[tuple[int, int | None]],
    to_bound: Callable[[int], Column],
) -> Column:
    if len(spans) > 1:
        return _build_span_filter(column, spans[::2], to_bound) | _build_span_filter(
            column, spans[1::2], to_bound
        )
    if not spans:
        return F.lit(False)
    start, end = spans[0]
    return (
        column >= to_bound(start)
        if end is None
        else (column >= to_bound(start)) & (column < to_bound(end))
    )
