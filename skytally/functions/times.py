"""UTC date and time arithmetic on epoch microseconds, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# An ISO timestamp with optional seconds, fraction and offset. Group 1 captures everything except the offset.
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOURS_MINUTES_PATTERN}(?::[0-5]\d(?:\.\d+)?)?)(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def saturating_subtract(moment: datetime, duration: timedelta) -> datetime:
    """Return `moment - duration`, clamped to `datetime.min`."""
    return moment - min(duration, moment - datetime.min.replace(tzinfo=UTC))


def instant(moment: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they would depend on the machine's time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return F.timestamp_micros(F.lit(to_micros(moment - EPOCH)))


def period_number(time: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the epoch."""
    epoch_micros = F.unix_micros(time)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(time: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(period_number(time, period) * to_micros(period))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return F.pmod(period_number(time, HOUR), F.lit(24)).cast("int")


def fraction_of_day(time: Column | str) -> Column:
    return F.pmod(F.unix_micros(time), F.lit(to_micros(DAY))) / to_micros(DAY)


def week_start(time: Column | str) -> Column:
    """Return the Sunday on or before the UTC date. Spark's built-in weeks start on Monday."""
    date = utc_date(time)
    return F.date_sub(date, F.dayofweek(date) - 1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncated towards zero."""
    return F.call_function("div", micros_between(start, end), F.lit(to_micros(SECOND)))


def count_distinct_hours_of_day(time: Column | str) -> Column:
    """Count distinct UTC hours of the day. Aggregating a bitmask avoids an extra shuffle."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), utc_hour(time))))


def to_local_time(time: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to local time in `time_zone`, as a `timestamp_ntz`."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(F.from_utc_timestamp(time, time_zone)),
        _epoch_ntz(),
    )


def parse_as_utc(text: Column) -> Column:
    """Parse an ISO timestamp as UTC, returning null if it is invalid.

    The service is always queried in UTC, so any offset in its response is discarded, not applied.
    """
    parsed_ntz = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), parsed_ntz))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
