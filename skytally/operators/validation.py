"""The five validation rules that a record must pass before it is rounded and stored."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.text import is_blank
from skytally.functions.times import to_local_time


@dataclass(frozen=True)
class MeasureLimits:
    """The inclusive valid range of each measure. The defaults cover any weather on Earth."""

    temperature_c: tuple[float, float] = (-60, 60)
    humidity_percent: tuple[float, float] = (0, 100)
    wind_speed_kmh: tuple[float, float] = (0, 500)


DEFAULT_LIMITS = MeasureLimits()


def build_validation_rules(limits: MeasureLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Map each validated field, in reporting order, to its rejection reason, which is null for a valid value.

    Null measures and times pass. Spark orders NaN above every number, so NaN violates the upper bound. The record's
    `fetched_at` is used as the current time, so revalidating it always gives the same result.
    """
    wind, (min_wind, max_wind) = F.col("wind_speed_kmh"), limits.wind_speed_kmh
    return {
        "temperature_c": F.when(
            ~F.col("temperature_c").between(*limits.temperature_c), "out_of_range"
        ),
        "humidity_percent": F.when(
            ~F.col("humidity_percent").between(*limits.humidity_percent), "out_of_range"
        ),
        "wind_speed_kmh": F.when(wind < min_wind, "negative").when(
            wind > max_wind, "too_high"
        ),
        "reading_time": F.when(
            F.col("reading_time") > F.col("fetched_at"), "in_future"
        ),
        "location_name": F.when(is_blank(F.col("location_name")), "blank"),
    }


def build_error_array(reasons: dict[str | None, Column]) -> Column:
    """Return the non-null reasons as an array of `(field, reason)` structs."""

    def to_error_array(field: str | None, reason: Column) -> Column:
        error = F.struct(
            F.lit(field).cast("string").alias("field"), reason.alias("reason")
        )
        return F.when(reason.isNull(), F.array()).otherwise(F.array(error))

    return F.concat(
        *(to_error_array(field, reason) for field, reason in reasons.items())
    )


def with_errors(
    records: DataFrame, limits: MeasureLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add `is_valid` and `errors`, which lists every violated rule so that all problems are reported at once."""
    reasons = build_validation_rules(limits)
    return records.withColumns(
        {
            "is_valid": F.coalesce(*reasons.values()).isNull(),
            "errors": build_error_array(reasons),
        }
    )


def filter_valid_records(
    records: DataFrame, limits: MeasureLimits = DEFAULT_LIMITS
) -> DataFrame:
    return with_errors(records, limits).filter("is_valid").select(records.columns)


def find_field_violations(
    records: DataFrame, field: str, limits: MeasureLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the records that fail validation on `field`, with the `reason`."""
    return records.withColumn("reason", build_validation_rules(limits)[field]).filter(
        F.col("reason").isNotNull()
    )


def build_error_report(
    records: DataFrame, limits: MeasureLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one readable error message per record and violated rule. Redelivered records are deduplicated."""
    string_values = {
        field: F.col(field).cast("string") for field in build_validation_rules(limits)
    }
    string_values["reading_time"] = F.concat(
        to_local_time("reading_time", "UTC").cast("string"), F.lit("+00:00")
    )
    value = F.coalesce(
        *(
            F.when(F.col("error.field") == field, text)
            for field, text in string_values.items()
        )
    )
    message = F.format_string(
        "field='%s' value=%s reason='%s'",
        "field",
        F.coalesce("value", F.lit("None")),
        "reason",
    )
    return (
        with_errors(records, limits)
        .filter(~F.col("is_valid"))
        .select("*", F.posexplode("errors").alias("index", "error"))
        .select(
            "record_id",
            (F.col("index") + 1).alias("error_number"),
            "error.*",
            value.alias("value"),
        )
        .distinct()
        .withColumn("message", message)
    )
