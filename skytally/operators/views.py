"""Dashboard views: filter options, latest values, time series and raw history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import to_local_time
from skytally.operators.flatten import with_location
from skytally.operators.keys import with_row_number
from skytally.schemas import MEASURES


def history(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return every reading with its location's name and country."""
    return with_location(readings, locations).select(
        "location_name", "country", "reading_time", *MEASURES, "fetched_at"
    )


def get_reporting_locations(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the name and country of each location that has a reading."""
    return with_location(readings.select("location_id").distinct(), locations).select(
        "location_name", "country"
    )


def get_country_options(reporting_locations: DataFrame) -> DataFrame:
    """Return the country filter options, numbered in code point order."""
    numbered = with_row_number(
        reporting_locations.select("country").dropna().distinct(), ["country"]
    )
    return numbered.select("country", F.col("position").cast("int")).orderBy("position")


def get_location_options(reporting_locations: DataFrame) -> DataFrame:
    """Return the location filter options per `country_choice`, where null means all countries."""
    country_choices = F.array_distinct(F.array(F.lit(None).cast("string"), "country"))
    options = reporting_locations.select(
        F.explode(country_choices).alias("country_choice"), "location_name"
    )
    return with_row_number(
        options, ["location_name"], within=["country_choice"]
    ).orderBy("country_choice", "position")


def get_locations_in_country(
    reporting_locations: DataFrame, country: str | None
) -> DataFrame:
    """Return the locations in `country`, or all locations if it is None, numbered in code point order."""
    options = (
        reporting_locations
        if country is None
        else reporting_locations.filter(F.col("country") == country)
    )
    return with_row_number(options.select("location_name"), ["location_name"]).orderBy(
        "position"
    )


def filter_by_location(
    df: DataFrame, name: str, country: str | None = None
) -> DataFrame:
    """Filter rows by `location_name` and, if given, by country."""
    filtered = df.filter(F.col("location_name") == name)
    return filtered if country is None else filtered.filter(F.col("country") == country)


def get_location_history(
    readings: DataFrame, locations: DataFrame, name: str, country: str | None = None
) -> DataFrame:
    """Return one location's readings, newest first. Its id is looked up first to allow predicate pushdown."""
    location = filter_by_location(
        locations.withColumnRenamed("name", "location_name"), name, country
    ).limit(1)
    location_readings = readings.filter(
        F.col("location_id") == location.select("id").scalar()
    )
    return history(location_readings, F.broadcast(location)).orderBy(
        F.desc("reading_time")
    )


def latest_conditions(
    readings: DataFrame, location: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Return each location's latest reading, including null measures, and its reading count. Supports streaming."""
    return readings.groupBy(*location).agg(
        F.max("reading_time").alias("reading_time"),
        *(F.max_by(measure, "reading_time").alias(measure) for measure in MEASURES),
        F.count("*").alias("reading_count"),
    )


def join_condition_locations(conditions: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace the location id in the output of `latest_conditions` with the location's name and country."""
    return with_location(conditions, locations).select(
        "location_name", "country", "reading_time", *MEASURES, "reading_count"
    )


def unpivot_measures(df: DataFrame, *extra_id_columns: str) -> DataFrame:
    """Unpivot the history to long format for charts, with one row per reading and measure."""
    values = [F.col(measure).cast("double").alias(measure) for measure in MEASURES]
    return df.unpivot(
        ["location_name", "reading_time", *extra_id_columns], values, "metric", "value"
    )


def page(
    summary: DataFrame,
    readings: DataFrame,
    locations: DataFrame,
    country: str | None,
    location: str | None,
) -> DataFrame:
    """Build a dashboard page as `(section, position, label, reading_time, value)` rows.

    `summary` is the output of `join_condition_locations`. The sections are the `countries` and `locations` filter
    options, the selected location's `summary`, and a chart per measure. If `location` is not among the options, the
    first option is selected.
    """
    location_options = get_locations_in_country(summary, country)
    sections = [
        get_country_options(summary).selectExpr(
            "'countries' AS section", "position", "country AS label"
        ),
        location_options.selectExpr(
            "'locations' AS section", "position", "location_name AS label"
        ),
    ]
    selected = location_options.orderBy(
        ~F.col("location_name").eqNullSafe(location), "position"
    ).first()
    name = selected and selected.location_name

    metrics = F.array(
        *(
            F.struct(F.lit(position), F.lit(label), F.col(label)).cast(
                "struct<position:int,label:string,value:double>"
            )
            for position, label in enumerate([*MEASURES, "reading_count"], start=1)
        )
    )
    latest = filter_by_location(summary, name).select(
        F.lit("summary").alias("section"), "reading_time", F.inline(metrics)
    )
    charts = unpivot_measures(
        with_row_number(
            get_location_history(readings, locations, name), ["reading_time"]
        ),
        "position",
    )
    sections += [
        latest,
        charts.withColumnsRenamed({"metric": "section", "location_name": "label"}),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    return combined.select("section", "position", "label", "reading_time", "value")


def with_local_time(df: DataFrame, time_zone: str) -> DataFrame:
    """Add `local_time` and `local_date` for display, leaving `reading_time` unchanged."""
    local_time = to_local_time("reading_time", time_zone)
    return df.withColumns(
        {"local_time": local_time, "local_date": local_time.cast("date")}
    )
