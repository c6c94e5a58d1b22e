"""Plans for the dashboard's queries."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs.dashboard import Dashboard
from skytally.operators import views
from skytally.operators.flatten import flatten, with_location
from skytally.plans.inputs import load_readings_and_locations
from skytally.schemas import MEASURES
from skytally.sources.store import Store

DEFAULT_COUNTRY = "Velmorrath"
DEFAULT_LOCATION = "Port Ozrevane"
LOCAL_TIME_VIEW = "readings_local_time"


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined history shared by all views, oldest first. The snapshot is cached for five minutes."""
    return _get_dashboard(spark, data_dir).snapshot().orderBy("reading_time")


def cached_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with their latest values. The result is cached in memory for five minutes."""
    return _get_dashboard(spark, data_dir).overview()


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    country: str | None = DEFAULT_COUNTRY,
    location: str | None = DEFAULT_LOCATION,
) -> DataFrame:
    """Return the page data for a country and location: both option lists, the latest values and three charts."""
    return _get_dashboard(spark, data_dir).page(country, location)


def country_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the country filter."""
    return views.get_country_options(
        views.get_reporting_locations(*load_readings_and_locations(spark, data_dir))
    )


def location_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the location filter, per country and across all countries."""
    return views.get_location_options(
        views.get_reporting_locations(*load_readings_and_locations(spark, data_dir))
    )


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and the reading count for each location."""
    readings, locations = load_readings_and_locations(spark, data_dir)
    return views.join_condition_locations(views.latest_conditions(readings), locations)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's temperature, humidity and wind time series in long format."""
    return views.unpivot_measures(
        views.history(*load_readings_and_locations(spark, data_dir))
    )


def reading_history(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_LOCATION,
    country: str | None = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return all readings for the given location, newest first."""
    return views.get_location_history(
        *load_readings_and_locations(spark, data_dir), name, country
    )


def filter_location(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_LOCATION,
    country: str | None = None,
) -> DataFrame:
    """Filter the denormalized readings by location name and, if given, by country."""
    return views.filter_by_location(
        flatten(*load_readings_and_locations(spark, data_dir)), name, country
    )


def local_time_view(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Bangkok"
) -> DataFrame:
    """Return the readings with their local time in `zone` and register them as the `readings_local_time` temp view."""
    localized_df = views.with_local_time(
        with_location(*load_readings_and_locations(spark, data_dir)), zone
    )
    view_df = localized_df.select(
        "id", "location_name", "reading_time", "local_time", "local_date", *MEASURES
    )
    view_df.createOrReplaceTempView(LOCAL_TIME_VIEW)
    return view_df


@lru_cache(maxsize=16)
def _get_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(Store(spark, data_dir))
