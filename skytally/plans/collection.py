"""Plans for polling the weather API and parsing its responses."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import from_micros
from skytally.jobs.poll import LANDED_RESPONSES, poll, get_poll_results
from skytally.operators import fetching, locations, parsing
from skytally.operators.frames import repartition_small_scan
from skytally.schemas import LOCATIONS, POLL_POINTS, READINGS, RESPONSES
from skytally.sources.service import RecordedService
from skytally.sources.store import Store, create_empty_store

_RUNS_PER_POLL = 24 * 31


def location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of locations to poll using its declared schema."""
    return Store(spark, data_dir).read(POLL_POINTS)


def catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog with the store to find new, removed, non-reporting, duplicate and mislocated entries."""
    store = Store(spark, data_dir)
    status = locations.catalog_status(
        store.read(POLL_POINTS), store.read(LOCATIONS), store.read(READINGS)
    )
    return status.select(
        "name",
        "entries",
        "bad_entries",
        "distinct_points",
        "location_id",
        "last_reading_time",
    )


def poll_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run for all catalog locations and return the outcome of each poll."""
    return get_poll_results(_replay_runs(Store(spark, data_dir)))


def http_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded runs and return every request attempt, including retries and failures."""
    return (
        _replay_runs(Store(spark, data_dir)).read(LANDED_RESPONSES).drop("request_id")
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per request. Only timeouts are retried, and only once."""
    return fetching.request_outcomes(
        repartition_small_scan(Store(spark, data_dir).read(RESPONSES))
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request timeouts, failures and successful retries per location."""
    return fetching.reliability(Store(spark, data_dir).read(RESPONSES))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse API responses into flat, typed records with UTC timestamps."""
    return parsing.parsed_payloads(
        repartition_small_scan(Store(spark, data_dir).read(RESPONSES))
    )


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that fail to parse, each with its first error."""
    return parsing.rejected_payloads(
        repartition_small_scan(Store(spark, data_dir).read(RESPONSES))
    )


def utc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's raw timestamp and its value normalized to UTC."""
    return parsing.answered_times(
        repartition_small_scan(Store(spark, data_dir).read(RESPONSES))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types per run to detect schema drift in the API."""
    return parsing.key_census(
        repartition_small_scan(Store(spark, data_dir).read(RESPONSES))
    )


def _replay_runs(source: Store) -> Store:
    responses = source.read(RESPONSES)
    landing_store = create_empty_store(source.spark)
    landing_store.table(LANDED_RESPONSES).create()
    run_time_rows = (
        responses.select(F.unix_micros("run_time")).distinct().toLocalIterator()
    )
    for run_times in batched(
        (from_micros(row[0]) for row in run_time_rows), _RUNS_PER_POLL
    ):
        poll(
            landing_store,
            source.read(POLL_POINTS),
            run_times,
            RecordedService(responses),
        )
    return landing_store
