"""Poll the weather service for every listed point and write the raw responses to the landing store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import instant
from skytally.operators.fetching import MAX_RETRIES, fetch_status, timed_out
from skytally.operators.keys import assign_ids
from skytally.schemas import RESPONSES
from skytally.sources.parts import get_days_since
from skytally.sources.service import RESPONSE_COLUMNS, WeatherService
from skytally.sources.store import Store
from skytally.sources.tables import Table

LANDED_RESPONSES = RESPONSES.with_columns(lat="double", lon="double")


def poll(
    landing: Store,
    points: DataFrame,
    run_times: Sequence[datetime],
    service: WeatherService,
    max_retries: int = MAX_RETRIES,
) -> int:
    """Poll each point once per run, retrying only timeouts, and return the number of attempts written.

    Requests are side effects that Spark must not recompute, so responses are persisted in chunks before they are used.
    Failures are stored as ordinary rows. A rerun, even with additional points, sends only requests not yet recorded.
    """
    table = landing.table(LANDED_RESPONSES).create()

    def fetch_and_append(requests: DataFrame) -> int:
        return sum(table.append(responses) for responses in service.answer(requests))

    rows_written = fetch_and_append(_build_initial_requests(table, points, run_times))
    for attempt in range(2, max_retries + 2):
        attempts = _read_attempts(table, run_times)
        retries = (
            attempts.filter((F.col("attempt") == attempt - 1) & timed_out())
            .join(
                attempts.filter(F.col("attempt") == attempt), "request_id", "left_anti"
            )
            .withColumn("attempt", F.lit(attempt))
        )
        rows_written += fetch_and_append(retries.drop(*RESPONSE_COLUMNS))
    return rows_written


def get_poll_results(landing: Store, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return the final status of each recorded poll, with the response body if it succeeded."""
    final_attempts = landing.read(
        LANDED_RESPONSES, ~timed_out() | (F.col("attempt") > max_retries)
    )
    return final_attempts.withColumn("status", fetch_status()).select(
        "run_time",
        F.col("location_name").alias("name"),
        "country",
        "lat",
        "lon",
        F.col("attempt").alias("attempts"),
        "status",
        F.when(F.col("status") == "ok", F.col("body")).alias("body"),
    )


def _read_attempts(table: Table, run_times: Sequence[datetime]) -> DataFrame:
    return table.read(get_days_since(min(run_times))).filter(
        F.col("run_time").isin(*map(instant, run_times))
    )


def _build_initial_requests(
    table: Table, points: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Build a request for each run and point with no recorded attempt. Duplicate points each get their own request."""
    runs = F.explode(F.array(*map(instant, sorted(set(run_times))))).alias("run_time")
    expected = points.select(
        runs, F.col("name").alias("location_name"), "country", "lat", "lon"
    )
    pending = expected.exceptAll(
        _read_attempts(table, run_times)
        .filter(F.col("attempt") == 1)
        .select(expected.columns)
    )
    requests = assign_ids(pending, expected.columns, after=table.highest_id())
    return requests.withColumnRenamed("id", "request_id").withColumn(
        "attempt", F.lit(1)
    )
