"""Live and recorded weather service clients that turn a DataFrame of requests into responses."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.payloads import MEASURE_KEYS
from skytally.schemas import POLL_POINTS, RESPONSES, to_ddl
from skytally.sources.files import checkpoint

RESPONSE_COLUMNS = {
    name: RESPONSES.columns[name]
    for name in ("transport_error", "http_status", "body", "fetched_at")
}

Transport = Callable[[str, float], tuple[int, str]]
"""Fetches a URL with a timeout and returns `(status, body)`. Raises `TimeoutError` or another `OSError` on failure."""


class WeatherService(Protocol):
    def answer(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Attempt each request `(request_id, run_time, attempt, location_name, lat, lon, ...)` once.

        Yield the rows with `RESPONSE_COLUMNS` added, in chunks intended to be written separately.
        """


def read_poll_points(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained polling list as CSV with a header, JSON Lines or Parquet, based on its extension."""
    file_format = next(
        (extension for extension in ("csv", "json") if path.endswith(f".{extension}")),
        "parquet",
    )
    reader = spark.read.schema(to_ddl(POLL_POINTS.columns)).options(
        header=True, enforceSchema=False, escape='"'
    )
    return reader.load(path, file_format)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveService:
    """A client that calls `url` from the executors, rate limited by `connections` and `pause_seconds`.

    If `connections` is unset, enough are used to finish within `run_seconds`, assuming one second per response.
    Each chunk has about `chunk_requests` requests per connection, which limits the work lost on interruption or retry.
    """

    url: str
    connections: int | None = None
    run_seconds: float = 1800
    chunk_requests: int = 100
    timeout_seconds: float = 15
    retry_delay_seconds: float = 2
    pause_seconds: float = 1
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def connections_for(self, num_requests: int) -> int:
        return self.connections or max(
            1, math.ceil(num_requests * (self.pause_seconds + 1) / self.run_seconds)
        )

    def answer(self, requests: DataFrame) -> Iterator[DataFrame]:
        requests = checkpoint(requests)
        num_requests = requests.count()
        connections = self.connections_for(num_requests)
        num_chunks = math.ceil(num_requests / (connections * self.chunk_requests))
        for chunk in range(num_chunks):
            yield self._answered(
                requests.filter(
                    F.pmod(F.xxhash64("request_id"), F.lit(num_chunks)) == chunk
                ),
                connections,
            )

    def _answered(self, requests: DataFrame, connections: int) -> DataFrame:
        response_type = pa.struct(
            zip(
                RESPONSE_COLUMNS,
                [pa.string(), pa.int32(), pa.string(), pa.timestamp("us", "UTC")],
            )
        )

        @F.arrow_udf(to_ddl(RESPONSE_COLUMNS))
        def fetch_responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pause_seconds = 0
            for batch in batches:
                responses = []
                for request in batch.to_pylist():
                    self.sleep(
                        self.retry_delay_seconds
                        if request["attempt"] > 1
                        else pause_seconds
                    )
                    responses.append(
                        (*self._ask(request["lat"], request["lon"]), datetime.now(UTC))
                    )
                    pause_seconds = self.pause_seconds
                yield pa.array(responses, response_type)

        response_col = fetch_responses.asNondeterministic()(
            F.struct("lat", "lon", "attempt")
        )
        repartitioned_df = requests.repartition(connections, "request_id")
        return repartitioned_df.withColumn("answer", response_col).select(
            *requests.columns, "answer.*"
        )

    def _ask(
        self, lat: float | None, lon: float | None
    ) -> tuple[str | None, int | None, str | None]:
        measures = ",".join(MEASURE_KEYS.values())
        query = urlencode(
            {"latitude": lat, "longitude": lon, "current": measures, "timezone": "UTC"}
        )
        try:
            return None, *self.transport(
                f"{self.url}{'&' if '?' in self.url else '?'}{query}",
                self.timeout_seconds,
            )
        except (OSError, HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            return "timeout" if timed_out else "connection", None, None


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses by run time, location name and attempt. Unmatched requests get a connection error."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> Iterator[DataFrame]:
        recorded_df = self.responses.groupBy(
            "run_time", "attempt", F.col("location_name").alias("recorded_name")
        ).agg(F.min_by(F.struct(*RESPONSE_COLUMNS), "request_id").alias("answer"))
        join_condition = (
            (F.col("asked.run_time") == F.col("recorded.run_time"))
            & (F.col("asked.attempt") == F.col("recorded.attempt"))
            & F.col("location_name").eqNullSafe(F.col("recorded_name"))
        )
        fallback_response = F.struct(
            F.lit("connection").alias("transport_error"),
            F.lit(None).cast("int").alias("http_status"),
            F.lit(None).cast("string").alias("body"),
            F.col("asked.run_time").alias("fetched_at"),
        )
        # Force a sort-merge join: bodies compress so well that Spark would underestimate their size and broadcast them.
        yield (
            requests.alias("asked")
            .join(recorded_df.alias("recorded").hint("merge"), join_condition, "left")
            .withColumn("answer", F.coalesce("answer", fallback_response))
            .select("asked.*", "answer.*")
        )
