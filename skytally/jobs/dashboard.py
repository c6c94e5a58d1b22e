"""Serve all dashboard views from one consistent snapshot of the store."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from skytally.operators import views
from skytally.schemas import LOCATIONS, READINGS
from skytally.sources.store import Source


@dataclass
class _Snapshot:
    readings: DataFrame
    locations: DataFrame
    taken_at: float

    @cached_property
    def summary(self) -> DataFrame:
        """One row per location with readings, which is enough to serve the filter options and latest values."""
        return views.join_condition_locations(
            views.latest_conditions(self.readings), self.locations
        )


class Dashboard:
    """Views over a point-in-time snapshot of the store, refreshed after `ttl_seconds`.

    Store files are immutable, so retaining the file list gives a snapshot at no cost, regardless of table size. The
    per-location summary is cached, so only a snapshot's first view scans all readings. `cache=True` also persists
    both tables on the executors, which is required for a stable snapshot of a database source.
    """

    def __init__(
        self,
        source: Source,
        ttl_seconds: float = 300,
        cache: bool = False,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._source = source
        self._ttl_seconds = ttl_seconds
        self._cache = cache
        self._clock = clock
        self._snapshot: _Snapshot | None = None
        self._cached: list[DataFrame] = []

    def snapshot(self) -> DataFrame:
        """Return the snapshot's readings joined with their locations."""
        current = self._current()
        return views.history(current.readings, current.locations)

    def release(self) -> None:
        """Discard the snapshot and unpersist its cached DataFrames. The next view reloads from the store."""
        while self._cached:
            self._cached.pop().unpersist()
        self._snapshot = None

    def latest(self) -> DataFrame:
        return self._summary(self._current())

    def countries(self) -> DataFrame:
        return views.get_country_options(self.latest())

    def locations(self, country: str | None = None) -> DataFrame:
        return views.get_locations_in_country(self.latest(), country)

    def overview(self) -> DataFrame:
        """Return all locations with their latest values."""
        summary = self.latest()
        return views.get_locations_in_country(summary, None).join(
            summary, "location_name"
        )

    def series(self, location: str, country: str | None = None) -> DataFrame:
        return views.unpivot_measures(self.history(location, country)).orderBy(
            "metric", "reading_time"
        )

    def history(self, location: str, country: str | None = None) -> DataFrame:
        current = self._current()
        return views.get_location_history(
            current.readings, current.locations, location, country
        )

    def page(
        self, country: str | None = None, location: str | None = None
    ) -> DataFrame:
        """Return all page data for the selected country and location; see `views.page`."""
        current = self._current()
        return views.page(
            self._summary(current),
            current.readings,
            current.locations,
            country,
            location,
        )

    def _current(self) -> _Snapshot:
        if (
            self._snapshot is None
            or self._clock() - self._snapshot.taken_at >= self._ttl_seconds
        ):
            self.release()
            tables = [self._source.read(READINGS), self._source.read(LOCATIONS)]
            self._cached = [df.persist() for df in tables if self._cache]
            self._snapshot = _Snapshot(*tables, self._clock())
        return self._snapshot

    def _summary(self, snapshot: _Snapshot) -> DataFrame:
        if not snapshot.summary.is_cached:
            self._cached.append(snapshot.summary.persist())
        return snapshot.summary
