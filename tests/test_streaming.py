"""Tests that streaming results match batch results regardless of batching, arrival order and restarts."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.operators.flatten import flatten
from skytally.plans import load_sql
from skytally.schemas import EMBEDDINGS, LOCATIONS, PARSED_RECORDS, READINGS, WAREHOUSE
from skytally.sources.encoders import HashingEncoder
from skytally.sources.files import FileSystem
from skytally.sources.store import Store
from skytally.sources.tables import Table
from skytally.streaming import alerts, loading, summaries
from skytally.streaming.feed import FileStreamSource, build_lower_bound_glob
from tests.helpers import (
    assert_same_rows,
    time_at,
    collect_by_key,
    connect_duckdb,
    make_locations,
    make_readings,
    collect_rows,
    stop_at_publishing,
    values,
)


@pytest.fixture
def given(spark, data_root):
    return Store(spark, str(data_root / "sf0.001"))


def run_reference_sql(source: Store, name: str) -> list[tuple]:
    return connect_duckdb(Path(source.root)).execute(load_sql(name)).fetchall()


def replay_with_failure(
    source: Store, spec, landing: Store, start_query, stop_after, order=None
) -> None:
    """Replay a table as three files, injecting a failure on the second. Rows are shuffled unless `order` is set."""
    table = pq.read_table(f"{source.root}/{spec.name}.parquet")
    table = (
        table.sort_by(order)
        if order
        else table.take(np.random.default_rng(2).permutation(len(table)))
    )
    landing_dir = Path(landing.root, f"{spec.name}.parquet")
    batch_size = len(table) // 3 + 1
    landing_dir.mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            table.slice(part * batch_size, batch_size), landing_dir / f"{part}.parquet"
        )
        if part == 1:
            with stop_at_publishing(stop_after.name, after=True):
                start_query().awaitTermination()
        else:
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    "stop_after", [summaries.SEEN_RECORDS, summaries.VALIDATION_COUNTS]
)
def test_redelivered_records_are_counted_exactly_once(given, store, output, stop_after):
    replay_with_failure(
        given,
        PARSED_RECORDS,
        store,
        lambda: summaries.start_validation_counts(FileStreamSource(store), output),
        stop_after,
    )
    assert_same_rows(
        collect_rows(summaries.read_validation_counts(output)),
        run_reference_sql(given, "stream_validation_counts"),
    )


def test_streaming_sync_copies_late_readings_exactly_once(given, store):
    target = given.working_copy()
    store.table(LOCATIONS).append(given.read(LOCATIONS))
    replay_with_failure(
        given,
        READINGS,
        store,
        lambda: loading.start_sync(FileStreamSource(store), target),
        WAREHOUSE,
    )
    assert_same_rows(
        collect_rows(target.read(WAREHOUSE)), run_reference_sql(given, "stream_sync")
    )


def test_embeddings_are_consistent_across_batches(given, store):
    target = given.working_copy()
    replay_with_failure(
        given,
        READINGS,
        store,
        lambda: loading.start_embedding(
            FileStreamSource(store), target, HashingEncoder()
        ),
        EMBEDDINGS,
    )
    appended = collect_rows(
        target.table(EMBEDDINGS)
        .read_marking_appended("new", F.col("has_vector"))
        .filter("new")
        .drop("new")
    )
    assert target.read(EMBEDDINGS).groupBy("id").count().filter("count > 1").isEmpty()
    assert_same_rows(
        (row[:2] for row in appended),
        run_reference_sql(given, "stream_embeddings_without_vectors"),
    )
    pairs = {(text, tuple(vector)) for _, text, vector in appended}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({vector for _, vector in pairs})
    )


def test_late_reading_updates_or_retracts_alert_across_multi_day_gaps(
    spark, store, output
):
    def ingest_and_get_alerts(hours, temperature):
        store.table(READINGS).append(make_readings(spark, {1: [(hours, temperature)]}))
        alerts.start_temperature_alerts(
            FileStreamSource(store), output
        ).awaitTermination()
        alerts_df = alerts.temperature_alerts(output, make_locations(spark, "Aldmoor"))
        return collect_by_key(alerts_df, "reading_time", "previous_time", "temp_diff")

    assert ingest_and_get_alerts(0, 10) == {}
    assert ingest_and_get_alerts(500, 15) == {time_at(500): (time_at(0), 5)}
    assert ingest_and_get_alerts(100, 4) == {
        time_at(100): (time_at(0), -6),
        time_at(500): (time_at(100), 11),
    }
    assert ingest_and_get_alerts(300, None) == {time_at(100): (time_at(0), -6)}


def track_partition_reads(monkeypatch, spec) -> set[str]:
    """Patch `Table.read` and return a set that records the day partitions subsequently read from the given table."""
    partitions_read, original_read = set(), Table.read

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if table.spec.name == spec.name:
            partitions_read.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", read_spy)
    return partitions_read


def test_late_reading_scans_only_own_partition_and_next_with_readings(
    spark, store, output, monkeypatch
):
    daily = [(24 * day, 10) for day in range(10)]
    store.table(READINGS).append(
        make_readings(spark, {1: daily[:2] + daily[5:], 2: daily})
    )
    alerts.start_temperature_alerts(FileStreamSource(store), output).awaitTermination()

    partitions_read = track_partition_reads(monkeypatch, alerts.READING_LINKS)
    store.table(READINGS).append(make_readings(spark, {1: [(30, 20)]}))
    alerts.start_temperature_alerts(FileStreamSource(store), output).awaitTermination()
    assert partitions_read == {"day=2026-01-06", "day=2026-01-10"}
    alerts_df = alerts.temperature_alerts(output, make_locations(spark, "Aldmoor"))
    assert collect_by_key(alerts_df, "reading_time", "temp_diff") == {
        time_at(30): 10,
        time_at(120): -10,
    }


def test_late_reading_merges_sessions_across_midnight(spark, store, output):
    for batch in ([(21.5,), (23,), (26,), (40,)], [(24.5,)], [(22,)]):
        store.table(READINGS).append(make_readings(spark, {1: batch}))
    alerts.start_sessions(
        FileStreamSource(store, max_files=1), output
    ).awaitTermination()
    assert sorted(
        collect_rows(alerts.sessions(output, make_locations(spark, "Aldmoor")))
    ) == [
        ("Aldmoor", time_at(21.5), time_at(26), 5),
        ("Aldmoor", time_at(40), time_at(40), 1),
    ]


def test_late_reading_scans_only_partitions_of_adjacent_sessions(
    spark, store, output, monkeypatch
):
    """The reading falls between a session that ends the day before and one that ends three days later."""
    hours = [0, 47, *range(50, 125), 200, 300]
    store.table(READINGS).append(
        make_readings(spark, {1: zip(hours), 2: zip(range(0, 336, 24))})
    )
    alerts.start_sessions(FileStreamSource(store), output).awaitTermination()

    partitions_read = track_partition_reads(monkeypatch, alerts.SESSIONS)
    store.table(READINGS).append(make_readings(spark, {1: [(48.5,)]}))
    alerts.start_sessions(FileStreamSource(store), output).awaitTermination()
    assert partitions_read == {"day=2026-01-06", "day=2026-01-10"}
    sessions_df = alerts.sessions(output, make_locations(spark, "Aldmoor"))
    assert collect_by_key(sessions_df, "session_start", "reading_count") == {
        time_at(0): 1,
        time_at(47): 77,
        time_at(200): 1,
        time_at(300): 1,
    }


def test_streaming_sync_picks_up_locations_added_after_start(spark, store, output):
    store.table(LOCATIONS).create()
    query = loading.start_sync(
        FileStreamSource(store, every=timedelta(seconds=0.2)), output
    )
    try:
        store.table(LOCATIONS).append(make_locations(spark, "Aldmoor"))
        store.table(READINGS).append(make_readings(spark, {1: [(0, 10)]}))
        # The first call may return based on a file listing that started before the append.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(output.read(WAREHOUSE), "location_name") == ["Aldmoor"]


@pytest.mark.parametrize("first", [0, 9, 42, 109])
def test_lower_bound_glob_matches_starting_version_and_later(spark, tmp_path, first):
    for version in range(125):
        (tmp_path / f"version={version}").mkdir()
    matched = FileSystem(spark, str(tmp_path)).folder_values(
        f"{tmp_path}/version={build_lower_bound_glob(str(first))}"
    )
    assert sorted(map(int, matched)) == list(range(first, 125))


def test_rewriting_source_table_does_not_drop_or_duplicate_readings(
    spark, store, output
):
    table = store.table(READINGS)
    for hour in range(3):
        table.append(make_readings(spark, {1: [(hour, 10)]}))
        table.compact()
        table.append(make_readings(spark, {1: [(hour + 0.5, 20)]}))
        table.append(table.read(), replacing=["2026-01-05"])
        summaries.start_daily_stats(FileStreamSource(store), output).awaitTermination()
    assert collect_rows(
        summaries.daily_stats(output, make_locations(spark, "Aldmoor")),
        "reading_count",
        "avg_temp",
    ) == [(6, 15)]
