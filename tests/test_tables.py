"""Tests for stored tables: schema enforcement, atomic writes, partition pruning and upserts."""

import json
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from skytally.jobs import setup, sql
from skytally.plans.loading import create_tables
from skytally.schemas import LOCATIONS, READINGS, WAREHOUSE, TableSpec
from skytally.settings import MissingSettingError
from skytally.sources.files import new_work_dir
from skytally.sources.parts import collect_distinct_days
from skytally.sources.store import Store
from skytally.sources.tables import MissingTableError, SchemaMismatchError
from tests.helpers import (
    time_at,
    collect_by_key,
    connect_duckdb,
    make_df,
    make_locations,
    get_executed_plan,
    make_readings,
    collect_rows,
    session_settings,
    stop_at_publishing,
    values,
)

SCORES_SPEC = TableSpec("scores", {"name": "string", "score": "int"}, key=("name",))


def list_store_paths(store: Store) -> set[Path]:
    return set(Path(store.root).rglob("*"))


def test_missing_table_or_store_root_raises(spark, store):
    with pytest.raises(MissingTableError):
        store.read(READINGS)
    with pytest.raises(MissingSettingError):
        Store(spark, "")


def test_empty_append_writes_no_files(spark, store):
    table = store.table(READINGS)
    assert table.append(make_readings(spark, {1: [(0, 10), (30, 11)]})) == 2
    paths_before = list_store_paths(store)
    assert table.append(table.read().limit(0)) == 0
    assert list_store_paths(store) == paths_before


def test_append_with_load_id_is_idempotent_across_compaction(spark, store):
    table = store.table(READINGS)
    batch = make_readings(spark, {1: [(0, 10)]})
    assert [table.append(batch, load=4), table.append(batch, load=4)] == [1, 0]
    table.compact()
    assert table.append(batch, load=4) == 0
    assert table.read().count() == 1


def test_null_in_required_column_rejects_entire_load(spark, store):
    table = store.table(LOCATIONS).create()
    paths_before = list_store_paths(store)
    with pytest.raises(Exception, match="locations.name must not be null"):
        table.append(make_locations(spark, "Aldmoor", None))
    assert list_store_paths(store) == paths_before


@pytest.mark.parametrize("change", ["append", "replace"])
def test_interrupted_write_leaves_table_unchanged(spark, store, change):
    table = store.table(LOCATIONS)
    table.append(make_locations(spark, "Aldmoor"))
    with stop_at_publishing(LOCATIONS.name):
        getattr(table, change)(make_locations(spark, "Brackwell"))
    assert values(table.read(), "name") == ["Aldmoor"]


def test_read_returns_snapshot_isolated_from_later_writes(spark, store):
    table = store.table(LOCATIONS)
    table.append(make_locations(spark, "Aldmoor"))
    snapshot_df = table.read()
    table.append(make_locations(spark, "Brackwell"))
    table.replace(table.read().withColumn("name", F.upper("name")))
    assert values(snapshot_df, "name") == ["Aldmoor"]
    assert sorted(values(table.read(), "name")) == ["ALDMOOR", "BRACKWELL"]


def test_column_type_mismatch_raises(store):
    store.table(WAREHOUSE.with_columns(country="bigint")).create()
    with pytest.raises(SchemaMismatchError, match="country"):
        store.read(WAREHOUSE)


def test_day_filter_prunes_partitions_from_file_listing(spark, store):
    table = store.table(READINGS)
    table.append(
        make_readings(spark, {1: [(-9000, 0), (0, 1), (24, 2), (25, 3), (9000, 4)]})
    )

    def get_input_days(df):
        return sorted(
            Path(file).parent.name.removeprefix("day=") for file in df.inputFiles()
        )

    assert sorted(values(table.read_after(time_at(24)), "temperature_c")) == [3, 4]
    assert get_input_days(table.read_after(time_at(24))) == ["2026-01-06", "2027-01-15"]
    assert get_input_days(
        table.read(
            collect_distinct_days(
                make_readings(spark, {1: [(5,), (99,)]}), "reading_time"
            )
        )
    ) == ["2026-01-05"]
    assert table.read_after(time_at(10_000)).isEmpty()
    assert table.newest_day() == date(2027, 1, 15)


def test_day_filter_is_pushed_down_to_preexisting_parquet(spark, store):
    history = make_readings(spark, {1: [(hour,) for hour in range(0, 240, 12)]})
    history.write.parquet(f"{store.root}/{READINGS.name}.parquet")
    filtered_df = store.read(
        READINGS,
        collect_distinct_days(
            make_readings(spark, {1: [(1,), (25,), (200,)]}), "reading_time"
        ),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_executed_plan(filtered_df).partition("PushedFilters")[2]
    assert (
        pushed_filters.count("GreaterThanOrEqual(reading_time")
        == pushed_filters.count("LessThan(reading_time")
        == 2
    )
    assert sorted(values(filtered_df, "reading_time")) == [
        time_at(hour) for hour in (0, 12, 24, 36, 192, 204)
    ]


def test_highest_id_does_not_read_data_files(spark, store):
    make_readings(spark, {1: [(0,)]}, first_id=700).write.parquet(
        f"{store.root}/{READINGS.name}.parquet"
    )
    store.table(READINGS).append(make_readings(spark, {1: [(1,)]}, first_id=5))
    store.table(READINGS).compact()
    # Deliberately corrupt the data files so that any attempt to read them fails.
    for path in Path(store.root).rglob("part-*.parquet"):
        path.write_text("not Parquet")
    assert store.table(READINGS).highest_id() == 700


def test_append_py4j_call_count_does_not_grow_with_load_history(spark, store):
    table = store.table(READINGS)
    client = spark.sparkContext._gateway._gateway_client

    def count_hourly_job_calls(hour: int) -> int:
        batch = make_readings(spark, {1: [(hour,)]})
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            assert (
                table.read(collect_distinct_days(batch, "reading_time")).isEmpty()
                and table.highest_id()
                and table.newest_day()
            )
            table.append(batch)
        return sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list)

    table.append(make_readings(spark, {1: [(0,)]}))
    baseline_calls = count_hourly_job_calls(24)
    metadata = table.description()
    table_dir = table.folder()
    for load_id in range(3, 8761):
        Path(table_dir, f"load={load_id}").mkdir()
    Path(table_dir, "load=8760", "_table.json").write_text(
        json.dumps(metadata | {"last_load": 8760})
    )
    assert 0 < count_hourly_job_calls(8760) <= 1.05 * baseline_calls
    assert table.last_load() == 8761


def test_falls_back_to_directory_listing_without_load_metadata(spark, store):
    table = store.table(READINGS).create()
    table.append(make_readings(spark, {1: [(0, 1), (24, 2)]}, first_id=7))
    legacy_store = Store(spark, f"{store.root}-older")
    shutil.copytree(
        store.root,
        legacy_store.root,
        ignore=lambda path, _: ["_table.json"] if "load=" in path else [],
    )
    assert (
        legacy_store.table(READINGS).last_load(),
        legacy_store.table(READINGS).highest_id(),
    ) == (1, 8)
    assert values(legacy_store.read_after(READINGS, time_at(1)), "temperature_c") == [2]


def test_partition_overwrite_also_replaces_preexisting_parquet_rows(spark, store):
    make_readings(spark, {1: [(0, 1), (24, 2), (48, 3)]}).write.parquet(
        f"{store.root}/{READINGS.name}.parquet"
    )
    table = store.table(READINGS)
    table.append(make_readings(spark, {1: [(25, 4)]}))
    table.append(
        make_readings(spark, {1: [(26, 5)]}), replacing=["2026-01-06", "2026-01-07"]
    )
    table.append(make_readings(spark, {1: [(27, 6)]}))
    assert sorted(values(table.read(), "temperature_c")) == [1, 5, 6]
    assert sorted(values(table.read_after(time_at(23)), "temperature_c")) == [5, 6]
    assert table.compact() == 3


def test_sql_resolves_tables_by_name_and_includes_later_loads(spark, store):
    make_locations(spark, "Aldmoor").write.parquet(f"{store.root}/locations.parquet")
    for score in (1, 2):
        store.keyed_table(SCORES_SPEC).upsert(
            make_df(spark, SCORES_SPEC, [{"name": "Brackwell", "score": score}])
        )
    assert sql.register_temp_views(store) == ["locations", "scores"]
    store.table(LOCATIONS).append(make_locations(spark, "Brackwell"))
    statement = (
        "SELECT name, score FROM locations LEFT JOIN scores USING (name) ORDER BY name"
    )
    for session in (spark, spark.newSession()):
        assert collect_rows(sql.query(statement, Store(session, store.root))) == [
            ("Aldmoor", None),
            ("Brackwell", 2),
        ]


def test_working_copy_uses_shared_directory_and_leaves_original_unchanged(spark, store):
    make_locations(spark, "Aldmoor").write.parquet(f"{store.root}/locations.parquet")
    paths_before = list_store_paths(store)
    copy = store.working_copy()
    copy.table(LOCATIONS).append(make_locations(spark, "Brackwell"))
    flagged_df = copy.table(LOCATIONS).read_marking_appended("new")
    assert collect_by_key(flagged_df, "name", "new") == {
        "Aldmoor": False,
        "Brackwell": True,
    }
    copy.table(LOCATIONS).replace(make_locations(spark, "Corrin"))
    assert values(copy.read(LOCATIONS), "name") == ["Corrin"]
    assert list_store_paths(store) == paths_before
    assert Path(copy.root).parent == Path(new_work_dir(spark)).parent
    assert copy.root.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_new_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_returns_latest_state_per_key(spark, store):
    table = store.keyed_table(SCORES_SPEC)
    for batch in ({"a": 1, "b": 1, "c": 1}, {"a": 2, "b": None, "c": None}, {"c": 3}):
        table.upsert(
            spark.createDataFrame(list(batch.items()), "name string, score int"),
            F.isnull("score"),
        )
    assert collect_by_key(table.read(), "name", "score") == {"a": 2, "c": 3}
    assert table.compact() == 2
    table.upsert(make_df(spark, SCORES_SPEC, [{"name": "a", "score": 5}]))
    assert collect_by_key(table.read(), "name", "score") == {"a": 5, "c": 3}


def test_create_and_load_tables_are_idempotent(spark, store, data_root):
    source = Store(spark, str(data_root / "sf0.001"))
    setup.create_tables(store)
    setup.load_tables(store, source)
    paths_before = list_store_paths(store)
    setup.create_tables(store)
    setup.load_tables(store, source)
    assert list_store_paths(store) == paths_before
    parquet_df = spark.read.parquet(store.table(READINGS).folder()).drop("load", "day")
    assert parquet_df.dtypes == list(READINGS.columns.items())


def test_schema_report_matches_loaded_tables(spark, data_root):
    data_dir, expected = data_root / "sf0.001", []
    required = {
        "id",
        "name",
        "location_name",
        "location_id",
        "latitude",
        "longitude",
        "reading_time",
    }
    for table in ("legacy_readings", "locations", "weather_readings"):
        for position, (name, data_type) in enumerate(
            spark.read.parquet(f"{data_dir}/{table}.parquet").dtypes, start=1
        ):
            counts = (
                connect_duckdb(data_dir)
                .execute(f"SELECT count(*), count(*) - count({name}) FROM {table}")
                .fetchone()
            )
            expected.append(
                (table, name, position, data_type, name in required, *counts)
            )
    assert collect_rows(create_tables(spark, str(data_dir))) == expected
