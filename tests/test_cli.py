"""End-to-end CLI tests, from ingestion into an empty store through search."""

import csv
import shutil
from functools import partial

import pytest

from skytally import cli
from skytally.plans.catalog import PLANS
from skytally.schemas import LOCATIONS, READINGS, WAREHOUSE
from skytally.sources.service import LiveService
from skytally.sources.store import Store
from skytally.streaming.summaries import current_conditions
from tests.helpers import make_response_body, collect_by_key


@pytest.fixture
def run(spark, capsys, monkeypatch, tmp_path):
    for setting in ("store", "landing", "warehouse", "results"):
        monkeypatch.setenv(f"SKYTALLY_{setting.upper()}", str(tmp_path / setting))
    monkeypatch.setenv("SKYTALLY_SOURCE", str(tmp_path / "store"))
    monkeypatch.setenv("SKYTALLY_MODEL", "hashing")

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.mark.parametrize(
    ("command", "variable"),
    [
        ("ingest", "SKYTALLY_LANDING"),
        ("ingest", "SKYTALLY_STORE"),
        ("sync", "SKYTALLY_WAREHOUSE"),
    ],
)
def test_command_exits_on_missing_env_var(
    run, capsys, monkeypatch, tmp_path, command, variable
):
    monkeypatch.delenv(variable)
    with pytest.raises(SystemExit):
        run(command)
    assert variable in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_poll_to_search_end_to_end(run, tmp_path, monkeypatch):
    (tmp_path / "points.csv").write_text(
        "name,country,lat,lon\nAldmoor,Verland,1,2\nBrackwell,,3,4\n"
    )
    response = 200, make_response_body()
    monkeypatch.setattr(
        cli,
        "LiveService",
        partial(LiveService, transport=lambda url, timeout: response),
    )
    monkeypatch.setenv("SKYTALLY_SERVICE_URL", "https://weather.example/now")
    assert run("poll", "--points", tmp_path / "points.csv") == "landed 2 attempts"
    assert run("ingest", "--days", 1) == "stored 2 readings and 2 locations, rejected 0"
    assert [run("sync"), run("sync", "--lookback-hours", 72)] == [
        "copied 2 readings",
        "copied 0 readings",
    ]
    assert [run("embed"), run("embed", "--again")] == [
        "embedded 2 readings",
        "embedded 2 readings again",
    ]
    assert [run("index"), run("index", "--append")] == [
        "built 1 lists",
        "added 0 vectors",
    ]
    assert "Brackwell" in run("search", "Aldmoor", "--limit", 1)
    assert "mild weather" not in run("search-text", "heatwave")
    page = run("dashboard", "--country", "Verland", "--location", "Aldmoor")
    assert "reading_count" in page and "Brackwell" not in page
    assert "|4 " in run(
        "sql",
        "SELECT (SELECT count(*) FROM locations) + count(*) AS total FROM warehouse_readings",
    )

    run(
        "plan",
        "daily_avg_temp",
        "--store",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "report",
        "--format",
        "csv",
    )
    parts = (
        path.read_text().splitlines() for path in (tmp_path / "report").glob("*.csv")
    )
    rows = (row for part in parts for row in csv.DictReader(part))
    assert {row["location_name"]: row["avg_temp"] for row in rows} == {
        "Aldmoor": "20.0",
        "Brackwell": "20.0",
    }


def test_legacy_migration_to_streaming_end_to_end(
    spark, run, store, tmp_path, data_root
):
    (tmp_path / "store").mkdir()
    shutil.copy(data_root / "sf0.001" / "legacy_readings.parquet", store.root)
    run("repair", "time-shift")
    assert (
        run("migrate", "locations")
        == f"migrated {store.read(READINGS).count()} readings"
    )
    run(
        "repair", "countries", "--points", data_root / "sf0.001" / "poll_points.parquet"
    )
    run("compact", READINGS.name)
    assert "decimal(9,6)" in run("setup")
    assert run("stream-sync", "--table", "flat") == "caught up"
    assert "reading_count" in run("stream-summary", "latest-conditions")

    warehouse_df = Store(spark, str(tmp_path / "warehouse")).read(
        WAREHOUSE.named("flat")
    )
    conditions_df = current_conditions(
        Store(spark, str(tmp_path / "results")), store.read(LOCATIONS)
    )
    expected_counts = collect_by_key(
        warehouse_df.groupBy("location_name").count(), "location_name", "count"
    )
    assert (
        expected_counts
        and collect_by_key(conditions_df, "location_name", "reading_count")
        == expected_counts
    )


def test_plan_command_lists_all_plans(run):
    assert [line.partition(": ")[0] for line in run("plan").splitlines()] == list(PLANS)
