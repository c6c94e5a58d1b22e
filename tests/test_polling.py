"""Tests for polling, using mock transports. No network connections are opened."""

import io
import json
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from skytally.jobs.poll import poll, get_poll_results
from skytally.schemas import POLL_POINTS, RESPONSES
from skytally.sources import service
from skytally.sources.service import LiveService, RecordedService, read_poll_points
from tests.helpers import (
    assert_same_rows,
    time_at,
    make_response_body,
    make_df,
    make_response,
    collect_rows,
    stop_at_publishing,
    values,
)

SCENARIOS = ["fine", "slow once", "always slow", "unreachable", "refused", "garbled"]


def points(spark, names=SCENARIOS):
    return make_df(
        spark,
        POLL_POINTS,
        (dict(name=name, lat=index, lon=-0.5) for index, name in enumerate(names)),
    )


def make_mock_service(log_path: Path) -> LiveService:
    """Build a mock service that uses latitude as an index into `SCENARIOS` and logs every sleep and request to a file."""
    log_path.touch()
    response_body = make_response_body()

    def log_event(event):
        with log_path.open("a") as log_file:
            print(json.dumps(event), file=log_file)

    def mock_transport(url, timeout):
        already_requested = url in log_path.read_text()
        log_event([url, timeout])
        latitude = float(parse_qs(urlsplit(url).query)["latitude"][0])
        if latitude == 1 and not already_requested:
            raise TimeoutError
        if latitude in (2, 3):
            raise URLError(
                TimeoutError() if latitude == 2 else ConnectionRefusedError()
            )
        return {4: (503, "{}"), 5: (200, "<html>")}.get(latitude, (200, response_body))

    return LiveService(
        "https://weather.example/now", transport=mock_transport, sleep=log_event
    )


def read_events(log_path: Path) -> list:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_poll_requests_three_measures_in_utc(spark, store, tmp_path):
    poll(
        store,
        points(spark, ["fine"]),
        [time_at(0)],
        make_mock_service(tmp_path / "log"),
    )
    _, (url, timeout) = read_events(tmp_path / "log")
    assert timeout == 15
    assert parse_qs(urlsplit(url).query) == {
        "latitude": ["0.0"],
        "longitude": ["-0.5"],
        "current": ["temperature_2m,relative_humidity_2m,wind_speed_10m"],
        "timezone": ["UTC"],
    }


def test_rerun_skips_stored_responses_and_later_runs_get_new_ids(
    spark, store, tmp_path
):
    mock_service = make_mock_service(tmp_path / "log")
    with stop_at_publishing(RESPONSES.name, after=True):
        poll(store, points(spark), [time_at(0)], mock_service)
    assert [
        poll(store, points(spark), run_times, mock_service)
        for run_times in ([time_at(0)], [time_at(0)], [time_at(0), time_at(1)])
    ] == [2, 0, 7]
    assert len(read_events(tmp_path / "log")[1::2]) == 6 + 2 + 7
    assert len(set(values(store.read(RESPONSES), "request_id"))) == 12


def test_extended_list_in_same_hour_polls_only_added_points_including_duplicates(
    spark, store, tmp_path
):
    mock_service = make_mock_service(tmp_path / "log")
    initial_df = points(spark, ["fine"])
    assert poll(store, initial_df, [time_at(0)], mock_service) == 1
    extended_df = initial_df.union(initial_df).union(points(spark, [None]))
    assert [poll(store, extended_df, [time_at(0)], mock_service) for _ in range(2)] == [
        2,
        0,
    ]
    assert (
        len(set(values(store.read(RESPONSES), "request_id")))
        == len(read_events(tmp_path / "log")[1::2])
        == 3
    )


def test_large_list_is_polled_in_parallel_and_committed_chunks_survive_interruption(
    spark, store, tmp_path
):
    assert LiveService("https://weather.example/now").connections_for(14_600) == 17
    mock_service = replace(
        make_mock_service(tmp_path / "log"), run_seconds=30, chunk_requests=5
    )
    points_df = make_df(
        spark,
        POLL_POINTS,
        (dict(name=str(lat), lat=lat, lon=0) for lat in range(10, 40)),
    )
    with stop_at_publishing(RESPONSES.name, after=True):
        poll(store, points_df, [time_at(0)], mock_service)
    assert 0 < poll(store, points_df, [time_at(0)], mock_service) < 30
    assert len(set(values(store.read(RESPONSES), "request_id"))) == 30
    assert sum(isinstance(event, list) for event in read_events(tmp_path / "log")) == 30


def test_recorded_responses_match_by_exact_or_null_name_and_lowest_request_id(
    spark, store
):
    recorded_responses = [
        make_response(2, "a", http_status=500),
        make_response(1, "a"),
        make_response(3, None, transport_error="timeout"),
    ]
    poll(
        store,
        points(spark, ["a", "a", "A", None]),
        [time_at(12)],
        RecordedService(make_df(spark, RESPONSES, recorded_responses)),
    )
    assert_same_rows(
        collect_rows(get_poll_results(store), "name", "attempts", "status"),
        [
            ("a", 1, "ok"),
            ("a", 1, "ok"),
            ("A", 1, "connection_error"),
            (None, 2, "connection_error"),
        ],
    )


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", None, io.BytesIO(b"too many"))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get("https://weather.example/now", 1) == (429, "too many")


def test_read_poll_points_applies_declared_schema(spark, tmp_path):
    (tmp_path / "points.csv").write_text(
        'name,country,lat,lon\n"Aldmoor, ""Old""",,1,-2.5\n007,12,north,3\n'
    )
    (tmp_path / "points.json").write_text('{"lon": 3, "name": "Corrin", "lat": 1.25}\n')
    csv_rows = collect_rows(read_poll_points(spark, f"{tmp_path}/points.csv"))
    assert csv_rows == [('Aldmoor, "Old"', None, 1, -2.5), ("007", "12", None, 3)]
    assert collect_rows(read_poll_points(spark, f"{tmp_path}/points.json")) == [
        ("Corrin", None, 1.25, 3)
    ]
