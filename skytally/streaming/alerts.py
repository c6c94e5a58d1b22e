"""Streaming temperature alerts and coverage sessions, both of which can be revised by late-arriving readings."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import DAY, to_micros, micros_between, period_start
from skytally.operators.coverage import MAX_GAP, merge_sessions, build_partial_sessions
from skytally.operators.flatten import with_location
from skytally.operators.sensors import JUMP_THRESHOLD_DEGREES
from skytally.operators.sequences import with_lag_and_lead
from skytally.schemas import READINGS, TableSpec
from skytally.sources.files import checkpoint
from skytally.sources.parts import collect_distinct_days
from skytally.sources.store import Store
from skytally.streaming.feed import FileStreamSource

_POINT_COLUMNS = {
    "location_id": "bigint",
    "reading_time": "timestamp",
    "temperature_c": "decimal(4,1)",
}

TEMPERATURE_ALERTS = TableSpec(
    "temperature_alerts",
    {**_POINT_COLUMNS, "previous_time": "timestamp", "temp_diff": "decimal(5,1)"},
    key=("location_id", "reading_time"),
).by_day_of("reading_time")
READING_LINKS = TableSpec(
    "temperature_alert_links",
    {**_POINT_COLUMNS, "previous_time": "timestamp", "previous_temp": "decimal(4,1)"},
).by_day_of("reading_time")
LAST_READINGS = TableSpec(
    "temperature_alert_last_readings",
    {**_POINT_COLUMNS, "days": "array<timestamp>"},
    key=("location_id",),
)
SESSIONS = TableSpec(
    "coverage_sessions",
    {
        "location_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "reading_count": "bigint",
    },
    key=("location_id", "session_end"),
).by_day_of("session_end")
SESSION_DAYS = TableSpec(
    "coverage_session_days",
    {"location_id": "bigint", "days": "array<timestamp>"},
    key=("location_id",),
)


def start_temperature_alerts(
    feed: FileStreamSource, output: Store, threshold: Decimal = JUMP_THRESHOLD_DEGREES
) -> StreamingQuery:
    """Start a stream that maintains alerts for changes of at least `threshold` from a location's previous reading.

    The links table stores each reading with its predecessor, partitioned by reading day. The history table stores each
    location's latest reading and the days on which it has readings. A new reading's neighbours are either in the links
    for its day or the location's next day with readings, or are that latest reading. Each reading therefore requires
    at most two day partitions, however late it arrives. All three writes are idempotent.
    """
    alerts_table = output.keyed_table(TEMPERATURE_ALERTS)
    history_table = output.keyed_table(LAST_READINGS)
    links_table = output.table(READING_LINKS).create()

    def process_batch(readings: DataFrame, load: int) -> None:
        new_readings = readings.select(*_POINT_COLUMNS)
        reading_day = period_start("reading_time", DAY)
        batch_history = checkpoint(
            _summarise_location_history(
                new_readings.withColumn("days", F.array(reading_day))
            )
        )
        stored_history = checkpoint(
            history_table.read().join(batch_history, "location_id", "left_semi")
        )
        affected_days = _find_affected_days(batch_history, stored_history)
        partitions = collect_distinct_days(affected_days, "day")
        candidate_links = (
            links_table.read(partitions)
            .withColumn("day", reading_day)
            .join(affected_days, ["location_id", "day"], "left_semi")
        )

        changed_links = checkpoint(
            _find_changed_links(
                new_readings, candidate_links, stored_history.select(*_POINT_COLUMNS)
            )
        )
        temp_diffs = changed_links.withColumn(
            "temp_diff", F.col("temperature_c") - F.col("previous_temp")
        )
        is_alert = (F.abs("temp_diff") >= threshold).eqNullSafe(True)
        retracted_alerts = temp_diffs.filter(~is_alert).join(
            alerts_table.read(partitions), alerts_table.key, "left_semi"
        )
        alerts_table.upsert(
            temp_diffs.filter(is_alert).unionByName(retracted_alerts),
            delete_if=~is_alert,
            load=load,
        )
        links_table.append(changed_links, load)
        history_table.upsert(
            _summarise_location_history(batch_history.unionByName(stored_history)),
            load=load,
        )
        history_table.compact_after()

    return feed.start(READINGS, TEMPERATURE_ALERTS.name, output, process_batch)


def temperature_alerts(output: Store, locations: DataFrame) -> DataFrame:
    return with_location(
        output.keyed_table(TEMPERATURE_ALERTS).read(), locations
    ).select(
        "location_name", "reading_time", "previous_time", "temperature_c", "temp_diff"
    )


def start_sessions(
    feed: FileStreamSource, output: Store, max_gap: timedelta = MAX_GAP
) -> StreamingQuery:
    """Start a stream that sessionizes each location's readings, splitting on gaps longer than `max_gap`.

    A late reading may merge two sessions. Sessions are partitioned by end day, and an index table tracks each
    location's end days. However late a reading arrives, only the partitions within `max_gap` of it and the next one
    are read. Both writes are idempotent.
    """
    sessions_table = output.keyed_table(SESSIONS)
    index_table = output.keyed_table(SESSION_DAYS)

    def process_batch(readings: DataFrame, load: int) -> None:
        join_keys = ["location_id", "day"]
        partial_sessions = checkpoint(
            _with_end_day(build_partial_sessions(readings, max_gap))
        )
        if index_table.last_load():
            all_days = index_table.read().select(
                "location_id", F.explode("days").alias("day")
            )
        else:
            all_days = _with_end_day(sessions_table.read()).select(join_keys)
        stored_days = checkpoint(
            all_days.join(
                partial_sessions.select("location_id").distinct(), "location_id"
            )
        )
        candidate_days = checkpoint(
            _find_candidate_session_days(
                partial_sessions, _collect_days_per_location(stored_days), max_gap
            )
        )
        scanned_sessions = _with_end_day(
            sessions_table.read(collect_distinct_days(candidate_days, "day"))
        )
        stored_sessions = checkpoint(
            scanned_sessions.join(candidate_days, join_keys, "left_semi")
        )

        merged_sessions = checkpoint(
            merge_sessions(partial_sessions.unionByName(stored_sessions), max_gap)
        )
        sessions_table.upsert(
            _diff_sessions(stored_sessions, merged_sessions),
            delete_if=F.col("session_start").isNull(),
            load=load,
        )
        updated_days = stored_days.join(
            candidate_days, join_keys, "left_anti"
        ).unionByName(_with_end_day(merged_sessions).select(join_keys))
        index_table.upsert(_collect_days_per_location(updated_days), load=load)
        index_table.compact_after()

    return feed.start(READINGS, SESSIONS.name, output, process_batch)


def sessions(output: Store, locations: DataFrame) -> DataFrame:
    return with_location(output.keyed_table(SESSIONS).read(), locations).select(
        "location_name", "session_start", "session_end", "reading_count"
    )


def _with_end_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("day", period_start("session_end", DAY))


def _collect_days_per_location(days: DataFrame) -> DataFrame:
    return days.groupBy("location_id").agg(F.collect_set("day").alias("days"))


def _find_candidate_session_days(
    partial_sessions: DataFrame, day_index: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return `(location_id, day)` pairs covering every stored session that could merge with a partial session.

    Sessions do not overlap, so of those ending more than `max_gap` after a partial session, only the first can start
    early enough to merge with it.
    """

    def is_after_max_gap(day: Column) -> Column:
        return micros_between("last", day) > to_micros(max_gap)

    def is_within_max_gap(day: Column) -> Column:
        return ~is_after_max_gap(day) & (
            micros_between(day, "first") < to_micros(DAY + max_gap)
        )

    session_bounds = partial_sessions.groupBy("location_id", "day").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    days = F.array_append(
        F.filter("days", is_within_max_gap),
        F.array_min(F.filter("days", is_after_max_gap)),
    )
    candidate_days = session_bounds.join(day_index, "location_id").select(
        "location_id", F.explode(days).alias("day")
    )
    return candidate_days.dropna().distinct()


def _diff_sessions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones (null `session_start`) for those merged into another."""
    join_keys = list(SESSIONS.key)
    values = F.struct("session_start", "reading_count")
    joined_df = new_df.select(*join_keys, values.alias("new")).join(
        old_df.select(*join_keys, values.alias("old")), join_keys, "full"
    )
    return joined_df.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        *join_keys, "new.*"
    )


def _summarise_location_history(readings: DataFrame) -> DataFrame:
    """Return each location's latest reading and the union of its `days` arrays."""
    latest_values = (
        F.max_by(name, "reading_time").alias(name)
        for name in ("reading_time", "temperature_c")
    )
    exploded_df = readings.withColumn("day", F.explode("days"))
    return exploded_df.groupBy("location_id").agg(
        *latest_values, F.collect_set("day").alias("days")
    )


def _find_affected_days(
    batch_history: DataFrame, stored_history: DataFrame
) -> DataFrame:
    """Return `(location_id, day)` pairs for each day with new readings and the next day with stored readings."""
    new_days = batch_history.select(
        "location_id", F.explode("days").alias("new_day")
    ).join(stored_history, "location_id")
    next_day = F.array_min(F.filter("days", lambda day: day > F.col("new_day")))
    return new_days.select(
        "location_id", F.explode(F.array("new_day", next_day)).alias("day")
    )


def _find_changed_links(
    new_readings: DataFrame, links: DataFrame, last_readings: DataFrame
) -> DataFrame:
    """Pair readings with their predecessors and return the pairs in which either reading is new."""
    endpoints = F.stack(
        F.lit(2), "reading_time", "temperature_c", "previous_time", "previous_temp"
    )
    linked_readings = links.select(
        "location_id", endpoints.alias("reading_time", "temperature_c")
    ).dropna(subset="reading_time")
    combined_readings = (
        new_readings.withColumn("is_new", F.lit(True))
        .unionByName(
            linked_readings.unionByName(last_readings).withColumn(
                "is_new", F.lit(False)
            )
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(F.bool_or("is_new").alias("is_new"))
    )
    lag_columns = {
        "previous_time": "reading_time",
        "previous_temp": "temperature_c",
        "follows_new": "is_new",
    }
    return with_lag_and_lead(checkpoint(combined_readings), lag_columns).filter(
        F.col("is_new") | F.col("follows_new")
    )
