"""Streaming aggregations over readings and parsed records.

Spark's state store is used only for bounded state, at one row per location. State that grows over time and can be
updated by arbitrarily late data is stored in day-partitioned tables. Each micro-batch reads only the affected days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.stats import exact_sum, safe_mean
from skytally.functions.times import DAY, HOUR, period_start, utc_date
from skytally.operators.flatten import with_location
from skytally.operators.keys import exclude_existing_keys
from skytally.operators.validation import build_validation_rules
from skytally.operators.views import latest_conditions, join_condition_locations
from skytally.schemas import PARSED_RECORDS, READINGS, MEASURE_TYPES, TableSpec
from skytally.sources.files import checkpoint
from skytally.sources.parts import collect_distinct_days
from skytally.sources.store import Store
from skytally.sources.tables import KeyedTable
from skytally.streaming.feed import FileStreamSource

_FAILURE_COUNTERS = {
    "bad_temperature": "temperature_c",
    "bad_humidity": "humidity_percent",
    "bad_wind": "wind_speed_kmh",
    "in_future": "reading_time",
    "blank_name": "location_name",
}

LATEST_CONDITIONS = TableSpec(
    "latest_conditions",
    {
        "location_id": "bigint",
        "reading_time": "timestamp",
        **MEASURE_TYPES,
        "reading_count": "bigint",
    },
    key=("location_id",),
)
DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "location_id": "bigint",
        "day_start": "timestamp",
        "temp_sum": "decimal(18,1)",
        **dict.fromkeys(
            ["reading_count", "temp_count", "humidity_sum", "humidity_count"], "bigint"
        ),
    },
    key=("location_id", "day_start"),
).by_day_of("day_start")
VALIDATION_COUNTS = TableSpec(
    "validation_counts",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(["records", "valid_records", *_FAILURE_COUNTERS], "bigint"),
    },
    key=("hour_start",),
).by_day_of("hour_start")
SEEN_RECORDS = TableSpec(
    "validation_seen_records",
    {
        "record_id": "bigint",
        "hour_start": "timestamp",
        **dict.fromkeys(_FAILURE_COUNTERS, "boolean"),
    },
).by_day_of("hour_start")


def start_latest_conditions(feed: FileStreamSource, output: Store) -> StreamingQuery:
    """Maintain the latest reading and reading count per location. A late, older reading only increments the count."""
    table = output.keyed_table(LATEST_CONDITIONS)

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        table.upsert(updates_df)
        table.compact_after()

    return feed.start(
        READINGS,
        LATEST_CONDITIONS.name,
        output,
        upsert_batch,
        aggregate=latest_conditions,
    )


def current_conditions(output: Store, locations: DataFrame) -> DataFrame:
    return join_condition_locations(
        output.keyed_table(LATEST_CONDITIONS).read(), locations
    )


def start_daily_stats(feed: FileStreamSource, output: Store) -> StreamingQuery:
    """Maintain sums and counts per location and UTC day, including arbitrarily late readings."""
    table = output.keyed_table(DAILY_TOTALS)

    def aggregate_batch(readings: DataFrame, load_id: int) -> None:
        totals_df = readings.groupBy(
            "location_id", period_start("reading_time", DAY).alias("day_start")
        ).agg(
            F.count("*").alias("reading_count"),
            exact_sum("temperature_c").alias("temp_sum"),
            F.count("temperature_c").alias("temp_count"),
            F.sum("humidity_percent").alias("humidity_sum"),
            F.count("humidity_percent").alias("humidity_count"),
        )
        _accumulate_totals(table, totals_df, "day_start", load_id)

    return feed.start(READINGS, DAILY_TOTALS.name, output, aggregate_batch)


def daily_stats(output: Store, locations: DataFrame) -> DataFrame:
    return with_location(output.keyed_table(DAILY_TOTALS).read(), locations).select(
        "location_name",
        utc_date("day_start").alias("date"),
        "reading_count",
        safe_mean("temp_sum", "temp_count").alias("avg_temp"),
        safe_mean("humidity_sum", "humidity_count").alias("avg_humidity"),
    )


def start_validation_counts(feed: FileStreamSource, output: Store) -> StreamingQuery:
    """Count records and validation failures per fetch hour. Redelivered records are deduplicated, however late."""
    seen_table = output.table(SEEN_RECORDS).create()
    counts_table = output.keyed_table(VALIDATION_COUNTS)

    def aggregate_batch(records: DataFrame, load_id: int) -> None:
        rules = build_validation_rules()
        flags_df = records.select(
            "record_id",
            period_start("fetched_at", HOUR).alias("hour_start"),
            *(
                rules[field].isNotNull().alias(counter)
                for counter, field in _FAILURE_COUNTERS.items()
            ),
        )
        # Duplicates have the same fetch time, so only this batch's day partitions need to be checked.
        existing_df = seen_table.read(collect_distinct_days(records, "fetched_at"))
        seen_table.append(
            exclude_existing_keys(flags_df.distinct(), existing_df, ["record_id"]),
            load_id,
        )
        totals_df = (
            seen_table.read_load(load_id)
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("records"),
                F.count_if(~F.greatest(*_FAILURE_COUNTERS)).alias("valid_records"),
                *(F.count_if(counter).alias(counter) for counter in _FAILURE_COUNTERS),
            )
        )
        _accumulate_totals(counts_table, totals_df, "hour_start", load_id)

    return feed.start(PARSED_RECORDS, VALIDATION_COUNTS.name, output, aggregate_batch)


def read_validation_counts(output: Store) -> DataFrame:
    return output.keyed_table(VALIDATION_COUNTS).read()


def _accumulate_totals(
    table: KeyedTable, totals_df: DataFrame, time_col: str, load_id: int
) -> None:
    """Add a micro-batch's totals to the stored totals. The load ID prevents double counting on replay."""
    totals_df = checkpoint(totals_df)
    existing_df = table.read(collect_distinct_days(totals_df, time_col)).join(
        totals_df, table.key, "left_semi"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in totals_df.columns if name not in table.key
    ]
    table.upsert(
        totals_df.unionByName(existing_df).groupBy(*table.key).agg(*sum_exprs),
        load=load_id,
    )
