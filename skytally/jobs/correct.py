"""Apply late-arriving corrections of measures from a change feed to the store and the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.jobs.insert import READING_KEY
from skytally.jobs.sync import exchange_rows
from skytally.operators.flatten import with_location
from skytally.operators.reconciling import WAREHOUSE_KEY
from skytally.schemas import LOCATIONS, MEASURES, READINGS, WAREHOUSE
from skytally.sources.files import checkpoint
from skytally.sources.parts import collect_distinct_days
from skytally.sources.store import Store
from skytally.sources.tables import Table

# Each row records its last applied correction, so stale or replayed corrections are no-ops.
_CORRECTION_COLUMNS = {"corrected_at": "timestamp", "correction_id": "bigint"}
CORRECTED_READINGS = READINGS.with_columns(**_CORRECTION_COLUMNS)
CORRECTED_WAREHOUSE = WAREHOUSE.with_columns(**_CORRECTION_COLUMNS)


def apply_corrections(store: Store, warehouse: Table, changes: DataFrame) -> int:
    """Apply staged rows as corrections and return the number of stored readings updated.

    A row corrects the reading with the same location and time if it was fetched later than that reading. The latest
    correction, with ties broken by highest `stage_id`, overwrites all three measures. Other rows are ignored. Only
    days present in `changes` are read, and only those with a correction are rewritten. Rerunning completes a load
    that was interrupted between the two table writes.
    """
    valid_changes = changes.dropna(subset=[*READING_KEY, "fetched_at"])
    candidates = valid_changes.withColumnsRenamed(
        {"fetched_at": "corrected_at", "stage_id": "correction_id"}
    )
    latest_changes = checkpoint(
        candidates.groupBy(*READING_KEY).agg(
            F.max(F.struct(*_CORRECTION_COLUMNS, *MEASURES)).alias("correction")
        )
    )

    readings = store.table(CORRECTED_READINGS)
    matched = readings.read(collect_distinct_days(latest_changes, "reading_time")).join(
        latest_changes, READING_KEY
    )
    is_later = F.isnull("fetched_at") | (
        F.col("correction.corrected_at") > F.col("fetched_at")
    )
    corrections = checkpoint(matched.filter(is_later))
    n_updated = _write_newer_corrections(readings, corrections, READING_KEY)

    warehouse_corrections = with_location(corrections, store.read(LOCATIONS)).select(
        *WAREHOUSE_KEY, "correction"
    )
    warehouse_rows = warehouse.read(collect_distinct_days(corrections, "reading_time"))
    _write_newer_corrections(
        warehouse,
        warehouse_rows.join(warehouse_corrections, WAREHOUSE_KEY),
        WAREHOUSE_KEY,
    )
    return n_updated


def _write_newer_corrections(
    table: Table, df: DataFrame, key_columns: list[str]
) -> int:
    """Update rows whose `correction` is newer than the last one applied, and return the number updated."""
    correction = F.col("correction")
    is_newer = F.struct(
        *(correction[name].alias(name) for name in _CORRECTION_COLUMNS)
    ) > F.struct(*_CORRECTION_COLUMNS)
    new_values = {name: correction[name] for name in (*_CORRECTION_COLUMNS, *MEASURES)}
    updated_rows = checkpoint(
        df.filter(is_newer).withColumns(new_values).drop("correction")
    )
    exchange_rows(table, updated_rows.select(key_columns), updated_rows)
    return updated_rows.count()
