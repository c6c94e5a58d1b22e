"""End-to-end daily pipeline."""

from pyspark.sql import DataFrame

from skytally.jobs.ingest import ingest
from skytally.jobs.sync import sync
from skytally.operators.warehouse_reports import compute_daily_means
from skytally.sources.store import Store
from skytally.sources.tables import Table


def ingest_sync_report(
    store: Store, warehouse: Table, responses: DataFrame
) -> DataFrame:
    """Ingest the responses, sync the warehouse, and return its daily means.

    Each stage reads the previous stage's stored output, so rerunning after any interruption produces the same tables.
    """
    ingest(store, responses)
    sync(store, warehouse)
    return compute_daily_means(warehouse.read())
