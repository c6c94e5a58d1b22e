"""Expose a store's tables to Spark SQL as temporary views."""

from threading import Lock

from pyspark.sql import DataFrame

from skytally.sources.store import Store

# Stores share table names, so a statement must resolve its views before another thread replaces them.
_TEMP_VIEW_LOCK = Lock()


def register_temp_views(*stores: Store) -> list[str]:
    """Register each table's current snapshot as a temp view of the same name and return the names. Copies no data."""
    tables = {name: df for store in stores for name, df in store.read_all().items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")
    return sorted(tables)


def query(statement: str, *stores: Store) -> DataFrame:
    """Run a SQL statement, re-registering the views first so that it sees every load published so far."""
    with _TEMP_VIEW_LOCK:
        register_temp_views(*stores)
        return stores[0].spark.sql(statement)
