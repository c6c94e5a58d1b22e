"""Create the store's typed tables and run their initial load."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.schemas import LEGACY_READINGS, LOCATIONS, READINGS, TableSpec
from skytally.sources.store import Store
from skytally.sources.tables import Table

STORE_TABLES = (LEGACY_READINGS, LOCATIONS, READINGS)


def create_tables(store: Store, specs: Sequence[TableSpec] = STORE_TABLES) -> None:
    """Create each table with its declared schema if it does not already exist."""
    for spec in specs:
        store.table(spec).create()


def load_tables(
    store: Store, source: Store, specs: Sequence[TableSpec] = STORE_TABLES
) -> None:
    """Copy the source rows into tables that have not been loaded yet. A null in a required column fails the load."""
    for spec in specs:
        store.table(spec).append(source.read(spec), load=1)


def describe_tables(
    store: Store, specs: Sequence[TableSpec] = STORE_TABLES
) -> DataFrame:
    """Return one row per column with its stored position, type and required flag, plus row and null counts."""
    return reduce(
        DataFrame.unionByName, (_describe_table(store.table(spec)) for spec in specs)
    )


def _describe_table(table: Table) -> DataFrame:
    metadata = table.description()
    columns = (
        F.struct(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in metadata["required"]).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(
            metadata["columns"].items(), start=1
        )
    )
    return (
        table.read().agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
    )
