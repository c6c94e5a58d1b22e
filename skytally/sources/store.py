"""A directory-backed table store with support for working copies."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from skytally.schemas import SHARED_TABLES, TableSpec, to_ddl
from skytally.settings import MissingSettingError
from skytally.sources.files import FileSystem, new_work_dir
from skytally.sources.parts import DayPartitions
from skytally.sources.tables import KeyedTable, Table


class Source(Protocol):
    """A source of readings and locations, such as a `Store` or a `Database`."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table with its declared schema."""

    def read_after(self, spec: TableSpec, since: datetime | None) -> DataFrame:
        """Read rows whose `reading_time` is strictly after `since`, or all rows if `since` is None."""


class Store:
    """The tables under one directory. A plain `<name>.parquet` file or directory supplies a table's initial rows."""

    def __init__(self, spark: SparkSession, root: str, copy_of: "Store | None" = None):
        if not root:
            raise MissingSettingError("a store needs the path of its folder")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._copy_of = copy_of

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self._origin(spec))

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{spec.name}", spec)

    def read(
        self, spec: TableSpec, where: Column | DayPartitions | None = None
    ) -> DataFrame:
        return self.table(spec).read(where)

    def read_after(self, spec: TableSpec, since: datetime | None) -> DataFrame:
        return self.table(spec).read_after(since)

    def read_all(self) -> dict[str, DataFrame]:
        """Return the current rows of every table, by name. Tables not in `SHARED_TABLES` use their stored metadata."""
        fs = FileSystem(self.spark, self.root)
        specs = {spec.name: spec for spec in SHARED_TABLES if self.table(spec).exists()}
        for name in {
            path.split("/")[-2] for path in fs.glob(f"{self.root}/*/version=*")
        } - specs.keys():
            metadata = Table(
                self.spark, f"{self.root}/{name}", TableSpec(name, {})
            ).description()
            layout = {
                "key": tuple(metadata["key"]),
                "partitioned_by": metadata["partitioned_by"],
            }
            specs[name] = TableSpec(name, metadata["columns"], **layout)
        return {
            name: (self.keyed_table(spec) if spec.key else self.table(spec)).read()
            for name, spec in specs.items()
        }

    def working_copy(self) -> "Store":
        """Create a shallow clone in the shared work directory. Writes to the clone do not affect this store."""
        return Store(self.spark, new_work_dir(self.spark), copy_of=self)

    def _origin(self, spec: TableSpec) -> DataFrame | None:
        if self._copy_of is not None:
            source_table = self._copy_of.table(spec)
            return (
                source_table.read().select(*spec.columns)
                if source_table.exists()
                else None
            )
        parquet_path = f"{self.root}/{spec.name}.parquet"
        if FileSystem(self.spark, parquet_path).exists(parquet_path):
            return self.spark.read.schema(to_ddl(spec.columns)).parquet(parquet_path)
        return None


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared work directory."""
    return Store(spark, new_work_dir(spark))
