"""Versioned Parquet tables with atomic commits.

    <table>/version=<v>/_table.json
    <table>/version=<v>/load=<n>/_table.json
    <table>/version=<v>/load=<n>/[day=<date>/]part-*.parquet

The highest version is the current one. Each change is written to a hidden staging directory and committed with a single
rename: an append becomes the next load, and an overwrite becomes load 0 of the next version. The latest `_table.json`
holds the full table metadata, so jobs do not need to inspect older loads. Committed files are never modified or
deleted, so a DataFrame is a snapshot of the table at read time. Each table supports only one writer at a time.

A load that overwrites partitions is marked by a leading zero in its number. A version with no such loads, for example
after `compact`, is a standard partitioned Parquet directory that any engine can read.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from datetime import date, datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.times import instant
from skytally.schemas import TableSpec, to_ddl
from skytally.sources.files import FileSystem
from skytally.sources.parts import NULL_PARTITION, DayPartitions, get_days_since

log = logging.getLogger(__name__)

_OPEN_FILES_PER_TASK = 4


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist."""


class SchemaMismatchError(TypeError):
    """Raised when a table's stored column types differ from its declared schema."""


class Table:
    """A versioned Parquet table. If given, `origin` serves as load 0 of the first version without being rewritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        origin: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._origin = origin
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return self._origin is not None or self.version() is not None

    def version(self) -> int | None:
        """Return the current version, or None if nothing has been committed yet."""
        return max(
            map(int, self._files.folder_values(f"{self.path}/version=*")), default=None
        )

    def folder(self) -> str:
        """Return the Parquet directory of the current version."""
        return f"{self.path}/version={self.version() or 0}"

    def loads(self) -> list[int]:
        """Return the numbers of the loads appended to the current version, oldest first."""
        return sorted(self._load_folders().keys() - {0})

    def last_load(self) -> int:
        """Return the latest load number. Numbering starts at 1 and continues across versions."""
        return self.description()["last_load"]

    def newest_day(self) -> date | None:
        """Return the latest day partition without reading any data files."""
        days = (
            day
            for day in self.description()["partitions"]
            if len(day) == len("YYYY-MM-DD")
        )
        return max(map(date.fromisoformat, days), default=None)

    def highest_id(self) -> int:
        """Return the high-water mark of the spec's `serial` column, or 0. Each load records it in the metadata."""
        return self._highest_id(self.description())

    def properties(self) -> dict:
        """Return the table properties set by writers, such as the model that produced the rows."""
        return self.description()["properties"]

    def description(self) -> dict:
        """Return the table metadata (definition and state) as of the latest commit.

        `partitions` maps each partition to the first and last load that wrote to it. `replaced` maps each overwritten
        partition to the load that superseded its earlier rows.
        """
        return self._description(self._load_folders())

    def columns(self) -> dict[str, str]:
        """Return the declared columns, followed by any that a migration has added to the stored table."""
        return self.description()["columns"]

    def read(
        self, where: Column | DayPartitions | None = None, with_load: bool = False
    ) -> DataFrame:
        """Read the table with an optional filter, which may also reference `load` and the derived columns."""
        version = self.version()
        load_dirs = self._load_folders()
        if version is None and self._origin is None:
            raise MissingTableError(f"there is no table at {self.path}")
        if version is None and where is None and not with_load:
            return self._origin

        metadata, dfs = self._description(load_dirs), []
        if version is not None:
            partition_paths = (
                _get_day_partition_paths(where, metadata["partitions"], load_dirs)
                if isinstance(where, DayPartitions)
                else None
            )
            dfs.append(self._scan(metadata["columns"], partition_paths))
        if self._origin is not None and not version:
            dfs.append(
                self._with_derived(self._origin).withColumn(
                    "load", F.lit(0).cast("bigint")
                )
            )
        df = reduce(
            lambda acc, next_df: next_df.unionByName(acc, allowMissingColumns=True), dfs
        )
        if metadata["replaced"]:
            df = df.filter(self._still_counts(metadata["replaced"]))
        if where is not None:
            df = df.filter(
                where.of(self.spec.day_of)
                if isinstance(where, DayPartitions)
                else where
            )
        return df.select(*metadata["columns"], *(["load"] if with_load else []))

    def read_load(self, load_number: int) -> DataFrame:
        """Read the rows added by a single load."""
        load_dir = self._load_folders().get(load_number)
        columns = self.columns()
        return self._scan(columns, [load_dir] if load_dir else []).select(*columns)

    def read_after(self, since: datetime | None) -> DataFrame:
        """Read rows whose `reading_time` is strictly after `since`, or all rows if `since` is None."""
        if since is None:
            return self.read()
        return self.read(get_days_since(since)).filter(
            F.col("reading_time") > instant(since)
        )

    def read_marking_appended(
        self, flag_col: str, where: Column | DayPartitions | None = None
    ) -> DataFrame:
        """Read the table with a boolean `flag_col` column marking the rows appended to the current version."""
        return (
            self.read(where, with_load=True)
            .withColumn(flag_col, F.col("load") > 0)
            .drop("load")
        )

    def create(self) -> "Table":
        """Create the table with its declared schema if it does not exist."""
        if self.version() is None:
            with self._staging() as staging_dir:
                self._publish(staging_dir, f"{self.path}/version=0", self.description())
        return self

    def append(
        self,
        df: DataFrame,
        load: int | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        replacing: Collection[str] = (),
        properties: Mapping | None = None,
    ) -> int:
        """Append rows and return the row count. Without `replacing`, empty input only creates the table if needed.

        For idempotent retries, pass a monotonically increasing `load` number: loads already committed are skipped.
        `audit` receives the staged rows and can abort the commit by raising. Partitions listed in `replacing` are
        overwritten in the same commit.
        """
        metadata = self.description()
        if load is not None and load <= metadata["last_load"]:
            return 0
        load_number = load or metadata["last_load"] + 1
        load_dir = f"load=0{load_number}" if replacing else f"load={load_number}"
        columns = metadata["columns"] if replacing else self.spec.columns
        metadata["replaced"] |= dict.fromkeys(replacing, load_number)
        metadata["partitions"] = {
            value: span
            for value, span in metadata["partitions"].items()
            if value not in replacing
        }
        with self._staging() as staging_dir:
            row_count, new_metadata = self._write(
                df,
                columns,
                f"{staging_dir}/{load_dir}",
                metadata | {"last_load": load_number},
                properties,
            )
            if audit:
                audit(
                    self.spark.read.schema(to_ddl(columns)).parquet(
                        f"{staging_dir}/{load_dir}"
                    )
                )
            if not row_count and not replacing:
                self.create()
            elif self.version() is None:
                self._files.write_text(
                    f"{staging_dir}/{load_dir}/_table.json", json.dumps(new_metadata)
                )
                self._publish(staging_dir, f"{self.path}/version=0", new_metadata)
            else:
                self._publish(
                    f"{staging_dir}/{load_dir}",
                    f"{self.folder()}/{load_dir}",
                    new_metadata,
                )
        log.info("appended %d rows to %s", row_count, self.path)
        return row_count

    def replace(self, df: DataFrame, properties: Mapping | None = None) -> int:
        """Overwrite the table with a new version and return the row count. `df` may read from this table."""
        base_metadata = self.description() | {"partitions": {}, "replaced": {}}
        with self._staging() as staging_dir:
            row_count, new_metadata = self._write(
                df,
                base_metadata["columns"],
                f"{staging_dir}/load=0",
                base_metadata,
                properties,
            )
            self._publish(
                staging_dir,
                f"{self.path}/version={(self.version() or 0) + 1}",
                new_metadata,
            )
        log.info("published a new version of %s with %d rows", self.path, row_count)
        return row_count

    def compact(self) -> int:
        """Compact all loads into a single load in a new version."""
        return self.replace(self.read())

    def _load_folders(self) -> dict[int, str]:
        return {
            int(number): f"load={number}"
            for number in self._files.folder_values(f"{self.folder()}/load=*")
        }

    def _description(self, load_dirs: Mapping[int, str]) -> dict:
        spec_metadata = {
            name: getattr(self.spec, name)
            for name in ("columns", "required", "key", "partitioned_by")
        }
        metadata = spec_metadata | {
            "last_load": 0,
            "partitions": {},
            "replaced": {},
            "properties": {},
        }
        if self.version() is not None:
            metadata |= self._stored_description(self.folder(), load_dirs)
        for name, data_type in self.spec.columns.items():
            if metadata["columns"].get(name, data_type) != data_type:
                raise SchemaMismatchError(
                    f"{self.path} stores {name} as {metadata['columns'][name]}, not as {data_type}"
                )
        return metadata | {"columns": {**self.spec.columns, **metadata["columns"]}}

    def _stored_description(self, root: str, load_dirs: Mapping[int, str]) -> dict:
        """Read the latest `_table.json`.

        Release 0.1 wrote no per-load metadata, so its tables fall back to a directory listing until their next load.
        """
        if any(load_dirs) and self._files.exists(
            latest_path := f"{root}/{load_dirs[max(load_dirs)]}/_table.json"
        ):
            return json.loads(self._files.read_text(latest_path))
        metadata = json.loads(self._files.read_text(f"{root}/_table.json"))
        loads_by_partition = defaultdict(list)
        for path in self._files.glob(f"{root}/load=*/*=*"):
            load, partition = (name.partition("=")[2] for name in path.split("/")[-2:])
            loads_by_partition[partition].append(int(load))
        load_ranges = {
            partition: [min(loads), max(loads)]
            for partition, loads in loads_by_partition.items()
        }
        return metadata | {
            "partitions": load_ranges,
            "last_load": max([metadata["last_load"], *load_dirs]),
        }

    def _highest_id(self, metadata: Mapping) -> int:
        return (
            metadata["highest_id"]
            if "highest_id" in metadata
            else self._highest_scanned_id
        )

    @cached_property
    def _highest_scanned_id(self) -> int:
        """Scan for the maximum ID. This is needed for data imported in place, until the first load records it."""
        return (
            max(self.read().agg(F.max(self.spec.serial)).first()[0] or 0, 0)
            if self.exists()
            else 0
        )

    def _still_counts(self, overwrite_loads: Mapping[str, int]) -> Column:
        min_load_map = F.str_to_map(
            F.lit(
                ",".join(f"{value}:{load}" for value, load in overwrite_loads.items())
            )
        )
        partition = F.coalesce(
            F.col(self.spec.partitioned_by).cast("string"), F.lit(NULL_PARTITION)
        )
        return F.col("load") >= F.coalesce(
            min_load_map[partition].cast("bigint"), F.lit(0)
        )

    def _scan(self, columns: Mapping[str, str], subdirs: list[str] | None) -> DataFrame:
        internal_columns = {
            name: derived.data_type for name, derived in self.spec.derived.items()
        } | {"load": "bigint"}
        schema = to_ddl({**columns, **internal_columns})
        root = self.folder()
        paths = [root] if subdirs is None else self._files.existing(root, subdirs)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        load_path: str,
        metadata: dict,
        properties: Mapping | None,
    ) -> tuple[int, dict]:
        """Write a load and return its row count and the updated table metadata."""
        typed_df = df.select(
            [
                self._checked(name).cast(data_type).alias(name)
                for name, data_type in columns.items()
            ]
        )
        output_df = self._with_derived(typed_df)
        partition_cols = [self.spec.partitioned_by] if self.spec.partitioned_by else []
        if partition_cols and self.spec.gathered:
            # Unlike a repartition, a rebalance splits a large partition over several tasks and files.
            output_df = output_df.hint(
                "rebalance", *partition_cols
            ).sortWithinPartitions(*partition_cols, *self.spec.sorted_by)
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.max(self.spec.serial or F.lit(0)).alias(
            "highest_id"
        )
        with (
            nullcontext()
            if self.spec.gathered
            else _concurrent_writers(df.sparkSession)
        ):
            output_df.observe(observation, *metrics).write.partitionBy(
                *partition_cols
            ).parquet(load_path)

        load = int(load_path.rpartition("=")[2])
        load_ranges = dict(metadata["partitions"])
        for partition in self._files.folder_values(f"{load_path}/*=*"):
            load_ranges[partition] = [load_ranges.get(partition, [load])[0], load]
        new_metadata = metadata | {
            "partitions": load_ranges,
            "properties": {**metadata["properties"], **(properties or {})},
        }
        if self.spec.serial:
            new_metadata["highest_id"] = max(
                self._highest_id(metadata), observation.get["highest_id"] or 0
            )
        return observation.get["rows"], new_metadata

    def _checked(self, name: str) -> Column:
        if name not in self.spec.required:
            return F.col(name)
        return F.coalesce(
            name, F.raise_error(f"{self.spec.name}.{name} must not be null")
        )

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: derived.expression() for name, derived in self.spec.derived.items()}
        )

    def _publish(self, staging_dir: str, target_dir: str, metadata: Mapping) -> None:
        self._files.write_text(f"{staging_dir}/_table.json", json.dumps(metadata))
        self._files.publish(staging_dir, target_dir)

    @contextmanager
    def _staging(self) -> Iterator[str]:
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.discard(staging_dir)


class KeyedTable:
    """A merge-on-read table. Each load holds only the changed rows, and reads return the latest row for each key.

    Upsert cost therefore scales with the size of the change, not the table. The partition column must be determined by
    the key, so that all versions of a row are in the same partition.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.key = list(spec.key)
        self._changes = Table(
            spark, path, spec.with_columns(deleted="boolean")
        ).create()

    def last_load(self) -> int:
        """Return the latest load number, or 0 if there have been no loads."""
        return self._changes.last_load()

    def read(self, where: Column | DayPartitions | None = None) -> DataFrame:
        """Read the current rows. `where` may reference only the key and partition columns."""
        changes_df = self._changes.read(where, with_load=True)
        if self.last_load() > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("load"))
            )
            changes_df = changes_df.withColumn("age", row_number).filter(
                F.col("age") == 1
            )
        return changes_df.filter(~F.col("deleted")).drop("load", "age", "deleted")

    def upsert(
        self, df: DataFrame, delete_if: Column | None = None, load: int | None = None
    ) -> int:
        """Upsert rows by key, deleting those that match `delete_if`. See `Table.append` for `load`."""
        return self._changes.append(
            df.withColumn("deleted", F.lit(False) if delete_if is None else delete_if),
            load,
        )

    def compact(self) -> int:
        """Write a new version containing only the current rows."""
        return self._changes.replace(self.read().withColumn("deleted", F.lit(False)))

    def compact_after(self, load_threshold: int = 24) -> None:
        """Compact once `load_threshold` loads have accumulated. Suited to tables where most rows change every load."""
        if len(self._changes.loads()) >= load_threshold:
            self.compact()


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write several partitions concurrently, avoiding a sort that spills on wide rows."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, max(int(original_value), _OPEN_FILES_PER_TASK))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def _get_day_partition_paths(
    days: DayPartitions,
    load_ranges: Mapping[str, list[int]],
    load_dirs: Mapping[int, str],
) -> list[str]:
    """Return candidate partition paths for each day: one per load, from the first to the last that wrote to it."""
    return [
        f"{load_dirs[load]}/day={day}"
        for day, (first_load, last_load) in load_ranges.items()
        if days.includes(day)
        for load in range(first_load, last_load + 1)
        if load in load_dirs
    ]
