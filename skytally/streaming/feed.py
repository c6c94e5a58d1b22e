"""Structured Streaming file source for a table's newly published files."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytally.schemas import TableSpec, to_ddl
from skytally.sources.files import FileSystem, build_lower_bound_glob
from skytally.sources.store import Store

BatchHandler = Callable[[DataFrame, int], object]
"""Callback taking a micro-batch and its load ID. After a restart, the last batch may be replayed with the same ID."""


@dataclass(frozen=True)
class FileStreamSource:
    """Source store and trigger settings for a file stream.

    If `every` is set, the query polls for new files at that interval until stopped. Otherwise it processes the
    available files and terminates, which suits scheduled jobs. `max_files` limits the files per micro-batch.
    """

    source: Store
    every: timedelta | None = None
    max_files: int | None = None

    def start(
        self,
        spec: TableSpec,
        name: str,
        output: Store,
        handler: BatchHandler,
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch of new rows, or updated groups if `aggregate` is set.

        The checkpoint is stored alongside the output tables because neither is valid without the other.
        """
        checkpoint_path = f"{output.root}/_streams/{name}"
        stream_df = self._rows(spec, self._first_version(spec, checkpoint_path))
        trigger = (
            {"processingTime": f"{self.every.total_seconds()} seconds"}
            if self.every
            else {"availableNow": True}
        )
        return (
            (aggregate(stream_df) if aggregate else stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, batch_id: handler(batch_df, batch_id + 1))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def _rows(self, spec: TableSpec, starting_version: int) -> DataFrame:
        """Stream the starting snapshot and all later appends. Later rewrites would duplicate rows, so they are skipped."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.max_files:
            options["maxFilesPerTrigger"] = self.max_files
        reader = self.source.spark.readStream.schema(to_ddl(spec.columns)).options(
            **options
        )
        appends_glob = (
            f"/version={build_lower_bound_glob(str(starting_version))}/load=[1-9]*"
        )
        snapshot_suffix = (
            f"/version={starting_version}/load=0" if starting_version else ".parquet"
        )
        return reader.parquet(
            f"{self.source.root}/{spec.name}{{{snapshot_suffix},{appends_glob}}}"
        )

    def _first_version(self, spec: TableSpec, checkpoint_path: str) -> int:
        """Return the table version at the stream's first run, persisting it in the name of an empty marker file."""
        fs = FileSystem(self.source.spark, checkpoint_path)
        saved_versions = fs.folder_values(f"{checkpoint_path}/first-version=*")
        if saved_versions:
            return int(saved_versions[0])
        version = self.source.table(spec).version() or 0
        fs.write_text(f"{checkpoint_path}/first-version={version}", "")
        return version
