"""Helpers for Hadoop-compatible file systems and the cluster's shared work directory."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A wrapper for the Hadoop FileSystem operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(
            spark._jvm, "scala.runtime.ScalaRunTime"
        ).genericWrapArray
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, fetched from the JVM as one string to avoid a slow Py4J call per path."""
        statuses = self._fs.globStatus(self._path(pattern))
        return (
            self._as_sequence(self._paths_of(statuses)).mkString("\n").split("\n")
            if statuses
            else []
        )

    def existing(self, root: str, names: Sequence[str]) -> list[str]:
        """Return the given paths under `root` that exist. Hadoop resolves brace globs without listing directories."""
        return (
            self.glob(f"{root}{{{','.join(f'/{name}' for name in names)}}}")
            if names
            else []
        )

    def folder_values(self, pattern: str) -> list[str]:
        """Return the partition value (the text after the last `=`) of each matching path."""
        return [path.rpartition("=")[2] for path in self.glob(pattern)]

    def publish(self, staging_dir: str, target_dir: str) -> None:
        """Commit a staging directory by renaming it to `target_dir`, which must not exist."""
        if self.exists(target_dir) or not self._fs.rename(
            self._path(staging_dir), self._path(target_dir)
        ):
            raise FileExistsError(
                f"cannot publish {target_dir}: is another job writing this table?"
            )

    def discard(self, staging_dir: str) -> None:
        """Recursively delete a staging directory created by the caller. This is a no-op once it is published."""
        self._fs.delete(self._path(staging_dir), True)

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def build_lower_bound_glob(lower_bound: str) -> str:
    """Build a glob matching whole numbers or ISO dates greater than or equal to `lower_bound`.

    A value is greater if it is longer, or has the same length and a higher digit at the first differing position.
    """
    greater_patterns = (
        f"{lower_bound[:index]}[!0-{digit}]{'?' * (len(lower_bound) - index - 1)}"
        for index, digit in enumerate(lower_bound)
        if digit.isdigit()
    )
    return (
        "{"
        + ",".join([lower_bound, *greater_patterns, f"[+1-9]{'?' * len(lower_bound)}*"])
        + "}"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skytally-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/skytally-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory. This truncates its lineage and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def landed(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as Parquet in a temporary work directory that is deleted on exit.

    Unlike a checkpoint, Parquet supports dictionary encoding and column pruning.
    """
    spark = rows.sparkSession
    work_dir = new_work_dir(spark)
    try:
        rows.write.parquet(work_dir)
        yield spark.read.schema(rows.schema).parquet(work_dir)
    finally:
        FileSystem(spark, work_dir).discard(work_dir)
