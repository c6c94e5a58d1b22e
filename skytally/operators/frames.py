"""General-purpose DataFrame utilities."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Adaptive query execution (AQE) sizes tasks by compressed bytes, but sorts and windows need about 30x that in memory.
SORTED_ROWS_PER_TASK = 400_000


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that predicate pushdown does not evaluate them again."""
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions, ahead of expensive per-row work.

    API responses compress so well that a few megabytes take seconds to parse. Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count `df` and hint a broadcast join if it has at most `max_rows` rows, or a sort-merge join otherwise.

    Spark's own estimate uses compressed file size, which can be 40x smaller than the in-memory size of vectors.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to data that may be skewed on the join key.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate that is still partitioned
    by the join key is not reshuffled, so that partitioning has to be discarded.
    """
    return aggregated.hint("rebalance")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup` on a salted key to handle skew, regardless of the session configuration.

    The salt is a hash of `salt_by`, and each lookup row is replicated only for the salts that occur with its key.
    `df` is read twice, so it should be materialised. Set `num_partitions` when the join makes rows much wider.
    """
    num_salts = 4 * (
        num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    if num_partitions:
        salted = salted.repartition(num_partitions, join_key, "_salt").hint("merge")
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add each missing column as nulls of the given SQL type. Existing columns are unchanged."""
    missing = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in missing.items()}
    )


def compute_num_partitions(
    spark: SparkSession, num_rows: float, rows_per_task: int
) -> int:
    """Return a partition count that uses every core and keeps each task within `rows_per_task`.

    Use this for work that is expensive relative to its input size, which AQE would coalesce into too few partitions.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )
