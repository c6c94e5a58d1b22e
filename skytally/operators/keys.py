"""Deduplicate, filter, rank and assign ids to rows without shuffling a whole key or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.frames import broadcast_if_small
from skytally.sources.files import checkpoint

_MAX_BROADCAST_IDS = 2_000_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's first row by ascending `order_by`, nulls last. Each task shuffles at most one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    sort_key = F.struct(
        *(field for name in order_by for field in (F.isnull(name), F.col(name)))
    )
    first_rows = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*value_cols), sort_key).alias("first")
    )
    return first_rows.select(*key_cols, "first.*").select(df.columns)


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key. Spark applies the window group limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Emulate an anti-join against `existing` for a `df` that was just deduplicated by key.

    Spark would push a native anti-join below that aggregation, shuffling every duplicate of a hot key to one task.
    """
    existing_keys = existing.select(*key_cols, F.lit(True).alias("_taken"))
    return (
        df.join(existing_keys, list(key_cols), "left")
        .filter(F.col("_taken").isNull())
        .select(df.columns)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose `id` is in the materialised `ids`. A small id set is broadcast to filter during the scan."""
    return df.join(
        broadcast_if_small(ids.select("id").distinct(), _MAX_BROADCAST_IDS),
        "id",
        "left_semi",
    )


def build_key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate for the min/max range of `key_col` in `df`, enabling file skipping via Parquet statistics."""
    return F.col(key_col).between(*df.agg(F.min(key_col), F.max(key_col)).first())


def assign_ids(df: DataFrame, key_cols: Sequence[str], after: int) -> DataFrame:
    """Assign each row a unique surrogate `id` greater than `after`. Rows must be unique on `key_cols`.

    Rows are hashed into buckets, and ids are interleaved across the buckets. This avoids a global sort, is
    deterministic across task retries, and leaves gaps only where bucket sizes differ.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)))
    return bucketed.select(
        (index_in_bucket * num_buckets + F.col("_lane") + (after + 1)).alias("id"),
        *df.columns,
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number by ascending `order_by` within each group. Scales to any group size.

    Rows are range-partitioned and sorted once. Only the per-partition row counts go through a cumulative sum.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumn("_group", F.struct(F.lit(0).alias("all"), *within))
        .withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_part")
    ) - F.col("size")
    offsets = (
        partitioned.groupBy("_group", "_part")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            "_group",
            "_part",
            (preceding_count - F.col("first_row") + 1).alias("_shift"),
        )
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return partitioned.join(offsets, ["_group", "_part"]).select(*df.columns, position)
