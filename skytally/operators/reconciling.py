"""Reconcile the warehouse with the store and deduplicate warehouse rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import instant
from skytally.operators.frames import SORTED_ROWS_PER_TASK, compute_num_partitions
from skytally.operators.keys import first_per_key
from skytally.schemas import MEASURES, WAREHOUSE

WAREHOUSE_KEY = ["location_name", "reading_time"]
_FINDING_COLUMNS = ["finding", "warehouse_rows"]
_FIRST_WRITE_ORDER = ["fetched_at", "country", "latitude", "longitude", *MEASURES]


def has_key() -> Column:
    return F.col("location_name").isNotNull() & F.col("reading_time").isNotNull()


def find_new_rows(df: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the warehouse."""
    return df.join(
        warehouse.select(WAREHOUSE_KEY).distinct(), WAREHOUSE_KEY, "left_anti"
    ).select(df.columns)


def find_discrepancies(
    store_rows: DataFrame, warehouse: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return each key on which the store and warehouse differ, with its `finding` and `warehouse_rows` count.

    A reading missing from the warehouse is `pending` if the next sync will copy it, or `lost_late` if it is at or
    before the sync's `watermark`. Both sides shuffle only their key and a checksum of the other columns.
    """
    source = store_rows.select(*WAREHOUSE_KEY, _checksum().alias("checksum"))
    target = warehouse.groupBy(*WAREHOUSE_KEY).agg(
        F.count("*").alias("warehouse_rows"),
        F.min(_checksum()).alias("least"),
        F.max(_checksum()).alias("greatest"),
    )
    is_late = (
        F.lit(False)
        if watermark is None
        else F.col("reading_time") <= instant(watermark)
    )
    finding = (
        F.when(
            F.col("warehouse_rows").isNull(),
            F.when(is_late, "lost_late").otherwise("pending"),
        )
        .when(F.col("checksum").isNull(), "extra")
        .when(
            (F.col("least") != F.col("checksum"))
            | (F.col("greatest") != F.col("checksum")),
            "differs",
        )
        .when(F.col("warehouse_rows") > 1, "repeated")
    )
    return (
        source.join(target, WAREHOUSE_KEY, "full")
        .select(*WAREHOUSE_KEY, finding.alias("finding"), "warehouse_rows")
        .fillna(0, "warehouse_rows")
        .filter(F.col("finding").isNotNull())
    )


def merge_rows(store_rows: DataFrame, warehouse: DataFrame, size: int) -> DataFrame:
    """Return the merged store and warehouse rows using a single shuffle. Rows with a null key are dropped.

    `size` is the combined row count of both inputs. Each output row has its key's `finding` and `warehouse_rows` as
    in `find_discrepancies`, and `is_first` flags one row per key.
    """
    source = store_rows.withColumn("is_stored", F.lit(True))
    target = warehouse.withColumn("is_stored", F.lit(False))
    combined = source.unionByName(target, allowMissingColumns=True).filter(has_key())
    key_window = Window.partitionBy(*WAREHOUSE_KEY).orderBy("is_stored")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    comparison_columns = {
        "place": F.row_number().over(key_window),
        "warehouse_rows": F.count_if(~F.col("is_stored")).over(unbounded_window),
        "in_store": F.max("is_stored").over(unbounded_window),
        "differs": F.min("checksum").over(unbounded_window)
        != F.max("checksum").over(unbounded_window),
    }
    finding = (
        F.when(F.col("warehouse_rows") == 0, "pending")
        .when(~F.col("in_store"), "extra")
        .when(F.col("differs"), "differs")
        .when(F.col("warehouse_rows") > 1, "repeated")
    )
    is_first = F.col("place") == F.when(
        F.col("is_stored"), F.col("warehouse_rows") + 1
    ).otherwise(1)
    return (
        _repartition_by_key_range(combined, size)
        .withColumn("checksum", _checksum())
        .withColumns(comparison_columns)
        .withColumn("finding", finding)
        .filter(F.col("is_stored") == needs_upsert())
        .select(
            *warehouse.columns, "finding", "warehouse_rows", is_first.alias("is_first")
        )
    )


def needs_upsert() -> Column:
    """Return whether a key's `finding` requires upserting the store's row."""
    return F.coalesce(F.col("finding") != "extra", F.lit(False))


def with_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Add `finding` and `warehouse_rows` to each row with a non-null key. Both are null if the key has no finding."""
    combined = df.unionByName(findings.filter(has_key()), allowMissingColumns=True)
    finding_columns = {
        name: F.first(name, True).over(Window.partitionBy(*WAREHOUSE_KEY))
        for name in _FINDING_COLUMNS
    }
    partitioned = _repartition_by_key_range(combined, combined.count()).withColumn(
        "is_row", F.isnull("finding")
    )
    return partitioned.withColumns(finding_columns).filter("is_row").drop("is_row")


def deduplicate_by_first_write(warehouse: DataFrame) -> DataFrame:
    """Keep the earliest fetched row per key. The other columns break ties, so the result is deterministic."""
    return first_per_key(warehouse.filter(has_key()), WAREHOUSE_KEY, _FIRST_WRITE_ORDER)


def _repartition_by_key_range(df: DataFrame, size: int) -> DataFrame:
    """Range-partition by key. Unlike hashing, this groups a location's rows, so its columns compress in the shuffle."""
    return df.repartitionByRange(
        compute_num_partitions(df.sparkSession, size, SORTED_ROWS_PER_TASK),
        *WAREHOUSE_KEY
    )


def _checksum() -> Column:
    value_columns = [name for name in WAREHOUSE.columns if name not in WAREHOUSE_KEY]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return F.xxhash64(*value_columns, *map(F.isnull, value_columns))
