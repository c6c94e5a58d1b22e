"""Not-null, unique and foreign-key constraints. Parquet does not enforce them, so they are validated with queries.

Each check returns a DataFrame of its findings, with a `violations` count per row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.keys import exclude_existing_keys

Checks = Sequence[DataFrame]
"""Check results for one table. Together, the DataFrames contain one `(rule, violations)` row per rule."""


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a constraint."""


def count_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Count the nulls in each of the given columns."""
    null_counts = df.agg(*(F.count_if(F.isnull(name)).alias(name) for name in columns))
    return null_counts.unpivot([], list(columns), "column_name", "violations")


def find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return duplicate keys with their row counts beyond the first. As in SQL, keys with nulls are never duplicates."""
    non_null_keys = df.select(*key_columns).dropna()
    return (
        non_null_keys.groupBy(*key_columns)
        .agg((F.count("*") - 1).alias("violations"))
        .filter(F.col("violations") > 0)
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return non-null `foreign_key` values that have no matching `id` in the parent table, with their row counts."""
    key_counts = (
        df.filter(F.col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(F.count("*").alias("violations"))
    )
    return exclude_existing_keys(
        key_counts, parent_df.select(F.col("id").alias(foreign_key)), [foreign_key]
    )


def build_reading_checks(
    readings: DataFrame, locations: DataFrame, id_column: str = "id"
) -> Checks:
    """Build all five reading checks using two scans: one of the ids and one of the `(location_id, reading_time)` keys."""
    location_id = F.col("location_id")
    reading_time = F.col("reading_time")
    row_count = F.col("count")
    known_locations = locations.select(
        F.col("id").alias("location_id"), F.lit(True).alias("known")
    ).distinct()
    location_stats = (
        readings.groupBy(location_id, reading_time)
        .count()
        .groupBy(location_id)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(F.when(reading_time.isNull(), row_count)).alias("timeless"),
            F.sum(
                F.when(
                    reading_time.isNotNull() & location_id.isNotNull(), row_count - 1
                )
            ).alias("repeats"),
        )
        .join(known_locations, "location_id", "left")
    )
    key_checks = _count_violations(
        location_stats,
        location_id_not_null=F.when(location_id.isNull(), F.col("rows")),
        reading_time_not_null=F.col("timeless"),
        location_time_unique=F.col("repeats"),
        location_exists=F.when(
            location_id.isNotNull() & F.isnull("known"), F.col("rows")
        ),
    )
    return [_check_unique("id_unique", readings, id_column), key_checks]


def build_legacy_checks(legacy_df: DataFrame) -> Checks:
    key_columns = "location_name", "reading_time"
    return [
        _check_unique("id_unique", legacy_df, "id"),
        _check_unique("location_time_unique", legacy_df, *key_columns),
    ]


def build_location_checks(locations: DataFrame) -> Checks:
    return [
        _check_unique("id_unique", locations, "id"),
        _check_unique("name_unique", locations, "name"),
    ]


def audit_constraints(checks_by_table: Mapping[str, Checks]) -> DataFrame:
    """Return one row per table and rule with its violation count, including rules that pass."""
    results = (
        check_df.select(F.lit(table).alias("table_name"), "*")
        for table in checks_by_table
        for check_df in checks_by_table[table]
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("violations") == 0
    )


def enforce_constraints(checks_by_table: Mapping[str, Checks]) -> None:
    """Raise `ConstraintViolation` listing every violated rule if any check fails."""
    failed_rules = [
        f"{row.table_name}.{row.rule} ({row.violations})"
        for row in audit_constraints(checks_by_table).collect()
        if not row.passed
    ]
    if failed_rules:
        raise ConstraintViolation("broken rules: " + ", ".join(failed_rules))


def _check_unique(rule: str, df: DataFrame, *key_columns: str) -> DataFrame:
    return _count_violations(
        find_duplicate_keys(df, *key_columns), **{rule: F.col("violations")}
    )


def _count_violations(df: DataFrame, **violations: Column) -> DataFrame:
    totals = df.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(rule)
            for rule, count in violations.items()
        )
    )
    return totals.unpivot([], list(violations), "rule", "violations")
