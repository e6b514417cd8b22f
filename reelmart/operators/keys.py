"""Data quality checks for primary key and unique constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import bit_mask


class KeyViolationError(ValueError):
    """Raised when a strict job finds a null or duplicate key, before any output is published."""


def find_unique_violations(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate values of ``key`` with their ``num_rows``, ignoring nulls."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*group_cols, key)
        .agg(F.count("*").alias("num_rows"))
        .filter(F.col("num_rows") > 1)
    )


def find_null_violations(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows with a null ``key`` as ``num_rows``, for each group that has any."""
    return (
        df.filter(F.col(key).isNull())
        .groupBy(*group_cols, key)
        .agg(F.count("*").alias("num_rows"))
    )


def find_primary_key_violations(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return null or duplicate values of ``key`` with their ``num_rows``."""
    return (
        df.groupBy(*group_cols, key)
        .agg(F.count("*").alias("num_rows"))
        .filter(F.col(key).isNull() | (F.col("num_rows") > 1))
    )


def profile_keys(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``num_rows``, ``min_key``, ``max_key`` and ``is_key`` for each group.

    The integer ``key`` column is packed into a bitmap with one word per 64 consecutive values, so
    dense keys need only 1/64 of the shuffle. Keys are unique and non-null if and only if the number
    of set bits equals the row count.
    """
    return (
        df.groupBy(*group_cols, F.shiftright("key", 6))
        .agg(
            F.count("*").alias("rows"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
            F.bit_count(F.bit_or(bit_mask(F.col("key")))).alias("bits"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("num_rows"),
            F.min("least").alias("min_key"),
            F.max("greatest").alias("max_key"),
            F.sum("rows").eqNullSafe(F.sum("bits")).alias("is_key"),
        )
    )


def describe_violations(violations: DataFrame, table_name: str, key: str) -> DataFrame:
    """Convert violations of any key to a common schema for an audit table."""
    return violations.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.when(F.col(key).isNull(), "null").otherwise("repeated").alias("violation"),
        F.col(key).cast("string").alias("key_value"),
        "num_rows",
    )


def require_no_violations(violation_report: DataFrame) -> None:
    """Raise ``KeyViolationError`` with a few examples if ``violation_report`` is not empty."""
    examples = [
        f"{row.table_name}.{row.key_column} is {row.key_value or 'null'} in {row.num_rows} rows"
        for row in violation_report.take(3)
    ]
    if examples:
        raise KeyViolationError("; ".join(examples))
