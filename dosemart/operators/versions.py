"""Deduplication operators that select one row version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosemart.functions.rows import pack_struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_by` columns of its last row, sorting ascending with nulls first.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(pack_struct(order_by)).alias("winner"))
        .selectExpr(*keys, "winner.*")
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_by` columns of its first row, sorting ascending with nulls first."""
    return (
        df.groupBy(*keys)
        .agg(F.min(pack_struct(order_by)).alias("winner"))
        .selectExpr(*keys, "winner.*")
    )


def most_frequent_per_key(
    counts: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    count_column: str,
) -> DataFrame:
    """Return each key with the `value_columns` of its highest-count row. Ties go to the smallest values."""
    ranked = counts.selectExpr(*keys, f"-{count_column} AS rarity", *value_columns)
    return earliest_per_key(ranked, keys, ["rarity", *value_columns]).drop("rarity")
