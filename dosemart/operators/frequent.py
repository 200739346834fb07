"""Value counts and frequent values (heavy hitters) across multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, get, lit, pmod, xxhash64

from dosemart.functions.rows import quoted

_BUCKETS_PER_FREQUENT_VALUE = 16


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to (position, value) rows. A column's position is cheaper to group by than its name."""
    return df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, value)"
    )


def _column_name(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), "position").alias("column_name")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, value and count for every value of the string columns, including null, in one scan."""
    return (
        _unpivot_columns(df, columns)
        .groupBy("position", "value")
        .count()
        .select(_column_name(columns), "value", "count")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Find the values that account for at least 1 / `one_in` of a column's non-null values.

    The first pass counts a fixed number of hash buckets. A frequent value must fall in a frequent
    bucket, so the second pass counts and shuffles only the values in those buckets. At most
    `one_in` buckets per column can be frequent, which bounds the broadcast size.

    Returns column_name, value, value_count and column_total.
    """
    bucket = pmod(xxhash64("value"), lit(one_in * _BUCKETS_PER_FREQUENT_VALUE))
    values_df = (
        _unpivot_columns(df, columns)
        .filter("value IS NOT NULL")
        .withColumn("bucket", bucket)
    )
    frequent_buckets = (
        values_df.groupBy("position", "bucket")
        .agg(expr("count(*) AS bucket_count"))
        .withColumn(
            "column_total", F.sum("bucket_count").over(Window.partitionBy("position"))
        )
        .filter(f"bucket_count * {one_in} >= column_total")
    )
    return (
        values_df.join(broadcast(frequent_buckets), ["position", "bucket"])
        .groupBy("position", "value")
        .agg(
            expr("count(*) AS value_count"), F.max("column_total").alias("column_total")
        )
        .filter(f"value_count * {one_in} >= column_total")
        .select(_column_name(columns), "value", "value_count", "column_total")
    )
