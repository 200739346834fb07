"""As-of (point-in-time) joins that avoid a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, last, size, unix_date

from dosemart.functions.rows import fresh_name, pack_struct
from dosemart.operators.joins import LookupTable

_PERIOD_DAYS = 32


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its key's latest change on or before its `day`, with nulls if there is none.

    `changes` must have at most one row per key and `day`. An inner join drops keys that have no changes at all.

    Dates are bucketed into periods of a few weeks. For each period in which a key has rows, the lookup
    table lists that period's changes and the last preceding one, newest first. Sort sizes are therefore
    bounded by the date range, and each row needs only an equi-join followed by a search of a short array.
    """
    value_columns = [column for column in changes.columns if column not in (key, "day")]
    period_col, candidates_col, match_col = map(
        fresh_name, ("period", "candidates", "held")
    )
    period_expr = floor(unix_date("day") / _PERIOD_DAYS).alias(period_col)
    bucketed_changes = changes.select(
        key, period_expr, pack_struct(["day", *value_columns]).alias("change")
    )
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_change = last(get("within", 0), True).over(preceding_window)
    lookup_df = (
        df.select(key, period_expr)
        .distinct()
        .unionByName(bucketed_changes, allowMissingColumns=True)
        .repartition(key)
        .groupBy(key, period_col)
        .agg(
            expr("sort_array(collect_list(change), false) AS within"),
            expr("any(change IS NULL) AS has_rows"),
        )
        .withColumns(
            {
                "carried": previous_change,
                "changes": F.sum(size("within")).over(key_window),
            }
        )
        .filter("has_rows AND changes > 0")
        .select(
            key,
            period_col,
            expr("array_compact(array_append(within, carried))").alias(candidates_col),
        )
    )
    latest_change = get(
        F.filter(
            candidates_col,
            lambda change: change.day.isNull() | (change.day <= col("day")),
        ),
        0,
    )
    joined_df = LookupTable(lookup_df).join_to(
        df.select("*", period_expr), [key, period_col], how
    )
    result_df = joined_df.withColumn(match_col, latest_change).select(
        "*", *(col(match_col)[name].alias(name) for name in value_columns)
    )
    return result_df.drop(period_col, candidates_col, match_col)
