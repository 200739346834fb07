"""Exact quantiles for integer columns with a narrow range, such as days or years."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def describe_integers(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    *measures: Column,
) -> DataFrame:
    """Compute `size`, `mean`, the named percentiles and any additional measures per group.

    Percentiles use the nearest-rank method: the smallest value with at least that percentage of the group
    at or below it. Only a histogram is shuffled and sorted, so group size doesn't matter. `measures` are
    evaluated on that histogram, which has one row per distinct value with its `frequency`.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_column)
        .agg(expr("count(*) AS frequency"))
        .withColumns(
            {
                "reached": F.sum("frequency").over(group_window.orderBy(value_column)),
                "group_size": F.sum("frequency").over(group_window),
            }
        )
    )
    percentile_exprs = (
        expr(
            f"min({value_column}) FILTER (WHERE 100 * reached >= {percent} * group_size) AS {name}"
        )
        for name, percent in percentiles.items()
    )
    return histogram.groupBy(*keys).agg(
        expr("sum(frequency) AS size"),
        expr(f"sum({value_column} * frequency) / sum(frequency) AS mean"),
        *percentile_exprs,
        *measures,
    )
