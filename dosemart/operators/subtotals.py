"""Two-dimensional cube aggregations with subtotals and a grand total."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, grouping_id, lit, when


@dataclass(frozen=True)
class Axis:
    """A grouping column, the name of its subtotal level, and the label shown when it is rolled up."""

    column: str
    level: str
    total_label: str | None = None


def with_subtotals(
    df: DataFrame, first_axis: Axis, second_axis: Axis, *measures: Column
) -> DataFrame:
    """Aggregate at four levels: 'detail', each axis alone, and 'all'. Empty input produces no totals.

    The `level` column distinguishes subtotals from null values and from values equal to a total label.
    """
    levels = array(*map(lit, ["detail", first_axis.level, second_axis.level, "all"]))
    totals = df.cube(first_axis.column, second_axis.column).agg(
        get(levels, grouping_id()).alias("level"), *measures
    )
    labels = {
        axis.column: when(
            col("level").isin("detail", axis.level), col(axis.column)
        ).otherwise(axis.total_label)
        for axis in (first_axis, second_axis)
        if axis.total_label
    }
    return totals.withColumns(labels).select(
        "level", *(name for name in totals.columns if name != "level")
    )
