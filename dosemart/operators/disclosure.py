"""Statistical disclosure control: pool small cells so that published counts cannot identify individuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit


def pool_small_cells(
    cells: DataFrame, hierarchy: Sequence[str], count_col: str, smallest: int
) -> DataFrame:
    """Roll up cells with a count below `smallest` with their small siblings, level by level, instead of dropping them.

    `hierarchy` is ordered from coarsest to finest. A row's `level` names its finest unsuppressed column;
    the finer ones are null. The total count is preserved, and only the single row at level 'rest', where
    every hierarchy column is suppressed, can fall below the threshold.
    """
    cells = cells.selectExpr(f"{len(hierarchy)} AS depth", *hierarchy, count_col)
    for _ in hierarchy:
        masked_columns = (
            f"if(depth > {position}, {column}, NULL) AS {column}"
            for position, column in enumerate(hierarchy)
        )
        cells = (
            cells.withColumn("depth", expr(f"depth - int({count_col} < {smallest})"))
            .selectExpr("depth", *masked_columns, count_col)
            .groupBy("depth", *hierarchy)
            .agg(expr(f"sum({count_col}) AS {count_col}"))
        )
    return cells.select(
        get(lit(["rest", *hierarchy]), "depth").alias("level"), *hierarchy, count_col
    )
