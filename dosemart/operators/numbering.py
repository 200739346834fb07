"""Consecutive row numbering without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from dosemart.operators.frames import literal_frame
from dosemart.storage.scratch import store


def number_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Number distinct rows consecutively from 1, ordered by all columns with nulls first.

    Rows are sorted into range partitions and materialized with their positions, so executor loss cannot
    change them. Each partition is then offset by the number of preceding rows. One row per partition is collected.
    """
    indexed = store(
        df.orderBy(*df.columns).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS position",
        )
    )
    partition_stats = (
        indexed.groupBy("range_no").agg(F.min("position"), count("position")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_position))
        next_number += row_count
    offsets_df = literal_frame(df.sparkSession, offsets, "range_no int, shift bigint")
    return indexed.join(broadcast(offsets_df), "range_no").selectExpr(
        f"position + shift AS {output_column}", *df.columns
    )
