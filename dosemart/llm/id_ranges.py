"""Range-partition document ids so that order-dependent work does not have to run in a single task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, spark_partition_id

from dosemart.llm.arrays import as_struct


def sortable_id() -> Column:
    """Return `doc_id` as a bigint sort key that orders nulls first."""
    return coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))


@dataclass(frozen=True)
class IdRanges:
    """Sorted lower bounds of the id ranges. The bounds are fixed, so a retried task gets the same rows."""

    first_ids: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, rows_per_range: int) -> "IdRanges":
        """Compute ranges of roughly equal size, enough to use all cores. Reads only `doc_id`."""
        ids = docs.select(sortable_id().alias("id"))
        num_ranges = max(
            math.ceil(ids.count() / rows_per_range),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        lower_bounds = (
            ids.repartitionByRange(num_ranges, "id")
            .groupBy(spark_partition_id())
            .min("id")
            .collect()
        )
        return cls(np.array(sorted(min_id for _, min_id in lower_bounds), np.int64))

    @property
    def count(self) -> int:
        return max(len(self.first_ids), 1)

    def place(self) -> Column:
        """Return a struct of the row's zero-based range `number` and whether its id is the lower bound (`is_first`)."""

        @arrow_udf("number int, is_first boolean")
        def assign_range(ids: pa.Array) -> pa.Array:
            range_indices = np.searchsorted(self.first_ids[1:], ids, "right").astype(
                np.int32
            )
            return as_struct(
                number=range_indices,
                is_first=self.first_ids[range_indices] == ids.to_numpy(),
            )

        return assign_range(sortable_id())
