"""Tables partitioned by month or key bucket, so that an update touches only the affected partitions.

    <table>/<column>=<value>/delivery=<id>/

Each write has its own delivery directory in each partition, so it is committed to a partition with a
single rename regardless of file count. The tables can be read by any Parquet reader.
"""

import dataclasses
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from dosemart.storage.warehouse import (
    DELIVERY,
    StagedAppend,
    StagedWrite,
    Warehouse,
    generate_delivery_id,
)

KEY_BUCKET = "key_bucket"

_MIN_KEY_BUCKETS = 8


@dataclasses.dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table partitioned by `column`, derived from the string expression `value`, with files sorted by `order`.

    An existing unpartitioned table of the same name can still be read and appended to.
    """

    warehouse: Warehouse
    name: str
    schema: str
    column: str
    value: Column
    order: Sequence[str]
    buckets: int | None = None

    @classmethod
    def by_key(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        num_buckets: int | None = None,
    ) -> "PartitionedTable":
        """Define a table hash-partitioned on `keys`. The first write fixes the bucket count (default: one per core)."""
        parallelism = warehouse.spark.sparkContext.defaultParallelism
        num_buckets = (
            warehouse.note(name).get("buckets")
            or num_buckets
            or max(parallelism, _MIN_KEY_BUCKETS)
        )
        bucket_expr = pmod(xxhash64(*keys), lit(num_buckets)).cast("string")
        return cls(warehouse, name, schema, KEY_BUCKET, bucket_expr, keys, num_buckets)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def layout(self) -> dict:
        """The metadata stored with the table, which lets readers skip schema inference."""
        schema = f"{self.schema}, {self.column} string"
        return {
            "schema": schema,
            "partitioned_by": self.column,
            "buckets": self.buckets,
        }

    def is_flat(self) -> bool:
        """Return whether the table exists and is unpartitioned."""
        return self.warehouse.exists(
            self.name
        ) and "partitioned_by" not in self.warehouse.note(self.name)

    def version(self) -> str:
        """Return a hash of the table's directory listing, which changes with every write."""
        table_dir = self.warehouse.path(self.name)
        entries = self.warehouse.files.names_in(table_dir)
        deliveries = [
            self.warehouse.files.names_in(f"{table_dir}/{entry}")
            for entry in entries
            if "=" in entry
        ]
        return hashlib.sha256(repr((entries, deliveries)).encode()).hexdigest()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`. The result is bounded by the number of months or buckets."""
        return sorted(value for (value,) in df.select(self.value).distinct().collect())

    def mean_file_size(self, partition: str) -> float:
        """Return a partition's mean file size in bytes, or 0 if the partition does not exist."""
        return self.warehouse.files.mean_file_size(
            self.warehouse.path(f"{self.name}/{self.column}={partition}")
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if nothing is published yet."""
        if self.is_flat():
            df = self.warehouse.read(self.name, self.schema).withColumn(
                self.column, self.value
            )
        else:
            df = self.warehouse.read_or_empty(self.name, self.layout["schema"])
        return (
            df if partitions is None else df.filter(col(self.column).isin(partitions))
        ).drop(self.column)

    def draft(self, df: DataFrame) -> StagedWrite:
        """Rebalance and stage `df`. Small partitions get one file each, and large ones are split across tasks."""
        return self.draft_as_dealt(self._balanced(df))

    def draft_as_dealt(self, df: DataFrame) -> StagedWrite:
        """Stage `df`, which must have the partition column. Each task writes one file per table partition it holds."""
        delivery_df = df.withColumn(DELIVERY, lit(generate_delivery_id()))
        partition_cols = [self.column, DELIVERY]
        staged = self.warehouse.draft(
            self.name,
            delivery_df.sortWithinPartitions(*partition_cols, *self.order),
            partition_cols,
        )
        return dataclasses.replace(staged, layout=self.layout)

    def replace(self, df: DataFrame) -> None:
        self.warehouse.publish(self.draft(df))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, whose rows must all belong to them.

        `retained_df` holds additional rows read directly from those partitions' files, so it needs no shuffle.
        """
        if self.is_flat() or not self.warehouse.exists(self.name):
            merged_df = (
                self.read()
                .filter(~self.value.isin(partitions))
                .unionByName(df.select(*self.columns))
            )
            self.replace(
                merged_df if retained_df is None else merged_df.unionByName(retained_df)
            )
        else:
            output_df = (
                self._balanced(df)
                if retained_df is None
                else self._balanced(df).union(self._placed(retained_df))
            )
            self.warehouse.publish_partitions(
                self.draft_as_dealt(output_df), self.column, partitions
            )

    def addition(self, df: DataFrame) -> StagedAppend:
        """Stage `df` to be appended to the table."""
        if self.is_flat():
            return self.warehouse.addition(
                self.name, df.select(*self.columns).sortWithinPartitions(*self.order)
            )
        return StagedAppend(self.warehouse, self._balanced(df), self.draft_as_dealt)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, self.value.alias(self.column))

    def _balanced(self, df: DataFrame) -> DataFrame:
        return self._placed(df).hint("rebalance", self.column)
