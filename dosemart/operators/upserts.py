"""Upserts and deletes for a Parquet table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from dosemart.operators.increments import replace_rows
from dosemart.operators.joins import LookupTable, find_hot_keys, key_hash
from dosemart.operators.versions import latest_per_key
from dosemart.storage.partitioned import PartitionedTable
from dosemart.storage.scratch import ScratchFolder
from dosemart.storage.warehouse import Warehouse


class KeyedTable:
    """A copy-on-write table. Merges rewrite the affected key buckets, so any Parquet reader sees only current rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self.keys = list(keys)
        self.stored = PartitionedTable.by_key(warehouse, name, schema, keys, buckets)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        self.stored.replace(df)

    def replace_with_latest(self, versions: DataFrame, order_by: Sequence[str]) -> None:
        """Overwrite the table with the latest version of each key (see `latest_per_key`).

        Most keys have one version, so a single shuffle serves for both deduplication and bucketing.
        Hot keys are deduplicated before that shuffle.
        """
        table = self.stored
        versions = versions.select(*self.keys, *order_by)
        if hot_key_hashes := find_hot_keys(versions, self.keys):
            is_hot = key_hash(self.keys).isin(hot_key_hashes)
            versions = versions.filter(~is_hot).unionByName(
                latest_per_key(versions.filter(is_hot), self.keys, order_by)
            )
        shuffle_keys = [table.column, *self.keys]
        latest = latest_per_key(
            versions.withColumn(table.column, table.value).repartitionByRange(
                *shuffle_keys
            ),
            shuffle_keys,
            order_by,
        )
        table.warehouse.publish(
            table.draft_as_dealt(latest.select(*table.columns, table.column))
        )

    def merge(self, delta: DataFrame, deletes: Column | None = None) -> None:
        """Upsert `delta` (one row per key), deleting the keys of rows that match the `deletes` condition.

        The merge is idempotent, and an empty delta leaves all files untouched.
        """
        self.stored.warehouse.settle(self.stored.name)
        flagged = delta.select(
            *self.stored.columns,
            (lit(False) if deletes is None else deletes).alias("deletes"),
        )
        scratch_folder = ScratchFolder(delta.sparkSession, "changes")
        changes = LookupTable(flagged, scratch_folder.store)
        replace_rows(
            self.stored, changes, self.keys, changes.rows.filter("NOT deletes")
        )
        scratch_folder.remove()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the keys in `near` map to."""
        return self.stored.read(
            None if near is None else self.stored.partitions_of(near)
        )
