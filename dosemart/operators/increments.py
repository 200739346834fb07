"""Incremental load operators that compare a delta with a stored table. Reapplying a delta is a no-op.

Only the partitions affected by the delta are read. Large tables are also prefiltered with a Bloom filter,
so only rows that may match the delta are shuffled. Both sides are then unioned and aggregated, which lets
map-side aggregation collapse duplicates and versions of a key before the shuffle.

The delta is read more than once and should be cached or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dosemart.functions.rows import pack_struct
from dosemart.operators.joins import (
    LookupTable,
    broadcast_limit,
    bloom_anti_join,
    bloom_semi_join,
)
from dosemart.storage.partitioned import PartitionedTable
from dosemart.storage.warehouse import StagedAppend, Warehouse

_MAX_PUSHDOWN_VALUES = 2000

# Approximate ratio of in-memory size to Parquet size.
_SIZE_EXPANSION_FACTOR = 8


def prefilter_by_delta_keys(
    warehouse: Warehouse,
    table_name: str,
    stored: DataFrame,
    keys: Sequence[str],
    delta: DataFrame,
) -> DataFrame:
    """Return a superset of the stored rows whose keys appear in the delta.

    Tables small enough to broadcast are returned unfiltered: shuffling them is cheaper than building a Bloom filter.
    """
    is_large = warehouse.size(table_name) * _SIZE_EXPANSION_FACTOR > broadcast_limit(
        warehouse.spark
    )
    return bloom_semi_join(stored, keys, delta) if is_large else stored


def _union_with_source_flag(stored: DataFrame, delta: DataFrame) -> DataFrame:
    return stored.selectExpr("*", "true AS is_stored").union(
        delta.selectExpr(*stored.columns, "false")
    )


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs with `in_old` and `in_new` flags, using null-safe equality."""
    presence_flags = (
        expr("any(is_stored) AS in_old"),
        expr("any(NOT is_stored) AS in_new"),
    )
    return _union_with_source_flag(old, new).groupBy(*old.columns).agg(*presence_flags)


def find_missing_rows(
    warehouse: Warehouse,
    table_name: str,
    delta: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct delta rows that are not in the table, using null-safe equality.

    Pass `stored` to compare against only the subset of the table that could contain them.
    """
    if not warehouse.exists(table_name):
        return delta.distinct()
    stored = warehouse.read(table_name, delta.schema) if stored is None else stored
    stored = prefilter_by_delta_keys(
        warehouse, table_name, stored, delta.columns, delta
    )
    return compare_rows(stored, delta).filter("NOT in_old").select(*delta.columns)


def read_affected_partitions(table: PartitionedTable, delta: DataFrame) -> DataFrame:
    """Read the partitions affected by the delta.

    Unpartitioned tables are sorted instead. For those, the delta's sort key values are pushed down
    as a filter to skip row groups, unless there are too many values.
    """
    stored = table.read(table.partitions_of(delta))
    if not table.is_flat():
        return stored
    sort_key = col(table.order[0])
    values = [
        value
        for (value,) in delta.select(sort_key)
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        stored.filter(sort_key.isin(values) | sort_key.isNull())
        if len(values) <= _MAX_PUSHDOWN_VALUES
        else stored
    )


def stage_new_rows(table: PartitionedTable, delta: DataFrame) -> StagedAppend:
    """Stage the result of `find_missing_rows` for appending to a partitioned table."""
    stored = (
        read_affected_partitions(table, delta)
        if table.warehouse.exists(table.name)
        else None
    )
    return table.addition(find_missing_rows(table.warehouse, table.name, delta, stored))


def replace_rows(
    table: PartitionedTable,
    changes: LookupTable,
    keys: Sequence[str],
    upserts: DataFrame,
) -> None:
    """Delete stored rows whose keys appear in `changes`, then insert `upserts`, a subset of those changes.

    Only affected partitions are rewritten. In partitions with large files, rows that cannot match a change
    are copied without a shuffle. The other partitions are shuffled in full, which compacts their files.
    """
    affected_partitions = table.partitions_of(changes.rows)
    if not affected_partitions:
        return
    limit = broadcast_limit(table.warehouse.spark)
    large_partitions = {
        partition
        for partition in affected_partitions
        if table.mean_file_size(partition) * _SIZE_EXPANSION_FACTOR > limit
    }
    candidates = table.read(
        [
            partition
            for partition in affected_partitions
            if partition not in large_partitions
        ]
    )
    passthrough = None
    if large_partitions:
        stored = table.read(sorted(large_partitions))
        candidates = candidates.unionByName(bloom_semi_join(stored, keys, changes.rows))
        passthrough = bloom_anti_join(stored, keys, changes.rows)
    # Both sides have one row per key, so there is no need to sample the stored rows for hot keys.
    unchanged = changes.join_to(candidates, keys, "left_anti", sample_from=changes.rows)
    table.replace_partitions(
        unchanged.unionByName(upserts.select(*table.columns)),
        affected_partitions,
        passthrough,
    )


def find_newer_versions(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Find the keys whose delta version is newer, according to `order_by`, than every stored version.

    Returns the keys and two structs of the `order_by` columns: `old` (null for a new key) and `new`.
    """
    return (
        _union_with_source_flag(stored, delta)
        .withColumn("version", pack_struct(order_by))
        .groupBy(*keys)
        .agg(
            expr("max(version) FILTER (WHERE is_stored) AS old"),
            expr("max(version) AS new"),
        )
        .filter("old IS DISTINCT FROM new")
    )
