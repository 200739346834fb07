"""Skew-aware joins that salt hot keys and broadcast only data of measured or bounded size.

Use `LookupTable` for an input that is usually small, and `salted_join` for one that grows with the
fact table. Inputs already reduced to a few rows per key need neither.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from dosemart.functions.rows import fresh_name, quoted
from dosemart.storage.scratch import store

BROADCAST_LIMIT_SETTING = "spark.dosemart.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_VALUE = 16

# Row count at which a key is considered hot. Only the hottest keys are salted, to bound right-side replication.
_HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 500
_MAX_SALTS = 4096
_SAMPLE_FRACTION = 0.001

# Mask of the four bits a key sets in its Bloom filter word, derived from the high bits of its hash.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: fresh_name(f"right_{key}") for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, aliased as `key_hash`."""
    return expr(f"{_key_hash_sql(keys)} AS key_hash")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hottest keys, estimated from a sample. Only the key columns are read."""
    key_counts = (
        rows.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash(keys))
        .count()
    )
    hot_keys = key_counts.filter(
        col("count") >= _HOT_KEY_ROWS * _SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row.key_hash for row in hot_keys.take(_MAX_HOT_KEYS)]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti `null_safe_join`, salting hot keys to spread their left rows across tasks.

    `hot` holds key hashes from `find_hot_keys`. Right rows with those keys are replicated for every salt,
    so the choice of hot keys never affects the result. The salt comes from the row's input partition ID:
    unlike a hash it separates identical rows, and unlike a random number it is stable across task retries.
    """
    if not hot:
        return null_safe_join(left, right, keys, how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    num_salts = min(
        4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    is_hot = f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hot)})"
    salt_column = fresh_name("salt")
    salted_left = left.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS {salt_column}"
    )
    replicated_right = right.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS {salt_column}"
    )
    return null_safe_join(
        salted_left, replicated_right, [*keys, salt_column], how
    ).drop(salt_column)


def _estimate_bytes(rows: DataFrame) -> Column:
    """Return an aggregate, aliased as `bytes`, that estimates the uncompressed in-memory size of the rows."""
    size_exprs = [f"{_BYTES_PER_VALUE * len(rows.columns)}L"]
    for name, data_type in rows.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quoted(name)} AS string)), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS bytes")


class LookupTable:
    """The smaller side of a join, measured on write. Uses a broadcast join if it fits, otherwise a salted join.

    `write` must write the given DataFrame to storage and return it as read back.
    """

    def __init__(
        self, rows: DataFrame, write: Callable[[DataFrame], DataFrame] = store
    ):
        observation = Observation()
        self.rows = write(rows.observe(observation, _estimate_bytes(rows)))
        self._fits_broadcast = observation.get["bytes"] <= broadcast_limit(
            rows.sparkSession
        )

    def join_to(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        """Run a `null_safe_join` with this table on the right.

        If `left` is expensive to compute, pass `sample_from` to be sampled for hot keys instead.
        """
        if self._fits_broadcast:
            return null_safe_join(left, broadcast(self.rows), keys, how)
        # Force a sort-merge join: Spark auto-broadcasts by file size, which can be 1% of the in-memory size.
        right = self.rows.hint("merge")
        return salted_join(
            left,
            right,
            keys,
            find_hot_keys(left if sample_from is None else sample_from, keys),
            how,
        )


def bloom_semi_join(
    rows: DataFrame, keys: Sequence[str], build_side: DataFrame
) -> DataFrame:
    """Prefilter a large table before a shuffle, keeping all rows that match `build_side` plus some false positives.

    `build_side` must have the same key columns or their `key_hash`. It is aggregated into a blocked Bloom
    filter with one row per 64-bit word, bounded by the broadcast limit regardless of the number of keys.
    More keys raise the false positive rate, but there are never false negatives. The caller must
    still do an exact key comparison.
    """
    return _join_bloom_filter(rows, keys, build_side, "left_semi")


def bloom_anti_join(
    rows: DataFrame, keys: Sequence[str], build_side: DataFrame
) -> DataFrame:
    """Return the rows that `bloom_semi_join` drops, without shuffling them. None of them matches `build_side`."""
    return _join_bloom_filter(rows, keys, build_side, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, keys: Sequence[str], build_side: DataFrame, how: str
) -> DataFrame:
    num_words = max(1, broadcast_limit(rows.sparkSession) // (2 * _BYTES_PER_VALUE))
    word_index = f"pmod(key_hash, {num_words})"
    hashes = (
        build_side
        if "key_hash" in build_side.columns
        else build_side.select(key_hash(keys))
    )
    bloom_filter = hashes.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({_BLOOM_MASK_SQL}) AS filter_bits")
    )
    is_in_filter = expr(
        f"{word_index} = filter_word AND (({_BLOOM_MASK_SQL}) & ~filter_bits) = 0"
    )
    return (
        rows.select("*", key_hash(keys))
        .join(broadcast(bloom_filter), is_in_filter, how)
        .drop("key_hash")
    )
