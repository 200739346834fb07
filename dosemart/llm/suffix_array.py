"""Generalized suffix array and longest common prefix (LCP) construction using only DataFrame operations.

Input sequences are rows of (position, end, symbol). Positions are unique, non-negative, and
consecutive within a sequence; `end` is the sequence's exclusive end position. Suffixes are sorted by
prefix doubling (Manber and Myers, 1993), so the number of passes is logarithmic in the longest repeat.
Each pass is materialized to shared storage. No step collects all equal suffixes in a single task.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from dosemart.operators.frames import union_all
from dosemart.storage.scratch import store, stored


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("end").orderBy("position")


def _running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, row_count: int
) -> DataFrame:
    """Add per-group sums of `weight` over rows with a smaller (`earlier`) and an equal (`level`) `order_col`.

    The integer `order_col` is bucketed so that neither window gets much more than sqrt(`row_count`) values.
    """
    bucket_keys = [*group_cols, "bucket"]
    df = df.withColumn("bucket", shiftright(order_col, row_count.bit_length() // 2))
    group_window = Window.partitionBy(*group_cols or [col("bucket").isNull()]).orderBy(
        "bucket"
    )
    offsets_df = df.groupBy(*bucket_keys).agg(F.sum("weight").alias("weight"))
    offsets_df = offsets_df.select(
        *bucket_keys, (F.sum("weight").over(group_window) - col("weight")).alias("base")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_col)
    prefix_sum = coalesce(
        F.sum("weight").over(bucket_window.rangeBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    totals_df = df.withColumns(
        {
            "earlier": prefix_sum,
            "level": F.sum("weight").over(bucket_window) - prefix_sum,
        }
    )
    return (
        totals_df.join(offsets_df, bucket_keys)
        .withColumn("earlier", col("base") + col("earlier"))
        .drop("bucket", "base")
    )


def _refine_ranks(
    suffixes_df: DataFrame, prefix_length: int, row_count: int
) -> DataFrame:
    """Re-rank each group of suffixes `tied` on their first `prefix_length` symbols, using `follower` as the sort key.

    A rank is the number of suffixes known to be smaller, so it only changes within its group. The
    aggregation and join are salted to avoid skew from equal suffixes.
    """
    num_salts = int(suffixes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["rank", "follower", "salt"]
    salted_df = suffixes_df.withColumn(
        "salt", pmod(xxhash64("position"), lit(num_salts))
    )
    counts_df = (
        salted_df.filter("tied").groupBy(*join_keys).agg(count("*").alias("weight"))
    )
    return salted_df.join(
        _running_totals(counts_df, ["rank"], "follower", row_count), join_keys, "left"
    ).selectExpr(
        "position",
        "end",
        "rank + coalesce(earlier, 0) AS rank",
        "coalesce(level > 1, false) AS tied",
        f"if(earlier > 0, {prefix_length}L, matched) AS matched",
    )


def _with_lcp(suffixes_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Add `lcp` to sorted suffixes, given that the LCP with the preceding suffix is in [`matched`, 2 * `matched`).

    Symbols are compared only for adjacent suffix pairs that do not simply continue the pair one position
    earlier. Total work is O(n log n); see Kärkkäinen et al., "Permuted Longest-Common-Prefix Array" (2009).
    """
    predecessors_df = suffixes_df.selectExpr(
        "rank + 1 AS rank", "position AS rival", "end AS rival_end"
    )
    deltas = [
        col(name) - lag(name).over(_sequence_window()) for name in ("position", "rival")
    ]
    probes_df = (
        suffixes_df.filter("matched > 1")
        .join(predecessors_df, "rank")
        .withColumn("continues", deltas[0].eqNullSafe(1) & deltas[1].eqNullSafe(1))
        .filter("NOT continues")
        .withColumn(
            "most", expr("least(2 * matched - 1, end - position, rival_end - rival)")
        )
        .selectExpr(
            "position", "rival", "most", "explode(sequence(matched, most)) AS depth"
        )
        .selectExpr(
            "position",
            "most",
            "depth",
            "position + depth AS own_place",
            "rival + depth AS rival_place",
        )
    )
    for side in ("own", "rival"):
        join_key = f"{side}_place"
        probes_df = probes_df.join(
            symbols_df.selectExpr(
                f"position AS {join_key}", f"symbol AS {side}_symbol"
            ),
            join_key,
            "left",
        )
    mismatches_df = probes_df.filter("depth = most OR own_symbol <> rival_symbol")
    match_ends_df = mismatches_df.groupBy("position").agg(
        F.min("own_place").alias("reach")
    )
    match_length = F.max("reach").over(_sequence_window()) - col("position")
    lcp = when(col("matched") > 1, match_length).otherwise(col("matched"))
    return suffixes_df.join(match_ends_df, "position", "left").select(
        "position", "rank", lcp.alias("lcp")
    )


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Return the zero-based `rank` of the suffix at each `position` and its `lcp` with the preceding suffix.

    The input should be materialized. Suffixes stop at the end of their sequence; ties sort by descending position.
    """
    row_count = symbols_df.count()
    initial_state = ("0L AS rank", "true AS tied", "0L AS matched")
    pending_df = symbols_df.selectExpr(
        "position", "end", *initial_state, "symbol AS follower"
    )
    prefix_length, finished_dfs = 0, []
    with ExitStack() as stack:
        while True:
            refined_df, prefix_length = _refine_ranks(
                pending_df, prefix_length, row_count
            ), max(2 * prefix_length, 1)
            full_window = _sequence_window().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            # Each sequence ends in a unique sentinel that sorts before all ranks.
            next_rank = coalesce(
                lead("rank", prefix_length).over(_sequence_window()), -col("end")
            )
            paired_df = refined_df.withColumns(
                {"follower": next_rank, "needed": F.max("tied").over(full_window)}
            )
            observation = Observation()
            paired_df = stack.enter_context(
                stored(paired_df.observe(observation, count_if("tied").alias("tied")))
            )
            finished_dfs.append(paired_df.filter("NOT needed"))
            if not observation.get["tied"]:
                return store(_with_lcp(union_all(finished_dfs), symbols_df))
            pending_df = paired_df.filter("needed")


def lcp_intervals(suffixes_df: DataFrame, min_lcp: int) -> DataFrame:
    """Assign an `interval` id to each maximal run of sorted suffixes sharing a prefix of at least `min_lcp` symbols.

    `lcp` is null for the first row of an interval. The minimum `lcp` in an interval is the length of the
    longest prefix common to all of its suffixes.
    """
    flagged_df = suffixes_df.withColumn("weight", (col("lcp") < min_lcp).cast("bigint"))
    return _running_totals(flagged_df, [], "rank", suffixes_df.count()).selectExpr(
        "position", "earlier + weight AS interval", "if(weight = 0, lcp, NULL) AS lcp"
    )
