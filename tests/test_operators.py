"""Test the shared operators against brute-force reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dosemart.operators.disclosure import pool_small_cells
from dosemart.operators.frames import literal_frame
from dosemart.operators.frequent import find_frequent_values
from dosemart.operators.graph import connected_components, resolve_roots
from dosemart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    find_hot_keys,
    null_safe_join,
    bloom_semi_join,
    salted_join,
)
from dosemart.operators.numbering import number_rows
from dosemart.operators.quantiles import describe_integers
from tests.comparison import collect_sorted_rows


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(150_000, numPartitions=16).selectExpr(
        "elt(1 + id % 3, 'hot', NULL, string(id % 50)) AS key"
    )
    right_df = literal_frame(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("absent", 5)],
        "key string, value int",
    )
    hot_keys = find_hot_keys(left_df, ["key"])
    salted_df = salted_join(left_df, right_df, ["key"], hot_keys, how)
    unsalted_df = null_safe_join(left_df, right_df, ["key"], how)
    assert len(hot_keys) == 2
    assert collect_sorted_rows(
        salted_df.groupBy(salted_df.columns).count()
    ) == collect_sorted_rows(unsalted_df.groupBy(unsalted_df.columns).count())


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"], hot=[0]
        )


@pytest.mark.parametrize(
    "filter_bytes, most_kept", [("0", 100_000), ("4000", 5000), ("1000000", 1010)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, filter_bytes, most_kept
):
    configure({BROADCAST_LIMIT_SETTING: filter_bytes})
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS id")
    filtered_df = bloom_semi_join(df, ["id"], df.filter("id IS NULL OR id % 100 = 0"))
    match_count, row_count = filtered_df.selectExpr(
        "count_if(id IS NULL OR id % 100 = 0)", "count(*)"
    ).first()
    assert match_count == 1000 and row_count <= most_kept


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    names = [None, "", *sorted(map(str, range(500))), "Z", "a", "Ａ", "\U0001f3e5"]
    df = literal_frame(
        spark,
        [(name,) for name in random.Random(1).sample(names, len(names))],
        "name string",
    )
    assert collect_sorted_rows(number_rows(df, "number")) == list(enumerate(names, 1))


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((99, spoke) for spoke in range(70, 90))]
    edges += [rng.sample(range(100, 200), 2) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    edges_df = literal_frame(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "node int, parent int"
    )
    expected = sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert (
        collect_sorted_rows(connected_components(edges_df), "node", "root", "size")
        == expected
    )


def test_resolve_roots_follows_long_pointer_chains(spark):
    pointers_df = spark.range(25).selectExpr(
        "id AS node", "if(id % 20 = 0, NULL, id - 1) AS next"
    )
    expected = [(node, node - node % 20, node % 20) for node in range(25)]
    assert (
        collect_sorted_rows(resolve_roots(pointers_df), "node", "root", "hops")
        == expected
    )


def test_resolve_roots_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_roots(spark.range(3).selectExpr("id AS node", "(id + 1) % 3 AS next"))


def test_percentiles_use_nearest_rank_method(spark):
    df = literal_frame(
        spark,
        [("a", day) for day in range(1, 11)] + [(None, -3)] * 2,
        "key string, days int",
    )
    stats_df = describe_integers(df, ["key"], "days", {"p50": 50, "p90": 90, "p95": 95})
    assert collect_sorted_rows(stats_df) == [
        (None, 2, -3.0, -3, -3, -3),
        ("a", 10, 5.5, 5, 9, 10),
    ]


def test_frequent_value_counts_are_exact_in_high_cardinality_column(spark):
    values = (
        ["hot"] * 1000
        + ["just"] * 30
        + ["almost"] * 29
        + [None] * 500
        + list(map(str, range(1941)))
    )
    frequent_df = find_frequent_values(
        literal_frame(spark, zip(values), "lot string"), ["lot"], one_in=100
    )
    assert collect_sorted_rows(frequent_df) == [
        ("lot", "hot", 1000, 3000),
        ("lot", "just", 30, 3000),
    ]


def test_pooling_preserves_total_and_leaves_no_small_state_or_city_cells(spark):
    rng = random.Random(2)
    cells = Counter(
        (int(rng.paretovariate(1)), rng.choice([1, 2, 3, None])) for _ in range(300)
    )
    rows = [(*cell, count) for cell, count in cells.items()]
    df = literal_frame(spark, rows, "state int, city int, people bigint")
    pooled_df = pool_small_cells(df, ["state", "city"], "people", smallest=5)
    level_stats = {
        row[0]: row[1:]
        for row in pooled_df.groupBy("level")
        .agg(F.min("people"), F.sum("people"))
        .collect()
    }
    assert sum(total for _, total in level_stats.values()) == 300
    assert min(level_stats["state"][0], level_stats["city"][0]) >= 5
    assert level_stats["city"][1] == sum(
        count for count in cells.values() if count >= 5
    )
