"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from dosemart.llm.cliques import find_cliques
from dosemart.llm.jaccard_join import Banding, JaccardJoin
from dosemart.llm.throngs import split_oversized_buckets
from dosemart.operators.frames import literal_frame
from tests.llm.brute_force import jaccard, find_similarity_clusters
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text


def make_near_duplicates() -> list[tuple[int, str]]:
    """Build a large cluster with exact duplicates, a chain with dissimilar ends, and pairs at and just below the threshold."""
    rng, texts = random.Random(0), []
    for i in range(120):
        words = make_random_text(1, 150).split()
        for position in rng.sample(range(150), rng.randrange(4)):
            words[position] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [
        " ".join(make_random_text(2, 300).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [
        make_random_text(3, 84),
        make_random_text(3, 104),
        make_random_text(4, 83),
        make_random_text(4, 104),
        "Too short",
        "too  SHORT",
        "too short too",
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)])
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert banding.bands * banding.rows <= 128
    assert (
        banding.recall(threshold)
        >= recall
        > Banding(banding.bands - 1, banding.rows).recall(threshold)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.9999)


@pytest.mark.parametrize("block_texts", [7, 512])
def test_clusters_and_link_counts_match_brute_force(
    spark, nothing_fits_a_broadcast, block_texts
):
    assert jaccard(make_random_text(3, 84), make_random_text(3, 104)) == 0.8
    rows = [*make_near_duplicates(), *make_edge_case_documents()]
    clusters_df = JaccardJoin(block_texts=block_texts).classes(documents(spark, rows))
    assert Counter(
        map(tuple, clusters_df.select("doc_id", "class_id", "n_links").collect())
    ) == find_similarity_clusters(rows)


def test_cliques_are_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_compare(join, tile):
        raise AssertionError("pairs were compared")

    def make_cluster(seed, size):
        words = make_random_text(seed, 200).split()
        return [
            " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
            for n in range(size)
        ]

    rows = list(
        enumerate(
            [*make_cluster(1, 3000), *make_cluster(1, 10), *make_cluster(2, 1500)]
        )
    )
    monkeypatch.setattr(JaccardJoin, "_compare_tile", fail_on_compare)
    clusters_df = JaccardJoin().classes(documents(spark, rows))
    assert Counter(map(tuple, clusters_df.select("class_id", "n_links").collect())) == {
        (0, 3009): 3010,
        (3010, 1499): 1500,
    }


def test_finds_near_duplicates_in_templated_texts_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_compare = JaccardJoin._compare_tile
    rows_compared = spark.sparkContext.accumulator(0)

    def count_and_compare(join, tile):
        rows_compared.add(len(tile))
        return original_compare(join, tile)

    template = make_random_text(1, 100)
    texts = [f"{template} {make_random_text(100 + i, 30)}" for i in range(3000)]
    rows = list(enumerate([*texts, *(f"{text} edited" for text in texts[:300])]))
    monkeypatch.setattr(JaccardJoin, "_compare_tile", count_and_compare)
    clusters_df = (
        JaccardJoin(block_texts=16)
        .classes(documents(spark, rows))
        .select("doc_id", "class_id", "n_links")
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (doc_id, doc_id % 3000, int(doc_id % 3000 < 300)) for doc_id, _ in rows
    ]
    # Comparing every pair of blocks would replicate each text across about 200 tiles.
    assert 600 <= rows_compared.value < len(rows)


def test_splitting_oversized_buckets_preserves_all_links(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(300):
        shared_text = make_random_text(rng.randrange(10, 100), rng.randrange(45))
        unique_text = make_random_text(1000 + doc_id, rng.choice([0, 3, 10]))
        words = f"{make_random_text(1, 100)} {shared_text} {unique_text}".split()
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "edit"
        rows.append((doc_id, " ".join(words)))
    clusters_df = JaccardJoin(block_texts=4).classes(documents(spark, rows))
    assert Counter(
        map(tuple, clusters_df.select("doc_id", "class_id", "n_links").collect())
    ) == find_similarity_clusters(rows)


def test_removes_text_from_oversized_bucket_only_if_common_shingles_cannot_meet_threshold(
    spark,
):
    # A text with 96 common and 24 unique shingles is exactly at the similarity threshold with the template alone.
    rows = [
        (
            node,
            0,
            f"{make_random_text(1, 100)} {make_random_text(100 + node, 24 + node % 2)}",
        )
        for node in range(20)
    ]
    assert jaccard(rows[0][2], make_random_text(1, 100)) == 0.8
    texts_df = literal_frame(
        spark, [*rows, *[rows[1]] * 30], "node bigint, bucket bigint, text string"
    )
    postings_df = split_oversized_buckets(
        texts_df.selectExpr("node", "bucket", "20L AS size").distinct(),
        texts_df,
        5,
        0.8 - 1e-9,
        10,
        5,
    )
    assert sorted(
        row.node for row in postings_df.filter("bucket = 0").collect()
    ) == list(range(0, 20, 2))


def test_clique_excludes_texts_that_could_fall_below_threshold(spark):
    # Two texts that each add 12 words to the same 96 shingles are exactly at the threshold.
    rows = [
        (
            node,
            0,
            f"{make_random_text(1, 100)} {make_random_text(100 + node, 12 + node % 2)}",
        )
        for node in range(20)
    ]
    assert jaccard(rows[0][2], rows[2][2]) == 0.8 > jaccard(rows[0][2], rows[1][2])
    texts_df = literal_frame(
        spark, [*rows, *[rows[1]] * 30], "node bigint, bucket bigint, text string"
    )
    cliques = find_cliques(
        texts_df,
        texts_df.selectExpr("node", "bucket", "20L AS size").distinct(),
        5,
        0.8,
    ).collect()
    assert sorted(row.node for row in cliques) == list(range(0, 20, 2))
    assert len({row.clique for row in cliques}) == 1


def test_keep_first_returns_one_row_per_cluster_and_preserves_schema(spark):
    docs = documents(spark, make_edge_case_documents())
    deduplicated_df = JaccardJoin().keep_first(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [-5, 903, 904, 905, 906, 907, 908, 908, None, 2**62]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
