"""Test nearest-neighbour search against dense dot products, and toxicity scoring on synthetic abusive text."""

import numpy as np
import pyarrow as pa
import pytest

from dosemart.llm.arrays import lengths_to_offsets
from dosemart.llm.block_max import BlockMaxIndex, SparseRows
from dosemart.llm.terms import TfIdf
from dosemart.llm.toxicity import ToxicityScorer
from dosemart.operators.frames import literal_frame
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text

INSULTS = ["grobnak", "grobnish", "snerd"]
EXAMPLES = [
    (seed, f"{make_random_text(seed, 30)} {INSULTS[seed % 3] if seed < 45 else ''}")
    for seed in range(200)
]
LABELS = [(seed, int(seed < 45)) for seed in range(200)]


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


def make_unit_vectors(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 3, (count, 12)) * (rng.random((count, 12)) < 0.15)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


def fit(spark, rows=EXAMPLES, labels=LABELS, **settings):
    labels = literal_frame(spark, labels, "doc_id bigint, toxic int").selectExpr(
        "*", "'extra' AS text"
    )
    return ToxicityScorer.fit(documents(spark, rows), labels, **settings)


@pytest.fixture(scope="module")
def scorer(spark):
    edge_case_labels = [(0, 0), (-5, 0), (907, 0), (908, 0), (901, None), (None, 1)]
    return fit(
        spark, [*EXAMPLES, *make_edge_case_documents()], [*LABELS, *edge_case_labels]
    )


@pytest.mark.parametrize(
    "indexed, block_size", [(0, 8), (3, 8), (700, 1), (700, 8), (700, 1000)]
)
def test_search_is_exact_and_breaks_ties_by_row_index(indexed, block_size):
    examples = make_unit_vectors(0, indexed)
    queries = make_unit_vectors(1, 400)
    rows, cosines = BlockMaxIndex(to_sparse_rows(examples), 12, block_size).nearest(
        to_sparse_rows(queries), 5
    )
    dot_products = np.pad(queries @ examples.T, ((0, 0), (0, 5))).round(9)
    expected = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert cosines == pytest.approx(
        np.take_along_axis(dot_products, expected, axis=1), abs=1e-8
    )
    assert (rows == np.where(cosines > 0, expected, -1)).all()


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.repeat(np.eye(4), 800, axis=0)), 4, 8)
    scored_blocks = []
    score_fn = index._scores
    monkeypatch.setattr(
        index, "_scores", lambda *args: scored_blocks.extend(args[2]) or score_fn(*args)
    )
    assert index.nearest(to_sparse_rows(np.array([[0, 0.6, 0.8, 0]])), 5)[
        0
    ].tolist() == [[1600, 1601, 1602, 1603, 1604]]
    assert scored_blocks == [200]


def test_vectors_weight_words_and_stems_by_tf_idf():
    tfidf = TfIdf(
        pa.array(["été", "ét*", "étés*", "absent"]), np.array([2.0, 1.0, 3.0, 1.0])
    )
    offsets, terms, weights = tfidf.vectors(pa.array(["", "«Été» été, étésien"]))
    expected = np.array([(1 + np.log(2)) * 2, 3])
    assert (offsets.tolist(), terms.tolist()) == ([0, 0, 2], [0, 2])
    assert weights == pytest.approx(expected / np.linalg.norm(expected))


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(spark, scorer):
    rows = [
        (1, f"{make_random_text(500, 50)} GROBNOID!"),
        (2, f"{make_random_text(501, 200_000)} snerd"),
    ]
    for row in scorer.score(documents(spark, rows)).collect():
        assert row.score > 0.5 and row.terms and len(row.evidence) == 15
        assert all(
            example.toxic and example.doc_id < 45 and 0 < example.cosine <= 1
            for example in row.evidence
        )


def test_edge_case_documents_are_non_toxic_and_pass_through_unchanged(spark, scorer):
    docs = documents(
        spark, make_edge_case_documents()[:5] + make_edge_case_documents()[6:]
    )
    assert all(
        0 < row.score < 0.1 and not row.evidence for row in scorer.score(docs).collect()
    )
    assert (
        scorer.drop_toxic(docs.union(documents(spark, [(1, "snerd")]))).collect()
        == docs.collect()
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    rows = [
        (seed, f"{make_random_text(seed, 8)} {'snerd' if seed < 300 else ''}")
        for seed in range(900)
    ]
    labels = [(seed, int(seed % 10 < (7 if seed < 300 else 1))) for seed in range(900)]
    scores = [
        row.score
        for row in fit(spark, rows, labels)
        .score(documents(spark, [(1, "snerd"), (2, "")]))
        .collect()
    ]
    assert scores == pytest.approx([0.7, 0.1], abs=0.04)


def test_scorer_learns_to_distinguish_isolated_from_repeated_insults(spark):
    def make_document(seed, num_words, num_insults):
        return seed, make_random_text(seed, num_words) + " snerd" * num_insults

    rows = [
        make_document(seed, *[(30, 6), (600, 1), (30, 0), (600, 0), (100, 0)][seed % 5])
        for seed in range(300)
    ]
    scorer = fit(spark, rows, [(seed, int(seed % 5 == 0)) for seed in range(300)])
    repeated, isolated = scorer.score(
        documents(spark, [make_document(500, 40, 5), make_document(501, 500, 1)])
    ).collect()
    assert repeated.score > 0.8 and isolated.score < 0.2


@pytest.mark.parametrize("bound", [{"max_examples": 100}, {"max_postings": 150}])
def test_size_limits_cap_example_count(spark, scorer, bound):
    assert 0 < len(fit(spark, **bound).example_ids) < 40 < len(scorer.example_ids)


def test_deduplicates_only_near_duplicates_with_same_label(spark):
    shared_prefix_rows = [
        (seed, f"{make_random_text(700, 100)} {make_random_text(seed, 20)} snerd")
        for seed in range(40)
    ]
    near_duplicates = [
        (seed, f"{make_random_text(701, 200)} snerd edit{seed // 2}")
        for seed in range(300, 321)
    ]
    labels = [(seed, int(seed < 40 or 300 <= seed < 320)) for seed in range(321)]
    example_ids = sorted(
        fit(
            spark,
            [
                *shared_prefix_rows,
                shared_prefix_rows[0],
                *near_duplicates,
                *EXAMPLES[45:],
            ],
            labels,
        ).example_ids
    )
    assert example_ids[:40] == list(range(40))
    assert (
        sum(300 <= doc_id < 320 for doc_id in example_ids) == 1
        and example_ids[-1] == 320
    )


def test_nothing_is_toxic_without_labels(spark):
    assert fit(spark, labels=[]).score(
        documents(spark, [(1, "snerd")])
    ).first().score == pytest.approx(1 / 3, abs=1e-4)
