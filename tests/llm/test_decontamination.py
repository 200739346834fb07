"""Tests for benchmark overlap detection against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from dosemart.llm import decontamination
from dosemart.llm.decontamination import Decontaminator
from dosemart.operators.frames import literal_frame
from tests.llm.brute_force import find_benchmark_matches
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text


def make_repetitive_text(seed: int, num_words: int) -> str:
    """Generate text from a two-word vocabulary to produce many near matches and n-gram ties."""
    return " ".join(random.Random(seed).choices("ab", k=num_words))


BENCHMARK_ITEMS = [
    (1, make_random_text(1, 30)),
    (10, make_random_text(1, 12)),
    (10, make_random_text(1, 12)),
    (2, "Three Short words"),
    (3, "漢字"),
    (4, make_repetitive_text(0, 60)),
    (None, make_random_text(903, 10)),
    (5, "..."),
    (6, None),
]
ROWS = [
    (
        1,
        f"{make_random_text(7, 20)} {make_random_text(1, 30).upper().replace(' ', ', ')}! {make_random_text(8, 20)} {make_random_text(1, 10)}",
    ),
    (2, f"{make_random_text(1, 9)} other"),
    (3, "three-short_WORDS, three short"),
    *((seed, make_repetitive_text(seed, 40)) for seed in range(10, 60)),
    *make_edge_case_documents(),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return literal_frame(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS window"
    )


def assert_matches_brute_force(overlap_df, rows):
    actual = Counter()
    for row in overlap_df.collect():
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:], strict=False)
        )
        positions = frozenset(
            position for span in row.spans for position in range(*span)
        )
        actual[row.doc_id, row.n_words, positions, tuple(row.item_ids)] += 1
    expected = (
        (doc_id, *find_benchmark_matches(text, BENCHMARK_ITEMS))
        for doc_id, text in rows
    )
    assert actual == Counter(
        (doc_id, num_words, frozenset(positions), tuple(ids))
        for doc_id, num_words, positions, ids in expected
    )


@pytest.mark.parametrize("gram_words", [2, 7])
def test_overlap_matches_brute_force(spark, gram_words):
    assert_matches_brute_force(
        Decontaminator(gram_words=gram_words).overlap(
            documents(spark, ROWS), items(spark)
        ),
        ROWS,
    )


def test_overlap_matches_brute_force_when_benchmark_exceeds_broadcast_and_filter_limits(
    spark, nothing_fits_a_broadcast, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    assert_matches_brute_force(
        Decontaminator().overlap(documents(spark, ROWS[:30]), items(spark)), ROWS[:30]
    )


@pytest.mark.parametrize("benchmark", [BENCHMARK_ITEMS, []])
def test_drop_contaminated_keeps_clean_rows_unchanged(spark, benchmark):
    docs = documents(spark, ROWS)
    clean_rows = [
        row
        for row in docs.collect()
        if not find_benchmark_matches(row.text, benchmark)[1]
    ]
    assert Counter(
        Decontaminator().drop_contaminated(docs, items(spark, benchmark)).collect()
    ) == Counter(clean_rows)
