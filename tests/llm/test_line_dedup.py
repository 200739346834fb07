"""Tests for the suffix array against a naive suffix sort, and line deduplication against a single-pass reference."""

import os
import random
from collections import Counter

import pytest

from dosemart.llm.line_dedup import LineDeduplicator
from dosemart.llm.suffix_array import build_suffix_array
from dosemart.operators.frames import literal_frame
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text


def test_suffix_array_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    sequences = [rng.choices([0, 7], k=rng.randrange(1, 16)) for _ in range(80)]
    sequences += [[7] * 15, [0, 7] * 7, sequences[0], sequences[1][2:]]
    rows, suffixes = [], []
    for i, sequence in enumerate(sequences):
        end = 100 * i + len(sequence)
        rows += [
            (100 * i + offset, end, symbol) for offset, symbol in enumerate(sequence)
        ]
        suffixes += [
            ([*sequence[offset:], -end], 100 * i + offset)
            for offset in range(len(sequence))
        ]
    suffixes.sort()
    expected = [
        (rank, position, len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])))
        for rank, (suffix, position) in enumerate(suffixes)
    ]
    actual_df = build_suffix_array(
        literal_frame(spark, rows, "position bigint, end bigint, symbol bigint")
    )
    assert collect_sorted_rows(actual_df, "rank", "position", "lcp") == expected


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_removes_only_later_occurrences(spark, nothing_fits_a_broadcast, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b ", "c", "d", make_random_text(0, 10)]
    rows = [
        (doc_id, "\n".join(rng.choices([*lines, f"own {doc_id}"], k=8)))
        for doc_id in range(60)
    ]
    rows += [(60, "\n".join(["same"] * 7)), *make_edge_case_documents()]
    deduplicated_df = LineDeduplicator(min_lines).delete_repeats(documents(spark, rows))
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == deduplicate_lines(rows, min_lines)


def test_keeps_only_first_occurrence_of_short_line_between_unique_lines(spark):
    docs = documents(
        spark, [(1, "a\nRead more\nb"), (2, "c\nRead more\nd"), (3, "e\n-\nf\n-\ng")]
    )
    deduplicated_df = LineDeduplicator().delete_repeats(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a\nRead more\nb"),
        (2, "c\nd"),
        (3, "e\n-\nf\ng"),
    ]


def test_repeated_run_spans_longest_common_prefix_of_all_occurrences(spark):
    runs_df = LineDeduplicator(min_lines=3).repeated_runs(
        documents(spark, [(2, "a\nb\nc\nd\nx"), (1, "y\na\nb\nc\nd")])
    )
    assert collect_sorted_rows(
        runs_df, "doc_id", "start", "end", "copies", "is_first"
    ) == [
        (1, 1, 5, 2, True),
        (1, 2, 5, 2, True),
        (2, 0, 4, 2, False),
        (2, 1, 4, 2, False),
    ]


def test_removes_blank_lines_after_duplicates_and_drops_emptied_rows(spark):
    docs = documents(
        spark,
        [
            (1, "\na\nb"),
            (2, "\nx\n\na\n \nb\n\ny\n"),
            (3, "\na\r\nb\n"),
            (4, None),
            (5, " "),
        ],
    )
    deduplicated_df = LineDeduplicator().keep_new_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "\na\nb"),
        (2, "\nx\n\ny\n"),
        (4, None),
        (5, " "),
    ]
