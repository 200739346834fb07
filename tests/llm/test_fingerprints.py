"""Tests for fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from dosemart.llm.fingerprints import Fingerprinter
from dosemart.operators.frames import literal_frame
from tests.llm.brute_force import jaccard
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text


def estimate_similarities(spark, fingerprinter, pairs):
    similarity = fingerprinter.likeness(
        fingerprinter.of(col("first")), fingerprinter.of(col("second"))
    )
    rows = (
        literal_frame(spark, pairs, "first string, second string")
        .select(similarity)
        .collect()
    )
    return np.array([row[0] for row in rows])


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("words", [12, 600])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits, words):
    base_texts = [make_random_text(seed, words) for seed in range(200)]
    pairs = [
        (text, f"{text} {make_random_text(-1000 - seed, 1 + seed * words // 200)}")
        for seed, text in enumerate(base_texts)
    ]
    errors = estimate_similarities(spark, Fingerprinter(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, Fingerprinter(), [(f"a{i}", f"b{i}") for i in range(300)]
        ).max()
        < 0.1
    )


def test_normalizes_case_whitespace_and_null_text(spark):
    assert estimate_similarities(
        spark, Fingerprinter(), [("One  two\nÉ", "one two é"), (None, " ")]
    ).tolist() == [1, 1]


def test_fingerprints_are_equal_iff_word_sequences_are_equal(spark):
    rows = (
        Fingerprinter()
        .fingerprint(documents(spark, make_edge_case_documents()))
        .collect()
    )
    pairs = {(tuple((row.text or "").split()), bytes(row.fingerprint)) for row in rows}
    assert len(rows) == len(make_edge_case_documents()) and {
        len(row.fingerprint) for row in rows
    } == {128}
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_similarity_is_null_for_null_fingerprint(spark):
    pairs_df = literal_frame(
        spark,
        [(None, bytes(128)), (bytes(128), bytes(128))],
        "first binary, second binary",
    )
    similarity = Fingerprinter().likeness(col("first"), col("second"))
    assert [row[0] for row in pairs_df.select(similarity).collect()] == [None, 1]


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError, match="multiple of 8"):
        Fingerprinter(bins=100)
