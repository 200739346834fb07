"""Tests for language identification using synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pytest

from dosemart.llm.language import LanguageIdentifier, codewords
from dosemart.operators.frames import literal_frame
from tests.llm.corpus import documents, make_edge_case_documents


def make_language_text(language: int, seed: int, num_words: int = 60) -> str:
    """Generate text from 20 language-specific syllables. All languages share one alphabet."""
    syllable_rng = random.Random(language)
    syllables = [
        "".join(syllable_rng.choices("abcdefghiklmnoprstué", k=3)) for _ in range(20)
    ]
    word_rng = random.Random(f"{language} {seed}")
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(num_words))


def fit(spark, rows):
    return LanguageIdentifier.fit(
        literal_frame(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (f"l{language}", make_language_text(language, seed))
        for language in range(4)
        for seed in range(20)
    ]
    return fit(
        spark,
        [*rows, (None, make_language_text(9, 0)), ("silent", None), ("digits", "123")],
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 14), (40, 8), (200, 5)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codebook = codewords(languages)
    assert (codebook[:, None] != codebook).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ].min() >= distance
    assert (codebook.min(axis=0) == -1).all() and (codebook.max(axis=0) == 1).all()


def test_classifies_unseen_texts_across_many_languages(spark):
    model = fit(
        spark,
        [
            (f"l{language}", make_language_text(language, seed))
            for language in range(20)
            for seed in range(10)
        ],
    )
    unseen_df = documents(
        spark, [(language, make_language_text(language, 99)) for language in range(20)]
    )
    assert all(
        row.lang_pred == f"l{row.doc_id}" and not row.ambiguous
        for row in model.predict(unseen_df).collect()
    )


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bits(identifier):
    margins = identifier.codewords * np.array([-1, 1, 1, 1, 1, 1, 1])
    assert identifier.distances(margins).argmin(axis=1).tolist() == [0, 1, 2, 3]
    margins[:, 0] *= 50
    assert identifier.distances(margins).argmin(axis=1).tolist() != [0, 1, 2, 3]
    reweighted_model = replace(
        identifier, reliability=identifier.reliability * [0, 1, 1, 1, 1, 1, 1]
    )
    assert reweighted_model.distances(margins).argmin(axis=1).tolist() == [0, 1, 2, 3]


def test_mixed_language_text_is_ambiguous(spark, identifier):
    mixed_rows = [
        (
            num_words,
            f"{make_language_text(0, 50, num_words)} {make_language_text(1, 50, 100 - num_words)}",
        )
        for num_words in range(0, 101, 2)
    ]
    rows = identifier.predict(documents(spark, mixed_rows)).collect()
    ambiguous_rows = [row for row in rows if row.ambiguous]
    assert ambiguous_rows and all(
        {row.lang_pred, row.runner_up} == {"l0", "l1"} and 30 < row.doc_id < 70
        for row in ambiguous_rows
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == ("l0", "l1", "l2", "l3")
    rows = identifier.predict(documents(spark, make_edge_case_documents())).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.runner_up, row.ambiguous) == (
                "und",
                0,
                None,
                True,
            )


def test_prediction_is_independent_of_other_rows_in_batch(spark, identifier):
    rows = [(1, "abc déf"), (2, "x"), (1, "abc déf"), (3, ""), (1, "abc déf")]
    assert (
        identifier.predict(documents(spark, rows).coalesce(1)).distinct().count() == 3
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0, None)), ([("only", "some text")], ("only", 1, None))],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    row = fit(spark, rows).predict(documents(spark, [(1, "words")])).first()
    assert (row.lang_pred, row.score, row.runner_up) == expected


def test_ties_are_broken_alphabetically(spark):
    row = (
        fit(spark, [("b", "same"), ("a", "same")])
        .predict(documents(spark, [(1, "same")]))
        .first()
    )
    assert (row.lang_pred, row.score, row.ambiguous) == ("a", 0.5, True)
