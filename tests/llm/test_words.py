"""Test tokenization, shingling and winnowing against pure-Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dosemart.llm.documents import slice_batch
from dosemart.llm.words import WHITE_SPACE, Words

texts = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "é", "longerthaneight", " ", "\n"]), max_size=40
    ).map("".join)
)
examples = settings(deadline=None, database=None, max_examples=200)


@examples
@given(texts)
def test_tokenization_matches_str_split(batch):
    words = Words.split(pa.array(["before", *batch], pa.string())[1:], WHITE_SPACE)
    assert words.lists(words.offsets[:-1], words.offsets[1:]).to_pylist() == [
        text.split() for text in batch
    ]


@examples
@given(texts)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(batch):
    _, hashes = Words.split(pa.array(batch, pa.string()), WHITE_SPACE).shingles(3)
    shingles = [
        tuple(words[start : start + 3])
        for words in map(str.split, batch)
        for start in range(max(len(words) - 2, 1))
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


@examples
@given(texts)
def test_winnowing_selects_one_consistent_fingerprint_per_window(batch):
    words = Words.split(pa.array(batch, pa.string()), WHITE_SPACE)
    tokens = words.strings().to_pylist()
    fingerprint_by_window = {}
    window_count = 0
    for hash_value, position, start, end in zip(*words.winnow(4, 2), strict=True):
        for window_start in range(start, end - 3):
            fingerprint = (hash_value, position - window_start)
            assert 0 <= position - window_start <= 2
            assert (
                fingerprint_by_window.setdefault(
                    tuple(tokens[window_start : window_start + 4]), fingerprint
                )
                == fingerprint
            )
            window_count += 1
    assert window_count == sum(max(len(text.split()) - 3, 0) for text in batch)


def test_slices_cover_all_rows_in_order():
    assert list(slice_batch(pa.array([4, None, 4, 30, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert not list(slice_batch(pa.array([], pa.int32())))
