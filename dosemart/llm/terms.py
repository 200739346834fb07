"""Term extraction and TF-IDF vectorization.

A term is a lowercase word, or a word prefix followed by `*`. Prefixes act as language-independent
stems, so a word form missing from the training data still matches related forms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosemart.llm.arrays import parent_indices
from dosemart.llm.block_max import SparseRows
from dosemart.llm.words import NOT_ALPHANUMERIC, Words

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"

# Salience is 0.5 when the squared TF-IDF norm equals this value times sqrt(character count + 1).
_CHANCE_WEIGHT = 24.0


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return per-text term counts and the vocabulary used, which defaults to all terms in `texts`."""
    words = Words.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        NOT_ALPHANUMERIC,
    )
    encoded_words = words.strings().dictionary_encode()
    unique_words = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy()
    has_form = (
        pc.utf8_length(unique_words).to_numpy() > np.array([0, *_STEM_LENGTHS])[:, None]
    )
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words.filter(is_longer), 0, length), "", "*"
        )
        for length, is_longer in zip(_STEM_LENGTHS, has_form[1:], strict=True)
    ]
    forms = pa.concat_arrays([unique_words, *stems])
    vocabulary = pc.unique(forms) if vocabulary is None else vocabulary
    form_term_ids = np.full(has_form.shape, -1, np.int32)
    form_term_ids[has_form] = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()

    matches = np.flatnonzero((form_term_ids >= 0).any(axis=0)[word_ids])
    term_ids = form_term_ids[:, word_ids[matches]]
    packed_keys, counts = np.unique(
        (parent_indices(words.counts)[matches] << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return SparseRows(offsets, packed_keys.astype(np.int32), counts), vocabulary


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF model holding a vocabulary and the inverse document frequency of each term."""

    vocabulary: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized vectors of (1 + ln count) * idf. A text with no vocabulary terms gets an empty row."""
        return self.vectors_with_salience(texts)[0]

    def vectors_with_salience(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return `vectors` and salience scores from 0 to 1 measuring unnormalized magnitude relative to text length."""
        counts, _ = count_terms(texts, self.vocabulary)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        row_ids = parent_indices(counts.lengths)
        sq_norms = np.bincount(row_ids, weights**2, len(texts))
        baseline = _CHANCE_WEIGHT * np.sqrt(pc.utf8_length(texts).to_numpy() + 1.0)
        return counts._replace(
            weights=weights / np.sqrt(sq_norms)[row_ids]
        ), sq_norms / (sq_norms + baseline)
