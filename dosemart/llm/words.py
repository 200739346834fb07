"""Vectorized tokenization and span hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosemart.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Sets of ASCII characters that can separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

# Appended to each text to terminate its last word and make 8-byte reads safe from any offset in a word.
_PADDING = " " * 8

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LOW_HALF = _LOW_BYTES[4]


class Anchors(NamedTuple):
    """N-grams selected by winnowing. The windows that selected an anchor cover the word range [start, end)."""

    hash: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word positions are batch-wide; text i covers the range [offsets[i], offsets[i + 1])."""

    data: np.ndarray
    text_bytes: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts into words. Texts must be non-null, and `separators` must include the space character."""
        text_bytes, data = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", _PADDING)
        )
        is_word_byte = bytes(code not in separators for code in range(256))
        word_mask = np.frombuffer(data.tobytes().translate(is_word_byte), np.bool_)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        first_bytes = boundaries[0::2].copy()
        end_bytes = boundaries[1::2].copy()
        return cls(
            data,
            text_bytes,
            first_bytes,
            end_bytes,
            np.searchsorted(first_bytes, text_bytes),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def strings(self, positions: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at `positions`, or all words by default."""
        boundaries = np.append(
            np.column_stack((self.first_bytes, self.end_bytes)), len(self.data)
        )
        words_and_gaps = as_binary(boundaries, self.data, pa.string())
        return words_and_gaps.take(
            2 * (np.arange(len(self.first_bytes)) if positions is None else positions)
        )

    def lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the list of words in each span."""
        return as_lists(
            lengths_to_offsets(ends - starts),
            self.strings(concat_ranges(starts, ends - starts)),
        )

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Remove word spans and their trailing separators from the texts. Spans must be sorted and disjoint."""
        text_ends = self.text_bytes[1:] - len(_PADDING)
        span_end_bytes = np.minimum(
            np.append(self.first_bytes, len(self.data))[ends],
            text_ends[self.text_of(starts)],
        )
        boundaries = np.sort(
            np.concatenate(
                (self.text_bytes, text_ends, self.first_bytes[starts], span_end_bytes)
            )
        )
        segments = as_binary(boundaries, self.data, pa.string())[::2]
        return pc.binary_join(
            as_lists(
                np.arange(len(self.offsets)) + np.searchsorted(starts, self.offsets),
                segments,
            ),
            "",
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, each salted with its position."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )

        def hash_chunks(first_bytes: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[first_bytes] & _LOW_BYTES[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        lengths = self.end_bytes - self.first_bytes
        hashes = hash_chunks(self.first_bytes, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.first_bytes[word_ids] + offsets, lengths[word_ids] - offsets
            ),
        )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of a polynomial rolling hash, and the inverse powers that make spans position-independent."""
        num_words = len(self.first_bytes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self._hashes() * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(num_words + 1, _GOLDEN_GAMMA_INVERSE))

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return 64-bit hashes for spans of up to a few hundred words. Each hash depends only on the span's words."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of each text's `size`-word shingles. A shorter or empty text yields one shingle."""
        counts = np.maximum(self.counts - size + 1, 1)
        starts = concat_ranges(self.offsets[:-1], counts)
        return lengths_to_offsets(counts), self.span_hashes(
            starts, starts + np.repeat(np.minimum(self.counts, size), counts)
        )

    def winnow(self, window_size: int, ngram_size: int) -> Anchors:
        """Select the n-gram with the minimum hash from every sliding window of `window_size` words in a text.

        Identical windows select the same n-gram, so texts that share a window share an anchor inside it. See
        Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
        """
        hashes = self.span_hashes(slice(None, -ngram_size), slice(ngram_size, None))
        # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties go to the leftmost.
        minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = window_size - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )
        positions = (minima[starts] & _LOW_HALF).astype(np.int64)
        first_idx = np.flatnonzero(np.diff(positions, prepend=-1))
        last_idx = np.flatnonzero(np.diff(positions, append=-1))
        return Anchors(
            hashes[positions[first_idx]],
            positions[first_idx],
            starts[first_idx],
            starts[last_idx] + window_size,
        )


def word_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles for near-duplicate detection, after lowercasing and splitting on whitespace."""
    return Words.split(pc.utf8_lower(texts), WHITE_SPACE).shingles(size)
