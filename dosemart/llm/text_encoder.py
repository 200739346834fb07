"""Batch text encoding with a Hugging Face `tokenizers` JSON file."""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dosemart.llm.arrays import as_binary, as_lists, from_binary
from dosemart.llm.pieces import PieceCache, split_ids
from dosemart.llm.words import WHITE_SPACE, Words

# The cache is large because tokenizing uncached words is slow. Pass about TEXT_BYTES_PER_CALL of text per call.
_CACHE_BYTES = 48 << 20
TEXT_BYTES_PER_CALL = 6 << 20

_PROBE = "It's  One,\ttwo.. 3.5 Étés,x\n\n(ÜBER). "
_TERMINATOR = "^"


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space before any period or comma that directly follows one."""
    offsets, data = from_binary(pc.ascii_lower(texts))
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    return as_binary(
        offsets + np.searchsorted(punct_indices, offsets),
        np.insert(data, punct_indices, ord(" ")),
        pa.string(),
    )


@dataclass(frozen=True)
class TextEncoder:
    """Encodes full texts to the same token ids as `tokenizers`, without adding special tokens.

    `by_word` produces the same ids much faster by encoding each distinct word once. It requires a
    tokenizer that lowercases text, drops whitespace and splits letters from punctuation.
    """

    definition: str
    vocabulary_size: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "TextEncoder":
        """Load a tokenizer from a JSON file. The file is only needed on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        probe_encoder = cls(definition, 0, by_word)
        if probe_encoder.encode(pa.array([_PROBE])).to_pylist() != [
            probe_encoder._ids(_PROBE)
        ]:
            raise ValueError(f"the tokenizer in {path} cannot be run word by word")
        return cls(
            definition, max(probe_encoder._tokenizer.get_vocab().values()) + 1, by_word
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. `texts` must not contain nulls."""
        if not self.by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )
        return self._cache.encode(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _case_matters(self) -> str:
        """Regex matching combining marks and added tokens, which the tokenizer handles before lowercasing."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return "|".join([r"\pM", *(rf"(?i:\Q{content}\E)" for content in added_tokens)])

    @cached_property
    def _terminator(self) -> list[int]:
        return self._ids(_TERMINATOR)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._words, self._encode_words, _CACHE_BYTES)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        normalized = pc.if_else(
            pc.match_substring_regex(texts, self._case_matters),
            texts,
            _normalize_texts(texts),
        )
        words = Words.split(normalized, WHITE_SPACE)
        return as_lists(words.offsets, words.strings())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words. Those containing only a-z need no normalization or pre-tokenization and skip both."""
        slow_path_words = [
            word
            for word in words
            if not (word.isascii() and word.isalpha() and word.islower())
        ]
        encoded = dict(
            zip(slow_path_words, self._encode_together(slow_path_words), strict=True)
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            encoded[word] if word in encoded else [token.id for token in tokenize(word)]
            for word in words
        ]

    def _encode_together(self, words: list[str]) -> list[list[int]]:
        """Encode terminator-delimited words in one call, falling back to per-word calls if the split is ambiguous."""
        token_ids = self._ids(f" {_TERMINATOR} ".join([*words, ""]))
        if len(self._terminator) == 1 and len(
            encoded := split_ids(token_ids, *self._terminator)
        ) == len(words):
            return encoded
        return [self._ids(word) for word in words]
