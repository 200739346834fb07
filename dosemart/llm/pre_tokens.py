"""Pre-tokenization: splits texts into the pre-tokens that byte-level BPE encodes independently.

The `regex` package may support a newer Unicode version than tiktoken, but rank files rely on how tiktoken
interprets the split pattern. tiktoken treats newer letters and digits as symbols, so this module does too.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# GPT-2 style pre-tokenization pattern: contractions, runs of letters, digits or other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTERS_AND_DIGITS = r"\p{L}\p{N}"
_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text by `pattern`, treating the `unassigned` character class as having no Unicode category."""

    pattern: str
    unassigned: str

    @classmethod
    def like_tiktoken(cls, pattern: str = SPLIT_PATTERN) -> "PreTokenizer":
        return cls(pattern, _unknown_to_tiktoken())

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return all matches of the pattern in each text."""
        pattern = regex.compile(self.pattern)

        def find_matches(text: str, masked: str) -> list[str]:
            if masked == text:
                return pattern.findall(text, concurrent=False)
            return [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]

        masked = pc.replace_substring_regex(texts, self.unassigned, _NONCHARACTER)
        return pa.array(
            list(map(find_matches, texts.to_pylist(), masked.to_pylist())),
            pa.list_(pa.string()),
        )


def _unknown_to_tiktoken() -> str:
    """Build a non-empty regex character class of the letters and digits the installed tiktoken does not recognize."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = "".join(regex.findall(f"[{_LETTERS_AND_DIGITS}]+", all_chars))
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=f"[^{_LETTERS_AND_DIGITS}]",
        mergeable_ranks=ranks,
        special_tokens={},
    )
    unknown_chars = probe.decode(probe.encode_ordinary(alphanumerics))
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unknown_chars), lambda pair: ord(pair[1]) - pair[0]
        )
    )
    char_ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    return f"[{_NONCHARACTER}{char_ranges}]"
