"""Byte-level BPE backed by a SentencePiece model serialized directly from a ranked vocabulary.

SentencePiece merges the adjacent pair whose concatenation scores highest, leftmost first. Mapping each
byte to one character and scoring each token by its negated rank reproduces the byte-level BPE merge rule.
Encoding and decoding are both narrow transformations, so no text is shuffled.
"""

import base64
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from dosemart.llm.arrays import as_binary, as_struct, from_binary, from_lists
from dosemart.llm.documents import map_texts, slice_batch, expand_struct
from dosemart.llm.pieces import PieceCache, split_ids
from dosemart.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

# Byte b maps to U+0100 + b. No character in this range has a special meaning in SentencePiece.
_FIRST_CHARACTER = 0x100
_UNKNOWN_CHARACTER = ord("|")
_INVALID_UTF8_BYTE = 0xFF

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

_CACHE_BYTES = 4 << 20


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, text.encode())
        + _encode_field(2, score)
        + _encode_field(3, piece_type),
    )


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a model in which each token's id is its rank. The required `<unk>` piece comes last."""
    piece_texts = (
        "".join(chr(_FIRST_CHARACTER + byte) for byte in token) for token in tokens
    )
    pieces = [
        _encode_piece(text, -float(rank), _NORMAL_PIECE)
        for rank, text in enumerate(piece_texts)
    ]
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(tokens) + 1)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    return b"".join(
        [
            *pieces,
            _encode_piece("<unk>", 0.0, _UNKNOWN_PIECE),
            _encode_field(2, trainer_spec),
            _encode_field(3, normalizer_spec),
        ]
    )


def _encode_pre_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[str]
) -> list[list[int]]:
    """Encode pre-tokens in one call, using an out-of-vocabulary separator to prevent merges across them."""
    data = np.frombuffer(
        bytes([_INVALID_UTF8_BYTE]).join([*map(str.encode, pre_tokens), b""]), np.uint8
    )
    code_points = np.where(
        data == _INVALID_UTF8_BYTE,
        _UNKNOWN_CHARACTER,
        data.astype("<u2") + _FIRST_CHARACTER,
    )
    return split_ids(
        processor.encode(code_points.astype("<u2").tobytes().decode("utf-16-le")),
        processor.unk_id(),
    )


@dataclass(frozen=True)
class ByteBpe:
    """Lossless byte-level BPE tokenizer with no special tokens."""

    model: bytes
    pre_tokenizer: PreTokenizer

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in entries
        )
        tokens = [token for _, token in ranked_tokens]
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} must count up from 0 without gaps")
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(f"{path} must have a token for each of the 256 bytes")
        return cls(
            build_sentencepiece_model(tokens), PreTokenizer.like_tiktoken(pattern)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full `text` into `token_ids`, replacing any existing column of that name.

        Rows are encoded independently, regardless of their other columns. Null and empty texts yield no ids.
        """
        return docs.withColumn(
            "token_ids", map_texts(self._encode_texts, "array<int>", "text")
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode `token_ids` into `decoded`, replacing any existing column of that name.

        The output is binary because a truncated sequence may end mid-character. Null lists and null ids
        yield no bytes; an out-of-vocabulary id fails the job.
        """

        @arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._decode_ids(batch[rows])
                for batch in batches
                for rows in slice_batch(batch.value_lengths())
            )

        return docs.withColumn("decoded", decode_udf("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single UDF, so each task needs one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = self._encode_texts(texts)
            return as_struct(token_ids=token_ids, decoded=self._decode_ids(token_ids))

        output_schema = "token_ids array<int>, decoded binary"
        return expand_struct(docs, map_texts(encode_and_decode, output_schema, "text"))

    @cached_property
    def _cache(self) -> PieceCache:
        encode_fn = partial(
            _encode_pre_tokens, SentencePieceProcessor(model_proto=self.model)
        )
        return PieceCache(self.pre_tokenizer.split, encode_fn, _CACHE_BYTES)

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, built by inverting the byte-to-character mapping."""
        processor = SentencePieceProcessor(model_proto=self.model)
        char_to_byte = {_FIRST_CHARACTER + byte: byte for byte in range(256)}
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        return pa.array(
            [piece.translate(char_to_byte).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )

    def _decode_ids(self, token_ids: pa.ListArray) -> pa.Array:
        offsets, ids = from_lists(token_ids)
        byte_offsets, data = from_binary(self._token_bytes.take(ids).fill_null(b""))
        return as_binary(byte_offsets[offsets], data)
