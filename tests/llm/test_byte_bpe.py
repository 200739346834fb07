"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from pathlib import Path

import pytest
import regex
import tiktoken

from dosemart.llm.byte_bpe import ByteBpe
from dosemart.llm.inputs import BYTE_BPE_FILE, tokenizer_path
from dosemart.llm.pre_tokens import SPLIT_PATTERN
from dosemart.operators.frames import literal_frame
from tests.llm.corpus import documents, make_edge_case_documents


def load_reference_encoding(path: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_rank_file(tokenizer_path(BYTE_BPE_FILE))


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, name):
    tokenizer = ByteBpe.from_rank_file(tokenizer_path(name))
    reference = load_reference_encoding(tokenizer_path(name))
    vocab_text = "\n".join(
        token.decode(errors="ignore") for token in reference.token_byte_values()
    )
    code_point_text = " a".join(map(chr, range(0x800)))
    rows = [
        *make_edge_case_documents(),
        (1, vocab_text),
        (2, code_point_text),
        (3, "a | b ▁ <unk>  \n\n   we'll 'LL aaaaaaa  "),
    ]
    result = tokenizer.decode(tokenizer.encode(documents(spark, rows))).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pre_tokenization_matches_tiktoken_for_all_unicode_letters_and_digits(
    spark, tokenizer
):
    # A contraction is one token after a letter or digit, and two after any other character.
    chars = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    rows = [
        (start, "'s ".join([*chars[start : start + 1000], ""]))
        for start in range(0, len(chars), 1000)
    ]
    reference = load_reference_encoding(tokenizer_path(BYTE_BPE_FILE))
    result = tokenizer.encode(documents(spark, rows)).collect()
    assert [
        row.doc_id
        for row in result
        if row.token_ids != reference.encode_ordinary(row.text)
    ] == []


def test_round_trip_matches_encode_then_decode(spark, tokenizer):
    docs = documents(spark, make_edge_case_documents()[:5])
    assert (
        tokenizer.round_trip(docs).collect()
        == tokenizer.decode(tokenizer.encode(docs)).collect()
    )


def test_decode_handles_null_ids_and_truncated_utf8(spark, tokenizer):
    lead_byte_id = load_reference_encoding(
        tokenizer_path(BYTE_BPE_FILE)
    ).encode_single_token(b"\xc3")
    ids_df = literal_frame(
        spark, [(None,), ([],), ([None, lead_byte_id],)], "token_ids array<int>"
    )
    assert [row.decoded for row in tokenizer.decode(ids_df).collect()] == [
        b"",
        b"",
        b"\xc3",
    ]


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        tokenizer.decode(tokenizer.encode(corrupted_df)).first().decoded
        == "a\ufffdb".encode()
    )


@pytest.mark.parametrize(
    "content, complaint", [("YQ== 1\n", "without gaps"), ("YQ== 0\n", "256 bytes")]
)
def test_rejects_incomplete_vocabulary(tmp_path, content, complaint):
    (tmp_path / "ranks").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        ByteBpe.from_rank_file(str(tmp_path / "ranks"))
