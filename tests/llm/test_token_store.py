"""Round-trip tests for the token store against whole-text encoding with the tokenizers library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dosemart.llm import perfect_hash
from dosemart.llm.inputs import WORD_BPE_FILE, tokenizer_path
from dosemart.llm.text_encoder import TextEncoder
from dosemart.llm.token_store import TokenStore
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text

TEXT_FRAGMENTS = [*"aJsÉΣ.,' \n^1\u030c \x1f", "<|endoftext|>", "<|ENDOFTEXT|>"]
ROWS = [
    *((3 * seed % 100, make_random_text(seed, seed % 7)) for seed in range(100)),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_path(WORD_BPE_FILE), by_word=True)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def expected(library_ids):
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    return [(doc_id, [*library_ids(text), 2]) for doc_id, text in sorted_rows]


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("tokens") / "a store")
    TokenStore.write(
        documents(spark, ROWS), encoder, store_path, end_id=2, documents_per_shard=3
    )
    return store_path


@pytest.mark.parametrize("count", [1, 2, 3, 100, 30_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(12)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, count)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, count)) == list(range(count))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_by_word_encoding_matches_whole_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), by_word=True)


def test_shards_concatenate_to_raw_token_ids_in_doc_id_order(folder, expected):
    stream = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("shard-*.ids"))
    )
    assert np.frombuffer(stream, "<u2").tolist() == [
        token for _, ids in expected for token in ids
    ]


def test_fetches_all_documents_via_index(spark, folder, expected):
    store, offset = TokenStore.open(folder), 0
    for row, (doc_id, ids) in zip(
        store.fetch(store.keys(spark)).orderBy("start").collect(), expected, strict=True
    ):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, offset, len(ids))
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == store.get(doc_id, row.occurrence).tolist()
            == ids
        )
        offset += len(ids)


def test_detects_missing_keys_by_fingerprint(spark, folder):
    store = TokenStore.open(folder)
    assert collect_sorted_rows(
        store.fetch(spark.range(98, 900).toDF("doc_id")), "doc_id"
    ) == [(98,), (99,)]
    for missing_id in range(100, 400):
        with pytest.raises(KeyError):
            store.get(missing_id)


def test_write_does_not_overwrite_existing_directory(spark, encoder, folder):
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), encoder, folder, end_id=2)


def test_supports_ids_above_uint16_and_detects_truncated_shard(spark, tmp_path):
    whole_text_encoder = TextEncoder.from_file(tokenizer_path("byte_bpe_50k.json"))
    store = TokenStore.write(
        documents(spark, [(1, "Hello world")]),
        whole_text_encoder,
        f"{tmp_path}/wide",
        end_id=70_000,
    )
    assert store.get(1).tolist() == [15496, 995, 70_000]
    (tmp_path / "wide" / "shard-000000.ids").write_bytes(bytes(4))
    with pytest.raises(OSError, match="shorter"):
        store.get(1)
