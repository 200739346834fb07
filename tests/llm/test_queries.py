"""Tests for the built-in corpus queries on sample and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dosemart.crosscheck import crosscheck_sql
from dosemart.llm import queries
from dosemart.llm.inputs import BYTE_BPE_FILE, WORD_BPE_FILE, read_table, tokenizer_path
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import deduplicate_lines, find_similarity_clusters
from tests.llm.test_byte_bpe import load_reference_encoding

TABLES = ("documents", "pages", "benchmark", "labels")


@pytest.fixture(scope="module")
def texts(spark, small_sample):
    return collect_sorted_rows(
        read_table(spark, small_sample, "documents"), "doc_id", "text"
    )


@pytest.fixture(scope="module")
def empty_tables(small_sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{small_sample}/{name}.parquet")[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.benchmark_overlap])
def test_results_match_duckdb_reference_sql(spark, small_sample, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{small_sample}/{name}.parquet").create_view(name)
    assert_same_rows(query(spark, small_sample), connection.sql(crosscheck_sql(query)))


def test_byte_bpe_digests(spark, small_sample, texts):
    encode = load_reference_encoding(tokenizer_path(BYTE_BPE_FILE)).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(queries.byte_bpe_round_trip(spark, small_sample))
        == expected
    )


def test_token_store_checksums(spark, small_sample, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE_FILE))
    expected = []
    offset = 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_store_round_trip(spark, small_sample))
        == expected
    )


def test_main_text_of_sample_pages_matches_article_element(spark, medium_sample):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_table(spark, medium_sample, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(queries.main_text_of_pages(spark, medium_sample))
        == expected
    )


def test_near_duplicate_clusters_match_brute_force(spark, small_sample, texts):
    assert Counter(
        collect_sorted_rows(queries.near_duplicate_classes(spark, small_sample))
    ) == find_similarity_clusters(texts)


def test_deduplicated_lines_match_single_pass_reference(spark, small_sample, texts):
    assert Counter(
        collect_sorted_rows(
            queries.deduplicated_lines(spark, small_sample), "doc_id", "text"
        )
    ) == deduplicate_lines(texts)


def test_language_accuracy_on_held_out_documents(spark, medium_sample):
    held_out_df = queries.document_languages(spark, medium_sample).filter("held_out")
    pairs = collect_sorted_rows(
        held_out_df.join(read_table(spark, medium_sample, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(pairs) > 100
        and np.mean([label == predicted for label, predicted in pairs]) > 0.97
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample):
    held_out_df = queries.toxicity_scores(spark, large_sample).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_rows(
            held_out_df.join(read_table(spark, large_sample, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.93
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.88
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.byte_bpe_round_trip,
        queries.main_text_of_pages,
        queries.document_languages,
        queries.near_duplicate_classes,
        queries.benchmark_overlap,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.token_store_round_trip,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
