"""Queries that run each corpus operator with production settings on a full table in a data directory.

When an operator's output is as large as the corpus, most queries return counts and digests instead,
which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from dosemart.llm.byte_bpe import ByteBpe
from dosemart.llm.decontamination import Decontaminator
from dosemart.llm.inputs import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    is_held_out,
    read_table,
    tokenizer_path,
    read_training_rows,
)
from dosemart.llm.jaccard_join import JaccardJoin
from dosemart.llm.language import LanguageIdentifier
from dosemart.llm.line_dedup import LineDeduplicator
from dosemart.llm.main_text import extract_main_text
from dosemart.llm.text_encoder import TextEncoder
from dosemart.llm.token_store import TokenStore
from dosemart.llm.toxicity import ToxicityScorer
from dosemart.storage.scratch import ScratchFolder

END_OF_DOCUMENT = 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return tokenizer.decode(tokenizer.encode(_read_texts(spark, data_dir))).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    predictions = LanguageIdentifier.fit(
        read_training_rows(spark, data_dir, "documents")
    ).predict(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return (
        JaccardJoin()
        .classes(_read_texts(spark, data_dir))
        .select("doc_id", "class_id", "n_links")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    return (
        Decontaminator()
        .overlap(_read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
        .select(
            "doc_id",
            "n_words",
            _total_span_length("spans").alias("n_hit"),
            size("item_ids").cast("bigint").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            (size("spans") > 0).alias("contaminated"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence from a model fitted on the training labels."""
    docs_df = _read_texts(spark, data_dir)
    scored_df = ToxicityScorer.fit(
        docs_df, read_training_rows(spark, data_dir, "labels")
    ).score(docs_df)
    predicted_label = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted_label,
        "terms",
        "evidence",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line count."""
    deduplicated_df = LineDeduplicator().delete_repeats(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "text", _total_span_length("deleted_lines").alias("n_removed")
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its offset, token count and checksum."""
    encoder = TextEncoder.from_file(
        tokenizer_path(WORD_BPE_FILE, tokenizer_dir), by_word=True
    )
    location = output_dir or ScratchFolder(spark, "tokens").path
    store = TokenStore.write(
        _read_texts(spark, data_dir), encoder, location, END_OF_DOCUMENT
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
