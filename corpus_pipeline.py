"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Every stage tolerates duplicate ids
and null values, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from dosemart.llm.byte_bpe import ByteBpe
from dosemart.llm.decontamination import Decontaminator
from dosemart.llm.documents import sanitize_text
from dosemart.llm.inputs import (
    BYTE_BPE_FILE,
    read_table,
    tokenizer_path,
    read_training_rows,
)
from dosemart.llm.jaccard_join import JaccardJoin
from dosemart.llm.line_dedup import LineDeduplicator
from dosemart.llm.toxicity import ToxicityScorer
from dosemart.storage.scratch import ScratchFolder, temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that are more likely clean than toxic, using a model fit on the labelled documents in `sf_dir`.

    Rows are scored independently. Null and empty texts score like any text with no informative terms.
    """
    scorer = ToxicityScorer.fit(
        read_table(spark, sf_dir, "documents"),
        read_training_rows(spark, sf_dir, "labels"),
    )
    return scorer.drop_toxic(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop the emptied rows and recompute `n_chars`.

    Rows that were already null or blank are kept. Duplicate rows are processed identically.
    """
    return (
        LineDeduplicator()
        .keep_new_lines(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts with no words form one cluster."""
    return JaccardJoin().keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with byte-level BPE and flag whether it round-trips. Null text is treated as empty."""
    tokenizer = ByteBpe.from_rank_file(tokenizer_path(BYTE_BPE_FILE))
    return tokenizer.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitize_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized to shared storage, so losing an executor never recomputes an
    earlier stage. A stage's intermediate data and input are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_folder = None
    for name, stage in STAGES:
        previous_folder = stage_folder
        stage_folder = ScratchFolder(spark, name)
        with temporary_scratch(spark):
            docs = stage_folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
    return docs
