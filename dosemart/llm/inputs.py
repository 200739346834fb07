"""Input tables, tokenizer paths and the train/test split for the built-in corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, as an argument or in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Flag rows held out from training for evaluation: a deterministic 20% of ids, plus null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(True))


def read_training_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).filter(~is_held_out())
