"""Shared helpers for corpus operators: run Arrow UDFs over text and join annotations back to documents.

A document is keyed by its `doc_id` and a hash of its `text`, so ids may be null or duplicated.
Rows that match on both are indistinguishable and receive the same annotations.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    sort_array,
    when,
    xxhash64,
)

from dosemart.functions.rows import fresh_name
from dosemart.operators.joins import LookupTable, find_hot_keys, salted_join

KEY = ("doc_id", "text_hash")

# Kernels use tens of bytes of memory per byte of text, so keep their input slices small.
_SLICE_BYTES = 1 << 19

# Sending a batch to Python holds several off-heap copies of it. Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def slice_batch(sizes: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices with a total size of about `limit` each."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def release_memory() -> None:
    """Release unused pool memory. Workers outlive their tasks and would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: str
) -> Column:
    """Apply `kernel` as an Arrow UDF to small slices of the sanitized text and any extra columns.

    Sets an Arrow batch byte limit suitable for text unless the session already configures one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_batch(pc.binary_length(batch.field(0))):
                yield kernel(*batch[row_slice].flatten())
        release_memory()

    return apply_kernel(F.struct(sanitize_text(text), *extra_cols))


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def corpus_order(*tiebreakers: str) -> Column:
    """Build a sort key struct from `KEY` and `tiebreakers` that orders by `doc_id`, nulls last."""
    return F.struct(col("doc_id").isNull().alias("lacks_id"), *KEY, *tiebreakers)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = fresh_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join annotations to documents on `KEY`. Non-key annotation columns replace those with the same names.

    Annotations are broadcast if their measured size allows it, to avoid shuffling the text.
    """
    hash_col = fresh_name("text_hash")
    annotation_cols = [column for column in annotations.columns if column not in KEY]
    keyed = docs.withColumn(hash_col, text_hash()).drop(*annotation_cols)
    return (
        LookupTable(annotations.withColumnRenamed("text_hash", hash_col))
        .join_to(keyed, ["doc_id", hash_col], how)
        .drop(hash_col)
    )


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to per-group data, salting hot keys to handle skew."""
    return salted_join(df, groups, keys, find_hot_keys(df, keys), how)


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge (`KEY`, start, end) rows into a sorted array of (start, end) spans per document.

    Ends are exclusive. Overlapping and adjacent spans are merged.
    """
    window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_starts = spans.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    return (
        with_starts.select(*KEY, F.max("opening").over(window).alias("start"), "end")
        .groupBy(*KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*KEY)
        .agg(sort_array(collect_list(F.struct("start", "end"))).alias(output_col))
    )
