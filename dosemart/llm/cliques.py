"""Find cliques in large near-duplicate clusters without pairwise comparisons.

The *centroid* of a hot bucket is the set of shingles that occur in most of its texts. If two texts with
n and n' shingles contain c and c' of the centroid's p shingles, they share at least c + c' - p.
Their Jaccard similarity is therefore at least t if

    (1 + t) (c - p / 2) >= t n

holds for both. Texts that pass this test against the same centroid form a *clique*. The bound holds for
any shingle set, so the sample used to compute a centroid affects only recall, not correctness.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    collect_list,
    count,
    explode,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from dosemart.llm.arrays import as_lists
from dosemart.llm.documents import map_texts
from dosemart.llm.words import word_shingles
from dosemart.operators.joins import LookupTable

_SAMPLES_PER_CENTROID = 32


def find_cliques(
    texts: DataFrame, hot_buckets: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return (node, clique) rows such that every pair in a clique is guaranteed to meet the Jaccard threshold.

    `texts` holds materialized (node, bucket, text) rows and may contain duplicates. Each row's full text is
    tested against that bucket's centroid only. `hot_buckets` has one (node, bucket, size) row per text
    in each hot bucket. A cluster's buckets usually share a centroid, in which case they form one clique.
    """
    shingles = shingle_hashes("text", shingle_words)
    overlap = size(array_intersect(shingles, "centre"))
    shingle_count = size(array_distinct(shingles))
    return (
        LookupTable(_compute_centroids(texts, hot_buckets, shingles))
        .join_to(texts, ["bucket"])
        .filter(
            (1 + threshold) * (overlap - size("centre") / 2)
            >= threshold * shingle_count
        )
        .select("node", "clique")
        .distinct()
    )


def shingle_hashes(column: str, shingle_words: int) -> Column:
    """Return the shingle hashes of a text column, including duplicates."""
    return map_texts(partial(_shingle_lists, shingle_words), "array<bigint>", column)


def _shingle_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    offsets, shingles = word_shingles(texts, shingle_words)
    return as_lists(offsets, shingles.view(np.int64))


def _compute_centroids(
    texts: DataFrame, hot_buckets: DataFrame, shingles: Column
) -> DataFrame:
    """Return (bucket, centre, clique) rows. A centroid is less than twice the average size of its sampled texts."""
    sampled_nodes = hot_buckets.filter(
        pmod(xxhash64("node", "bucket"), "size") < _SAMPLES_PER_CENTROID
    )
    sampled_nodes = sampled_nodes.select(
        "node", "bucket", count("*").over(Window.partitionBy("bucket")).alias("voters")
    )
    return (
        LookupTable(sampled_nodes)
        .join_to(texts.select("node", "text"), ["node"])
        .dropDuplicates(["node", "bucket"])
        .select("bucket", "voters", explode(array_distinct(shingles)).alias("shingle"))
        .groupBy("bucket", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("bucket")
        .agg(sort_array(collect_list("shingle")).alias("centre"))
        .withColumn("clique", xxhash64("centre"))
    )
