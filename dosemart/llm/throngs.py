"""Prefix filtering to split oversized buckets of non-duplicate texts that share a template or common passage.

With shingles globally ordered by ascending frequency, two texts with similarity at least t share one of the
first (1 - t) n + 1 of their n shingles; see Chaudhuri et al., "A Primitive Operator for Similarity Joins in
Data Cleaning" (2006). A text is *distinctive* if its whole prefix is rare. It can then move from its oversized
buckets to small ones, one per *posting group* (the texts containing a rare shingle), without losing any matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    xxhash64,
)

from dosemart.llm.cliques import shingle_hashes
from dosemart.operators.joins import LookupTable
from dosemart.storage.scratch import store, stored


def split_oversized_buckets(
    collisions_df: DataFrame,
    texts_df: DataFrame,
    shingle_size: int,
    threshold: float,
    max_bucket_size: int,
    max_doc_freq: int,
) -> DataFrame:
    """Return (node, bucket) rows with distinctive texts moved out of buckets larger than `max_bucket_size`.

    Matching texts still share a bucket. `collisions_df` holds materialized (node, bucket, size) rows. `texts_df`
    holds materialized (node, bucket, text) rows with each text's largest bucket, and may contain duplicates.
    A shingle is rare if it occurs in at most `max_doc_freq` texts from oversized buckets.
    """
    is_oversized = col("size") > max_bucket_size
    members_df = LookupTable(
        collisions_df.filter(is_oversized).select("bucket").distinct()
    ).join_to(texts_df, ["bucket"], "left_semi")
    shingles_df = members_df.select(
        "node", array_distinct(shingle_hashes("text", shingle_size)).alias("shingles")
    )
    with stored(shingles_df.dropDuplicates(["node"])) as shingles_df:
        prefixes_df = store(
            _build_prefix_buckets(
                shingles_df, _build_posting_groups(shingles_df, max_doc_freq), threshold
            )
        )
    non_distinctive_df = collisions_df.filter(is_oversized).join(
        prefixes_df.filter("is_distinctive"), "node", "left_anti"
    )
    candidates_df = prefixes_df.withColumn(
        "is_needed", F.max("is_distinctive").over(Window.partitionBy("bucket"))
    )
    return (
        collisions_df.filter(~is_oversized)
        .unionByName(non_distinctive_df)
        .select("node", "bucket")
        .union(candidates_df.filter("is_needed").select("node", "bucket"))
    )


def _build_posting_groups(shingles_df: DataFrame, max_doc_freq: int) -> DataFrame:
    """Return (node, bucket, size, held) per text and posting group; `held` counts shingles with exactly that group."""
    postings_df = shingles_df.select("node", explode("shingles").alias("shingle"))
    frequent_shingles = LookupTable(
        postings_df.groupBy("shingle")
        .count()
        .filter(col("count") > max_doc_freq)
        .select("shingle")
    )
    return (
        frequent_shingles.join_to(postings_df, ["shingle"], "left_anti")
        .repartition("shingle")
        .groupBy("shingle")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .select(xxhash64("nodes").alias("bucket"), size("nodes").alias("size"), "nodes")
        .select(explode("nodes").alias("node"), "bucket", "size")
        .groupBy("node", "bucket", "size")
        .agg(count("*").alias("held"))
    )


def _build_prefix_buckets(
    shingles_df: DataFrame, posting_groups_df: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, bucket, is_distinctive) rows for the posting groups of each text's rarest shingles."""
    node_window = Window.partitionBy("node")
    max_mismatches_df = shingles_df.select(
        "node", ((1 - threshold) * size("shingles")).alias("spare")
    )
    return (
        posting_groups_df.join(max_mismatches_df, "node")
        .withColumn(
            "rarer",
            F.sum("held").over(node_window.orderBy("size", "bucket")) - col("held"),
        )
        .withColumn("is_distinctive", F.sum("held").over(node_window) > col("spare"))
        .filter("rarer <= spare")
        .select("node", "bucket", "is_distinctive")
    )
