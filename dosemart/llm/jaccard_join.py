"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

1. Documents with identical n-grams are deduplicated into one *text*, so duplicates add no further cost.
2. Texts are shuffled by the band hashes of their signatures. Texts that share a *bucket* are candidates.
   If a common passage makes a bucket oversized, texts with enough unique content are removed from it
   (see `throngs`).
3. Texts in large buckets are verified against the bucket's majority n-grams. Sufficiently similar texts
   form a *clique*, whose links are counted without enumerating its pairs (see `cliques`).
4. Candidates are partitioned into bounded-size *blocks*, grouped by clique or by largest bucket.
5. Two blocks that share a bucket form a *tile*, unless they belong to the same clique. One task compares
   the full n-gram sets of each tile. A pair of texts is in at most one tile, however many bands it shares.
6. Each tile emits link counts and a spanning forest instead of pairs. The forests are merged into
   connected components (*classes*).

The cost of a tight cluster of near-duplicates is therefore linear in its size. Members outside the clique
are still compared with all the others by matrix multiplication, across as many bounded-size tasks as needed.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from dosemart.llm.arrays import as_lists, as_struct, mix64, parent_indices, seeds
from dosemart.llm.cliques import find_cliques
from dosemart.llm.documents import (
    KEY,
    corpus_order,
    join_groups,
    map_texts,
    text_hash,
    sanitize_text,
    join_annotations,
)
from dosemart.llm.throngs import split_oversized_buckets
from dosemart.llm.words import word_shingles
from dosemart.operators.graph import connected_components
from dosemart.storage.scratch import store, stored

_BLOCK_SHINGLES = 1 << 17
_BLOCKS_PER_SALT = 8
_SHINGLES_PER_PRODUCT = 2048
_EPSILON = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for a signature of `bands` * `rows` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> "Banding":
        """Choose the most rows per band that achieve `recall` at `threshold`, to minimize false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute one hash per band for each text. Multiplying by an odd number permutes the shingle hashes."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        multipliers = (seeds(self.bands * self.rows) | np.uint64(1)).astype(np.uint32)
        min_hashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        buckets = seeds(self.bands)[:, None]
        for row in min_hashes.reshape(self.rows, self.bands, -1):
            buckets = mix64(buckets + row)
        return buckets.T


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is lowercased and split on whitespace. A text shorter than a shingle is treated as a single
    shingle, so null, empty and blank texts are duplicates of each other. There are no false positives.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Each block holds about `block_texts` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    block_texts: int = 512

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `KEY`, `class_id`, `class_size`, `n_links` and `is_first` for each row of `docs`.

        A class is a connected component of linked documents. It takes its id from its first document,
        the one with the lowest `doc_id` (nulls last). `n_links` counts the other rows linked to a row,
        including exact duplicates and repeated rows. Reads only `doc_id` and `text`.
        """
        sketch_kernel = partial(
            self._sketch_texts, Banding.for_recall(self.threshold, self.recall)
        )
        sketch_col = map_texts(
            sketch_kernel, "node bigint, shingles bigint, buckets array<bigint>", "text"
        ).alias("sketch")
        sketches = store(
            docs.select("doc_id", text_hash(), sketch_col).select(*KEY, "sketch.*")
        )
        grouped = sketches.groupBy("node", "shingles", "buckets")
        unique_texts = store(
            grouped.agg(
                count("*").alias("copies"), F.min(corpus_order()).alias("first")
            )
        )
        with stored(self._verify(docs, unique_texts)) as verified:
            link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
            roots = connected_components(
                verified.filter("parent < node").select("node", "parent")
            ).drop("size")
            linked = unique_texts.join(link_counts, "node", "left").join(
                roots, "node", "left"
            )
            members = store(
                linked.selectExpr(
                    "node", "coalesce(root, node) AS root", "copies", "first", "links"
                )
            )
        classes = members.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
        return join_groups(
            sketches, join_groups(members, classes, ["root"]), ["node"]
        ).select(
            *KEY,
            col("leader.doc_id").alias("class_id"),
            "class_size",
            expr("coalesce(links, 0) + copies - 1 AS n_links"),
            (col("leader") == corpus_order()).alias("is_first"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping one row for the first document of each class, with all its columns."""
        clustered = (
            self.classes(docs)
            .filter("class_size > 1")
            .groupBy(*KEY, "is_first")
            .count()
        )
        duplicates = store(clustered.filter("NOT is_first OR count > 1"))
        repeated_first_docs = join_annotations(
            docs, duplicates.filter("is_first").select(*KEY), "inner"
        )
        unaffected_docs = join_annotations(docs, duplicates.select(*KEY), "left_anti")
        return unaffected_docs.union(
            repeated_first_docs.dropDuplicates(["doc_id", "text"])
        )

    def _sketch_texts(self, banding: Banding, texts: pa.Array) -> pa.Array:
        offsets, shingles = word_shingles(texts, self.shingle_words)
        buckets = banding.buckets(offsets, shingles).ravel().view(np.int64)
        return as_struct(
            node=np.add.reduceat(shingles, offsets[:-1]).view(np.int64),
            shingles=np.diff(offsets),
            buckets=as_lists(banding.bands * np.arange(len(offsets)), buckets),
        )

    def _verify(self, docs: DataFrame, unique_texts: DataFrame) -> DataFrame:
        """Verify candidates, returning a (node, links, parent) row for each clique or tile in which a text has links."""
        texts_per_salt = _BLOCKS_PER_SALT * self.block_texts
        min_similarity = self.threshold - _EPSILON
        with ExitStack() as stack:

            def assign_buckets(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
                colliding = stack.enter_context(stored(_find_collisions(postings)))
                return colliding, stack.enter_context(
                    stored(
                        unique_texts.drop("buckets").join(
                            _assign_primary_buckets(colliding), "node"
                        )
                    )
                )

            collisions, bucketed = assign_buckets(
                unique_texts.select("node", explode("buckets").alias("bucket"))
            )
            candidate_keys = bucketed.select(
                "first.doc_id", "first.text_hash", "node", "bucket"
            )
            candidate_texts = join_annotations(
                docs.select("doc_id", "text"), candidate_keys, "inner"
            )
            candidate_texts = store(
                candidate_texts.select(
                    "node", "bucket", sanitize_text("text").alias("text")
                )
            )
            if not collisions.filter(col("size") > texts_per_salt).isEmpty():
                postings = split_oversized_buckets(
                    collisions,
                    candidate_texts,
                    self.shingle_words,
                    min_similarity,
                    texts_per_salt,
                    self.block_texts,
                )
                collisions, bucketed = assign_buckets(
                    stack.enter_context(stored(postings))
                )
            large_buckets = collisions.filter(col("size") > self.block_texts)
            cliques = find_cliques(
                candidate_texts, large_buckets, self.shingle_words, self.threshold
            )
            candidates = self._deal_into_blocks(bucketed.join(cliques, "node", "left"))
            candidate_blocks = store(
                _find_candidate_blocks(
                    collisions.join(candidates, "node"), texts_per_salt
                )
            )
        return (
            candidate_texts.groupBy("node")
            .agg(first("text").alias("text"))
            .join(candidates.select("node", "block", "copies"), "node")
            .join(candidate_blocks, "node")
            .withColumns(
                {"left": least("block", "other"), "right": greatest("block", "other")}
            )
            .groupBy("left", "right")
            .applyInArrow(
                lambda tile: self._compare_tile(tile),
                "node bigint, links bigint, parent bigint",
            )
            .union(
                candidates.filter("in_clique").selectExpr(
                    "node", "home_copies - copies", "home_least"
                )
            )
        )

    def _deal_into_blocks(self, bucketed: DataFrame) -> DataFrame:
        """Assign each text a `block` and the block range that colliding texts must be compared against.

        The range covers all blocks of the text's clique, or just its own block if it is not in a clique.
        """
        group_exprs = (
            "coalesce(clique, home) AS home",
            "clique IS NOT NULL AS in_clique",
        )
        with stored(
            bucketed.selectExpr("node", "shingles", "copies", *group_exprs)
        ) as bucketed:
            blocks_needed = greatest(
                count("*") / self.block_texts, F.sum("shingles") / _BLOCK_SHINGLES
            )
            group_stats = bucketed.groupBy("home", "in_clique").agg(
                ceil(blocks_needed).alias("blocks"),
                F.sum("copies").alias("home_copies"),
                F.min("node").alias("home_least"),
            )
            # Halve the hash so that adding block offsets cannot overflow.
            first_block = shiftright(xxhash64("home", "in_clique"), 1)
            block = first_block + pmod(xxhash64("node"), "blocks")
            last_block = first_block + col("blocks") - 1
            block_cols = {
                "block": block,
                "first_block": when(col("in_clique"), first_block).otherwise(block),
                "last_block": when(col("in_clique"), last_block).otherwise(block),
            }
            return store(
                join_groups(bucketed, group_stats, ["home", "in_clique"]).withColumns(
                    block_cols
                )
            )

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left_mask = blocks == tile["left"].to_numpy()
        right_mask = blocks == tile["right"].to_numpy()
        offsets, shingles = word_shingles(
            tile["text"].combine_chunks(), self.shingle_words
        )
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        adjacency[np.ix_(left_mask, right_mask)] = (
            _jaccard_similarities(offsets, shingles, left_mask, right_mask)
            >= self.threshold - _EPSILON
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ copies
        return pa.table(
            {
                "node": nodes,
                "links": link_counts,
                "parent": nodes[_label_components(adjacency)],
            }
        ).filter(link_counts > 0)


def _find_collisions(postings: DataFrame) -> DataFrame:
    """Return the (node, bucket) rows of buckets with multiple texts, adding the bucket's `size` and minimum node (`least`)."""
    buckets = postings.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("least")
    )
    return join_groups(postings, buckets.filter("size > 1"), ["bucket"])


def _assign_primary_buckets(collisions: DataFrame) -> DataFrame:
    """Return each text's largest `bucket` and that bucket's minimum node (`home`), which near-duplicates usually share."""
    largest = F.min(struct(-col("size"), "least", "bucket")).alias("largest")
    return (
        collisions.groupBy("node")
        .agg(largest)
        .selectExpr("node", "largest.bucket", "largest.least AS home")
    )


def _find_candidate_blocks(collisions: DataFrame, texts_per_salt: int) -> DataFrame:
    """Return (node, other) rows listing the blocks to compare each text against, excluding its own clique's.

    Large buckets are salted by block (the `lane` column), so that no single task has to pair all their blocks.
    """
    num_salts = ceil(col("size") / texts_per_salt)
    range_cols = ("first_block", "last_block")
    salt = pmod("block", num_salts).alias("lane")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    block_nodes = collisions.groupBy("bucket", salt, "block", "in_clique").agg(
        collect_list("node").alias("nodes")
    )
    block_ranges = collisions.select("bucket", "size", *range_cols).distinct()
    return (
        block_nodes.join(
            block_ranges.select("bucket", all_salts.alias("lane"), *range_cols),
            ["bucket", "lane"],
        )
        .filter(
            "block NOT BETWEEN first_block AND last_block OR (size(nodes) > 1 AND NOT in_clique)"
        )
        .groupBy("block", *range_cols)
        .agg(array_distinct(flatten(collect_list("nodes"))).alias("nodes"))
        .select("nodes", explode(sequence(*range_cols)).alias("other"))
        .select(explode("nodes").alias("node"), "other")
    )


def _jaccard_similarities(
    offsets: np.ndarray,
    shingles: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix between the left and right texts."""
    num_texts = len(left_mask)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = parent_indices(np.diff(offsets))[order]
    is_new_shingle = np.append(True, shingles[1:] != shingles[:-1])
    is_new_pair = is_new_shingle | np.append(
        True, text_indices[1:] != text_indices[:-1]
    )
    columns = (np.cumsum(is_new_shingle) - 1)[is_new_pair]
    text_indices = text_indices[is_new_pair]
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    # Only shingles shared by two texts on opposite sides can contribute to an intersection.
    is_shared = (np.bincount(columns) > 1) & (
        np.bincount(columns, left_mask[text_indices]) > 0
    )
    is_shared &= np.bincount(columns, right_mask[text_indices]) > 0
    text_indices = text_indices[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((left_mask.sum(), right_mask.sum()))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, (start, start + _SHINGLES_PER_PRODUCT)))
        incidence = np.zeros((num_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence[left_mask] @ incidence[right_mask].T
    return intersection_sizes / (
        set_sizes[left_mask, None] + set_sizes[right_mask] - intersection_sizes
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
