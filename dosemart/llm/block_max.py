"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Rows are split into blocks, and the index stores each term's maximum weight per block. This gives an
upper bound on the score of any row in a block. A query scans blocks in descending order of upper bound and
stops at the first that cannot improve its top k. See Ding and Suel, "Faster Top-k Document Retrieval
Using Block-Max Indexes" (2011).
"""

from typing import NamedTuple

import numpy as np

from dosemart.llm.arrays import parent_indices, concat_ranges

_QUERY_BATCH_SIZE = 256
_BLOCK_BATCH_SIZE = 16

# A score and a row index are packed into one integer sort key. Ties on score favour the lower row index.
_SCORE_SCALE = 1 << 30
_MAX_ROW_INDEX = (1 << 32) - 1


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights in CSR format. Row i spans entries `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def entries_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry in the given rows, return its row's position in `rows` and its flat index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return parent_indices(lengths), concat_ranges(self.offsets[rows], lengths)


def _pack_scores(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    quantized = np.rint(np.minimum(scores, 1) * _SCORE_SCALE).astype(np.int64)
    return np.where(quantized > 0, quantized << 32 | _MAX_ROW_INDEX - rows, 0)


class BlockMaxIndex:
    """Block-max index over unit vectors. Pruning works best when similar rows are adjacent."""

    def __init__(self, vectors: SparseRows, term_count: int, block_size: int = 64):
        self._block_size = block_size
        self._block_count = len(vectors.lengths) // block_size + 1
        order = np.argsort(vectors.terms, kind="stable")
        blocks, slots = np.divmod(parent_indices(vectors.lengths)[order], block_size)
        weights = vectors.weights[order]
        self._keys, starts = np.unique(
            self._key(vectors.terms[order], blocks), return_index=True
        )
        # `_postings` lists the in-block slots for each (term, block); `_maxima` lists the blocks for each term.
        self._postings = SparseRows(
            np.append(starts, len(order)), slots.astype(np.int32), weights
        )
        self._maxima = SparseRows(
            np.searchsorted(self._keys, np.arange(term_count + 1) * self._block_count),
            self._keys % self._block_count,
            np.maximum.reduceat(weights, starts),
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's top `k` rows, best first.

        Ties favour the lower row index. If fewer than `k` rows share a term with the query, the result
        is padded with index -1 and similarity 0.
        """
        top_k = np.zeros((len(queries.lengths), k), np.int64)
        nonempty_ids = np.flatnonzero(queries.lengths)
        for start in range(0, len(nonempty_ids), _QUERY_BATCH_SIZE):
            query_ids = nonempty_ids[start : start + _QUERY_BATCH_SIZE]
            top_k[query_ids] = self._search(queries, query_ids, k)
        return (
            np.where(top_k > 0, _MAX_ROW_INDEX - (top_k & _MAX_ROW_INDEX), -1),
            (top_k >> 32) / _SCORE_SCALE,
        )

    def _key(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        return terms.astype(np.int64) * self._block_count + blocks

    def _search(self, queries: SparseRows, query_ids: np.ndarray, k: int) -> np.ndarray:
        bounds = _pack_scores(
            self._bounds(queries, query_ids),
            np.arange(self._block_count) * self._block_size,
        )
        block_order = np.argsort(-bounds, axis=1)
        top_k = np.zeros((len(query_ids), k), np.int64)
        active_idx = np.arange(len(query_ids))
        num_visited = 0
        while num_visited < self._block_count:
            active_idx = active_idx[
                bounds[active_idx, block_order[active_idx, num_visited]]
                > top_k[active_idx, -1]
            ]
            if not len(active_idx):
                break
            blocks = block_order[
                active_idx,
                num_visited : num_visited + min(num_visited + 1, _BLOCK_BATCH_SIZE),
            ]
            scores = self._scores(
                queries,
                np.repeat(query_ids[active_idx], blocks.shape[1]),
                blocks.ravel(),
            )
            packed_scores = _pack_scores(
                scores,
                blocks.reshape(-1, 1) * self._block_size + np.arange(self._block_size),
            )
            candidates = np.hstack(
                (top_k[active_idx], packed_scores.reshape(len(active_idx), -1))
            )
            top_k[active_idx] = np.sort(
                np.partition(candidates, -k, axis=1)[:, -k:], axis=1
            )[:, ::-1]
            num_visited += blocks.shape[1]
        return top_k

    def _bounds(self, queries: SparseRows, query_ids: np.ndarray) -> np.ndarray:
        """Compute each block's score upper bound for the selected queries."""
        query_idx, entries = queries.entries_of(query_ids)
        entry_idx, maxima_idx = self._maxima.entries_of(queries.terms[entries])
        flat_idx = (
            query_idx[entry_idx] * self._block_count + self._maxima.terms[maxima_idx]
        )
        products = (
            queries.weights[entries][entry_idx] * self._maxima.weights[maxima_idx]
        )
        return np.bincount(
            flat_idx, products, len(query_ids) * self._block_count
        ).reshape(len(query_ids), -1)

    def _scores(
        self, queries: SparseRows, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """For each (query, block) pair, compute the query's cosine similarity to every row in the block."""
        pair_idx, entries = queries.entries_of(query_ids)
        keys = self._key(queries.terms[entries], blocks[pair_idx])
        posting_list_ids = np.minimum(
            np.searchsorted(self._keys, keys), len(self._keys) - 1
        )
        matches = np.flatnonzero(self._keys[posting_list_ids] == keys)
        match_idx, posting_idx = self._postings.entries_of(posting_list_ids[matches])
        flat_idx = (
            pair_idx[matches][match_idx] * self._block_size
            + self._postings.terms[posting_idx]
        )
        products = (
            queries.weights[entries[matches]][match_idx]
            * self._postings.weights[posting_idx]
        )
        return np.bincount(
            flat_idx, products, len(query_ids) * self._block_size
        ).reshape(len(query_ids), -1)
