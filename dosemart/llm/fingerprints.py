"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once, into one of many bins (Li, Owen and Zhang, "One Permutation Hashing",
2012). Empty bins are filled from others (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017). Only the low bits of each bin are kept (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from dosemart.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    from_binary,
    mix64,
    parent_indices,
    seeds,
)
from dosemart.llm.documents import map_texts
from dosemart.llm.words import word_shingles

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints with `bins` values of `bits` bits each. Comparing them requires identical settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            not 1 <= self.bits <= 8
            or self.bins < 8
            or self.bins % 8
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bins must be a multiple of 8, bits from 1 to 8, and shingle_words positive"
            )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or replace a binary `fingerprint` column computed from the full `text`.

        The fingerprint depends only on the lowercased words. A text shorter than a shingle is treated
        as a single shingle, so null, empty and blank texts match each other and nothing else.
        """
        return docs.withColumn("fingerprint", self.of(col("text")))

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of any text column."""
        return map_texts(self._fingerprint_texts, "binary", text)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

        The estimate is corrected for chance collisions in the low bits.
        """

        @arrow_udf("double")
        def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            both_valid = pc.and_(left.is_valid(), right.is_valid())
            differing_bits = (
                from_binary(left.filter(both_valid))[1]
                ^ from_binary(right.filter(both_valid))[1]
            )
            differing_bins = np.bitwise_or.reduce(
                differing_bits.reshape(-1, self.bits, self.bins // 8), axis=1
            )
            match_rate = 1 - np.unpackbits(differing_bins, axis=1).mean(axis=1)
            collision_prob = 2.0**-self.bits
            estimates = np.maximum(
                (match_rate - collision_prob) / (1 - collision_prob), 0
            )
            return pc.replace_with_mask(
                pa.nulls(len(left), pa.float64()), both_valid, pa.array(estimates)
            )

        return estimate_similarity(first, second)

    def _fingerprint_texts(self, texts: pa.Array) -> pa.Array:
        offsets, shingles = word_shingles(texts, self.shingle_words)
        bins = (
            (shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).astype(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY)
        np.minimum.at(
            min_hashes,
            parent_indices(np.diff(offsets)) * self.bins + bins,
            shingles >> np.uint64(1),
        )
        # Salt by bin so that a copied value's bits are independent of those in its source bin.
        values = mix64(
            self._densified(min_hashes).reshape(-1, self.bins) ^ seeds(self.bins)
        ).astype(np.uint8)
        bit_planes = np.packbits(
            values[:, None, :] >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1,
            axis=2,
        )
        return as_binary(
            np.arange(len(texts) + 1) * (self.bins * self.bits // 8), bit_planes.ravel()
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its random probe sequence, which all texts share."""
        is_filled = min_hashes != _EMPTY
        dense = min_hashes.copy()
        pending = np.flatnonzero(~is_filled)
        num_probed = 0
        while len(pending):
            batch_size = np.clip(_PROBE_BATCH_SIZE // len(pending), 1, num_probed + 1)
            attempts = np.arange(num_probed, num_probed + batch_size).astype(np.uint64)
            probes = (
                mix64(seeds(self.bins)[:, None] + attempts * GOLDEN_GAMMA)
                % np.uint64(self.bins)
            ).astype(np.int64)
            pending_bins = pending % self.bins
            candidates = (pending - pending_bins)[:, None] + probes[pending_bins]
            sources = candidates[
                np.arange(len(pending)), is_filled[candidates].argmax(axis=1)
            ]
            dense[pending] = min_hashes[sources]
            pending = pending[~is_filled[sources]]
            num_probed = num_probed + batch_size
        return dense
