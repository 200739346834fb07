"""Minimal perfect hashing: maps n distinct 64-bit keys to slots 0 to n - 1 without collisions.

Keys are hashed into small buckets, and each bucket has a pilot value that displaces its keys to free slots. See
Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009). The keys are not stored,
so an unknown key also maps to an arbitrary slot.
"""

import numpy as np

from dosemart.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

PILOT = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(bucket_count(key_count))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. A negative pilot is the bitwise complement of the slot."""
    hashed_slots = (
        mix64(keys + pilots.astype(np.uint64) * GOLDEN_GAMMA) % np.uint64(key_count)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. The largest buckets are placed first, while most slots are still free."""
    key_count = len(keys)
    if len(np.unique(keys)) < key_count:
        raise ValueError("the keys of a perfect hash must differ")
    buckets = compute_buckets(keys, key_count)
    sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    keys = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    is_occupied = np.zeros(key_count, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            slots = compute_slots(
                keys[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                key_count,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
