"""Cached tokenization of text pieces. Most pieces in a corpus repeat, so each distinct piece is tokenized only once."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from dosemart.llm.arrays import as_lists, from_lists
from dosemart.llm.documents import release_memory, slice_batch

_IDS = pa.list_(pa.int32())
_PIECES_PER_GROUP = 128


def split_ids(ids: list[int], terminator: int) -> list[list[int]]:
    """Split token ids on `terminator`, dropping the terminators and any ids after the last one."""
    next_id = iter(ids).__next__
    return [list(iter(next_id, terminator)) for _ in range(ids.count(terminator))]


class PieceCache:
    """Splits texts into pieces with `split_fn` and caches the token ids that `encode_fn` returns for each piece.

    The cache is cleared when it reaches `max_bytes`, which affects speed but not results. Every call
    rehashes the cached pieces, so use larger batches with a larger cache.
    """

    def __init__(
        self,
        split_fn: Callable[[pa.Array], pa.ListArray],
        encode_fn: Callable[[list[str]], list[list[int]]],
        max_bytes: int,
    ):
        self._split = split_fn
        self._encode_new = encode_fn
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        release_memory()
        slices = list(slice_batch(pc.binary_length(texts))) or [slice(0)]
        offsets, pieces = from_lists(
            pa.concat_arrays([self._split(texts[row_slice]) for row_slice in slices])
        )
        num_cached = (
            len(self._pieces)
            if self._pieces.nbytes + self._ids.nbytes < self._max_bytes
            else 0
        )
        # Dictionary encoding assigns indices in order of first appearance, so cached pieces keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._pieces[:num_cached], pieces]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        uncached = self._pieces[num_cached:].to_numpy(zero_copy_only=False).tolist()
        groups = (
            uncached[start : start + _PIECES_PER_GROUP]
            for start in range(0, len(uncached), _PIECES_PER_GROUP)
        )
        new_ids = [pa.array(self._encode_new(group), _IDS) for group in groups]
        self._ids = pa.concat_arrays([self._ids[:num_cached], *new_ids])
        id_offsets, ids = from_lists(self._ids.take(dict_encoded.indices[num_cached:]))
        return as_lists(id_offsets[offsets], ids)
