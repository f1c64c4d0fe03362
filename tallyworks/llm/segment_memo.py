"""A fixed-size, array-backed cache of token ids for short segments."""

import numpy as np
import pyarrow as pa

from tallyworks.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    to_padded_matrix,
)
from tallyworks.llm.words import mix64

# About 40 MB per Python worker with 16-bit token ids.
CACHE_SLOTS = 3 * 2**18

_KEY_BYTES = 24
_MAX_IDS = 12


class SegmentCache:
    """A direct-mapped cache with vectorized lookups that adapts as the corpus vocabulary shifts.

    Each segment hashes to one slot, and a hit requires an exact byte match. Second-chance eviction
    keeps rare segments from displacing common ones: an entry is replaced only if it has had no
    hits since the last insert attempt on its slot.
    """

    def __init__(self, id_dtype: np.dtype, slots: int = CACHE_SLOTS) -> None:
        self._keys = np.zeros((slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, _MAX_IDS), id_dtype)
        self._n_ids = np.zeros(slots, np.uint8)
        self._was_used = np.zeros(slots, bool)

    def _locate(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, keys and slots of the segments short enough to fit in a key."""
        data, offsets = flatten_bytes(segments)
        lengths = np.diff(offsets)
        indices = np.flatnonzero(lengths < _KEY_BYTES)
        keys = to_padded_matrix(data, offsets[indices], lengths[indices], _KEY_BYTES)
        keys[:, -1] = lengths[indices]
        keys = keys.view(np.uint64)
        hashes = np.zeros(len(indices), np.uint64)
        for key_part in keys.T:
            hashes = mix64(hashes + key_part)
        return indices, keys, (hashes % np.uint64(len(self._keys))).view(np.int64)

    def find(self, segments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and packed token ids of the segments found in the cache."""
        indices, keys, slots = self._locate(segments)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        slots = slots[is_hit]
        self._was_used[slots] = True
        n_ids = self._n_ids[slots]
        ids = self._ids.take(slots, axis=0)[
            np.arange(_MAX_IDS, dtype=np.uint8) < n_ids[:, None]
        ]
        return indices[is_hit], binary_array(ids, lengths_to_offsets(n_ids))

    def offer(self, segments: pa.Array, packed_ids: pa.Array) -> None:
        """Cache the segments' token ids, subject to the size limits and eviction policy."""
        indices, keys, slots = self._locate(segments)
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view(self._ids.dtype)
        offsets = offsets // self._ids.itemsize
        n_ids = np.diff(offsets)
        admitted = np.flatnonzero((n_ids[indices] <= _MAX_IDS) & ~self._was_used[slots])
        self._was_used[slots] = False
        slots, first_idx = np.unique(slots[admitted], return_index=True)
        indices, self._keys[slots] = (
            indices[admitted[first_idx]],
            keys[admitted[first_idx]],
        )
        self._ids[slots] = to_padded_matrix(
            ids, offsets[indices], n_ids[indices], _MAX_IDS
        )
        self._n_ids[slots] = n_ids[indices]
