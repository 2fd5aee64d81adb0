"""Arrow-backed cache of tokenized text fragments, with no per-entry Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.batches import binary_array

DEFAULT_CACHE_CAPACITY = 300_000

_MAX_CACHED_LENGTH = 64
# Access counts decay on every call so that the cache adapts to drift in the corpus.
_DECAY_FACTOR = 0.98
# Arrow's default allocator retains freed memory, which accumulates in long-lived workers.
_MEMORY_POOL = pa.system_memory_pool()


class FragmentCache:
    """LFU cache of ``compute`` results for the ``capacity`` most frequently used fragments."""

    def __init__(
        self, compute: Callable[[bytes], bytes], capacity: int = DEFAULT_CACHE_CAPACITY
    ):
        self.compute, self.capacity = compute, capacity
        self.keys = self.values = pa.array([], pa.binary())
        self.uses = np.empty(0)

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each fragment's value in order, and the offsets that group the values by text.

        ``data`` is split at the text ``offsets`` and after each byte flagged in ``split_after``,
        a mask that covers every byte except the last.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self.keys)
        # Dictionary indices are assigned in order of appearance, so cached keys keep their indices.
        combined = pa.concat_arrays(
            [self.keys, binary_array(data, boundaries)], _MEMORY_POOL
        )
        encoded = pc.dictionary_encode(combined, memory_pool=_MEMORY_POOL)
        keys = encoded.dictionary
        indices = encoded.indices[num_cached:]
        new_values = map(self.compute, keys[num_cached:].to_numpy(zero_copy_only=False))
        values = pa.concat_arrays(
            [self.values, pa.array(new_values, pa.binary())], _MEMORY_POOL
        )

        access_counts = np.bincount(indices.to_numpy(), minlength=len(keys)).astype(
            float
        )
        access_counts[:num_cached] += _DECAY_FACTOR * self.uses
        cacheable = np.flatnonzero(
            pc.binary_length(keys).to_numpy() <= _MAX_CACHED_LENGTH
        )
        retained = np.sort(
            cacheable[np.argsort(-access_counts[cacheable])[: self.capacity]]
        )
        self.keys, self.values = (
            pc.take(arr, retained, memory_pool=_MEMORY_POOL) for arr in (keys, values)
        )
        self.uses = access_counts[retained]
        return pc.take(
            values, indices, memory_pool=_MEMORY_POOL
        ), boundaries.searchsorted(offsets)
