"""Hamming distance self-join of 64-bit keys using a binary trie."""

from collections.abc import Iterator

import numpy as np

BITS = 64
MAX_PAIRS_PER_BATCH = 1 << 16


class HammingTrie:
    """An array-backed, path-compressed trie over sorted, distinct, unsigned keys.

    Node ``i`` is the leaf for key ``i``, and node ``n + i`` is the branch between keys ``i`` and
    ``i + 1``. All keys in a node's subtree match its ``key`` except in the lowest ``open_bits``.
    """

    def __init__(self, keys: np.ndarray):
        num_keys = len(keys)
        branch_bits = _bit_lengths(keys[:-1] ^ keys[1:])
        self.key = np.concatenate([keys, keys[:-1]])
        self.open_bits = np.concatenate([np.zeros(num_keys, np.uint64), branch_bits])
        suffix_mask = ~(~np.uint64(0) << self.open_bits)
        start = keys.searchsorted(self.key & ~suffix_mask)
        end = keys.searchsorted(self.key | suffix_mask, "right")
        # A node's parent is the deeper of the two branch nodes bounding its key range.
        boundary_bits = np.concatenate(
            [[BITS + 1], branch_bits.astype(np.int64), [BITS + 1]]
        )
        is_left = boundary_bits[end] < boundary_bits[start]
        is_right = boundary_bits[start] < boundary_bits[end]
        self.left, self.right = np.zeros((2, len(self.key)), np.int64)
        self.left[num_keys - 1 + end[is_left]] = np.flatnonzero(is_left)
        self.right[num_keys - 1 + start[is_right]] = np.flatnonzero(is_right)

    def close_pairs(
        self, max_distance: int, prefix_bits: int = 0
    ) -> Iterator[np.ndarray]:
        """Yield batches of leaf pairs within ``max_distance`` whose top ``prefix_bits`` match.

        The two subtrees of each branch node are traversed together. A node pair and its descendants
        are pruned as soon as the bits fixed in both nodes differ in more than ``max_distance``
        positions. Traversal is depth-first in batches, so memory does not grow with the pair count.
        """
        branches = np.flatnonzero(
            (self.open_bits > 0) & (self.open_bits <= BITS - prefix_bits)
        )
        pending = [np.stack([self.left[branches], self.right[branches]])]
        while pending:
            pairs = pending.pop()
            if pairs.shape[1] > MAX_PAIRS_PER_BATCH:
                pending += np.array_split(pairs, 2, axis=1)
                continue
            keys = self.key[pairs]
            open_bits = self.open_bits[pairs]
            max_open_bits = open_bits.max(axis=0)
            is_candidate = (
                np.bitwise_count((keys[0] ^ keys[1]) >> max_open_bits) <= max_distance
            )
            yield pairs[:, is_candidate & (max_open_bits == 0)]
            shallower_first = np.where(open_bits[0] >= open_bits[1], pairs, pairs[::-1])
            shallower, deeper = shallower_first[:, is_candidate & (max_open_bits > 0)]
            if len(shallower):
                children = np.concatenate([self.left[shallower], self.right[shallower]])
                pending.append(np.stack([children, np.tile(deeper, 2)]))


def move_masked_bits_high(keys: np.ndarray, mask: int) -> np.ndarray:
    """Move the bits selected by ``mask`` to the highest positions, preserving Hamming distances."""
    permuted = np.zeros_like(keys)
    for position, bit in enumerate(
        sorted(range(BITS), key=lambda bit: mask >> bit & 1)
    ):
        permuted |= (keys >> bit & 1) << position
    return permuted


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values).astype(np.uint64)
