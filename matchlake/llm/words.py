"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.batches import (
    binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII bytes to zero.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every input bit affects the high bits."""
    return (values ^ (values >> np.uint64(31))) * GOLDEN_RATIO


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words: runs of lowercased ASCII letters, digits and non-ASCII characters.

    ``cuts`` holds the word boundaries in ``letters``, and ``text_cuts`` holds the text boundaries
    as word indices. ``starts`` holds each word's byte offset in the concatenated input texts.
    """

    letters: np.ndarray
    cuts: np.ndarray
    text_cuts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = flatten_binary_array(texts)
        normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
        is_word_byte = normalized != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        word_offsets = lengths_to_offsets(inclusive_ends + 1 - starts)
        return cls(
            normalized[is_word_byte], word_offsets, starts.searchsorted(offsets), starts
        )

    def texts(self) -> np.ndarray:
        """Return each word's text index within the batch."""
        return offsets_to_parent_indices(self.text_cuts)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in a binary ``vocabulary``, or -1 if it is missing."""
        indices = pc.index_in(binary_array(self.letters, self.cuts), vocabulary)
        return indices.fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, deterministic across processes."""
        return mix_bits(np.diff(self._running_hash[self.cuts]))

    def stems(self, lengths: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, prefix hashes) per length in characters, skipping shorter words."""
        char_offsets = np.flatnonzero(np.append(self.letters >> 6 != 0b10, True))
        first_char_idx = char_offsets.searchsorted(self.cuts)
        for length in lengths:
            word_idx = np.flatnonzero(np.diff(first_char_idx) >= length)
            starts = self.cuts[word_idx]
            ends = char_offsets[first_char_idx[word_idx] + length]
            yield word_idx, mix_bits(
                self._running_hash[ends] - self._running_hash[starts] + length
            )

    @cached_property
    def _running_hash(self) -> np.ndarray:
        """Cumulative sums whose differences give the hash of any word or word prefix."""
        lengths = np.diff(self.cuts)
        powers = np.cumprod(np.full(lengths.max(initial=0), GOLDEN_RATIO))
        terms = powers[concat_ranges(np.zeros_like(lengths), lengths)]
        terms *= self.letters
        sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        return sums
