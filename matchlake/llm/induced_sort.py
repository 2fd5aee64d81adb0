"""Suffix array and LCP array construction for one shard, using external-memory induced sorting.

Follows eSAIS (Bingmann, Fischer and Osipov, 2013), vectorized to process a block of tuples per
step. An LMS (leftmost S-type) suffix, called a "valley" in method names, is smaller than both of
its neighbours in the text. Once the LMS suffixes are sorted, an ascending pass induces the L-type
suffixes and a descending pass induces the S-type suffixes: each suffix popped from the priority
queue pushes the suffix one position to its left. The LMS suffixes are sorted by assigning
lexicographic names to the LMS substrings and recursing on the reduced string, which is at most
half as long.

Queues and large arrays are allocated through a ``SpillManager``. The text needs random access, so
a shard that exceeds the in-memory buffers is read through the page cache.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from matchlake.llm.batches import run_start_mask
from matchlake.llm.spill import BucketQueue, SpillManager

# Suffix tuple: first symbol, start position, longest common prefix (LCP) with the previous tuple.
SYMBOL, POSITION, COMMON = FIELDS = range(3)
MAX_LCP = 30_000

# Sort keys pack the symbol into the high bits and the index within the block into the low bits.
_INDEX_BITS = 26


def sort_suffixes(
    text: np.ndarray, alphabet: int, cap: int, spill_manager: SpillManager
) -> Iterator[np.ndarray]:
    """Yield blocks of suffix tuples in descending lexicographic order.

    Symbols must be in ``range(alphabet)``. LCP values are exact up to ``cap`` and clamped above it.
    """
    if not 0 < cap <= MAX_LCP:
        raise ValueError(f"Common prefixes can be followed for 1 to {MAX_LCP} symbols.")
    if len(text):
        level = _RecursionLevel(text, alphabet, spill_manager)
        for tuples, _ in level.induce(level.sorted_valleys(cap), cap):
            yield tuples


class _RecursionLevel:
    """State for one recursion level, whose text is the original shard or a reduced string."""

    def __init__(self, text: np.ndarray, alphabet: int, spill_manager: SpillManager):
        self.text = text
        self.alphabet = alphabet
        self.space = spill_manager
        self.dtype = np.int32 if len(text) < 1 << 30 else np.int64
        self.bounds = self._bucket_bounds()

    def queue(self) -> closing[BucketQueue]:
        return closing(BucketQueue(self.space, len(FIELDS), self.dtype))

    def induce(
        self, lms_blocks: Iterable[np.ndarray], cap: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Induce all suffixes in descending order, with L-type masks, from ascending LMS blocks."""
        ascending = _InductionPass(self, cap, descending=False).run(lms_blocks)
        l_type_blocks = (
            tuples.compress(~is_seed, axis=1) for tuples, is_seed in ascending
        )
        return _InductionPass(self, cap, descending=True).run(
            self._reversed(l_type_blocks)
        )

    def sorted_valleys(self, cap: int) -> Iterator[np.ndarray]:
        """Yield ascending LMS suffixes, converting reduced-string LCPs to this level's symbols."""
        lms_positions = self._valleys()
        if len(lms_positions) == 1:
            return
        reduced_text, num_names = self._names(lms_positions)
        last_start = len(self.text)
        for tuples in self._reversed(
            sort_suffixes(reduced_text, num_names, cap, self.space)
        ):
            starts = lms_positions.take(tuples[POSITION])
            lcp = np.minimum(
                lms_positions.take(tuples[POSITION] + tuples[COMMON]) - starts, cap
            )
            prev_starts = _lag(starts, last_start)
            lcp += self.common_prefix(starts + lcp, prev_starts + lcp, cap - lcp)
            last_start = starts[-1]
            yield np.stack([self.text.take(starts), starts, lcp])

    def common_prefix(self, left: np.ndarray, right: np.ndarray, limit) -> np.ndarray:
        """Return the LCP of each position pair, up to ``limit``, comparing in growing chunks."""
        remaining = len(self.text) - np.maximum(left, right)
        limit = np.minimum(limit, remaining)
        lcp = np.zeros(len(left), self.dtype)
        active, offset = np.flatnonzero(limit > 0), 0
        while len(active):
            width = min(8 + 7 * offset, 8 + 32 * self.space.block // len(active))
            width = min(width, int(remaining.take(active).min()) - offset)
            windows = _sliding_window_view(self.text, width)
            left_chunks = windows[left.take(active) + offset].view(self.text.dtype)
            right_chunks = windows[right.take(active) + offset].view(self.text.dtype)
            mismatches = (left_chunks != right_chunks).reshape(-1, width)
            match_lengths = mismatches.argmax(axis=1)
            match_lengths[(match_lengths == 0) & ~mismatches[:, 0]] = width
            lcp[active] = offset + match_lengths
            offset += width
            active = active.compress(
                (match_lengths == width) & (limit.take(active) > offset)
            )
        return np.minimum(lcp, limit)

    def _bucket_bounds(self) -> np.ndarray:
        """Split the alphabet into buckets: one frequent symbol, or rare ones that fit in memory."""
        counts = self.space.zeros(self.alphabet, np.int64)
        for chunk in self.space.blocks(len(self.text)):
            np.add.at(counts, self.text[chunk], 1)
        bucket_size = min(self.space.block, max(4096, len(self.text) // 32))
        bounds, total = [[0, self.alphabet]], 0
        for chunk in self.space.blocks(self.alphabet):
            cumulative = total + np.cumsum(counts[chunk])
            frequent = np.flatnonzero(counts[chunk] > bucket_size // 4)
            ends = np.flatnonzero(
                cumulative // bucket_size > (cumulative - counts[chunk]) // bucket_size
            )
            bounds.append(
                chunk.start + np.concatenate([frequent, frequent + 1, ends + 1])
            )
            total = cumulative[-1]
        return np.unique(np.concatenate(bounds))

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by ``len(text)`` as a sentinel."""
        lms_positions = self.space.zeros(len(self.text) // 2 + 1, self.dtype)
        count, last_change, last_is_l_type = 0, 0, False
        for chunk in self.space.blocks(len(self.text) - 1):
            symbols = self.text[chunk]
            next_symbols = self.text[chunk.start + 1 : chunk.stop + 1]
            changes = np.flatnonzero(symbols != next_symbols)
            if len(changes):
                is_l_type = (symbols > next_symbols)[changes]
                changes += chunk.start + 1
                starts = _lag(changes, last_change).compress(
                    _lag(is_l_type, last_is_l_type) & ~is_l_type
                )
                lms_positions[count : count + len(starts)] = starts
                count = count + len(starts)
                last_change = changes[-1]
                last_is_l_type = is_l_type[-1]
        lms_positions[count] = len(self.text)
        return lms_positions[: count + 1]

    def _names(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each LMS substring's lexicographic name (rank) and the distinct name count."""
        count = len(lms_positions) - 1
        names = self.space.zeros(count, self.dtype)
        lms_lookup = self.space.zeros(len(self.text) // 2 + 1, self.dtype)

        def iter_seed_blocks() -> Iterator[np.ndarray]:
            for chunk in self.space.blocks(count):
                starts = lms_positions[chunk]
                lms_lookup[starts >> 1] = np.arange(chunk.start, chunk.stop)
                starts = starts.take(_stable_argsort(self.text.take(starts)))
                yield np.stack([self.text.take(starts), starts, np.zeros_like(starts)])

        num_names, last_start, last_length = 0, 0, 0
        for tuples, is_l_type in self.induce(iter_seed_blocks(), cap=0):
            starts = tuples[POSITION].compress(~is_l_type & (tuples[POSITION] > 0))
            starts = starts.compress(
                self.text.take(starts - 1) > self.text.take(starts)
            )
            if len(starts):
                lms_indices = lms_lookup.take(starts >> 1)
                lengths = lms_positions.take(lms_indices + 1) - starts + 1
                limits = lengths * (lengths == _lag(lengths, last_length))
                lcp = self.common_prefix(starts, _lag(starts, last_start), limits)
                names[lms_indices] = desc_ranks = num_names + np.cumsum(lcp < lengths)
                num_names = int(desc_ranks[-1])
                last_start = starts[-1]
                last_length = lengths[-1]
        np.subtract(num_names, names, out=names)
        return names, num_names

    def _reversed(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the tuples in reverse, shifting LCPs so each still refers to the previous tuple."""
        with self.queue() as stack:
            depth, carry = 0, 0
            for depth, tuples in enumerate(
                (block for block in blocks if block.size), 1
            ):
                stack.push(depth, tuples[:, ::-1])
            for priority in range(depth, 0, -1):
                tuples = stack.pop(priority)
                tuples[COMMON], carry = _lag(tuples[COMMON], carry), tuples[COMMON, -1]
                yield tuples


class _InductionPass:
    """One induced sorting pass. A descending pass runs the same logic on a reversed alphabet.

    Bucket ``b`` queues its induced suffixes at priority ``2b`` and its seeds at ``2b + 1``.
    """

    def __init__(self, level: _RecursionLevel, cap: int, descending: bool):
        self.level = level
        self.cap = cap
        self.descending = descending
        self.bounds = (
            level.alphabet - level.bounds[::-1] if descending else level.bounds
        )
        self.last_symbol, self.last_position = -1, 0

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted blocks of seeds and induced suffixes, each with an ``is_seed`` mask."""
        with self.level.queue() as queue:
            for tuples in seeds:
                tuples[SYMBOL] = self._mirrored(tuples[SYMBOL])
                self._push(queue, tuples, as_seeds=True)
            lcp_state = _InducedLcp(self.level, self.cap)
            if not self.descending:
                text = self.level.text
                self._push(
                    queue,
                    np.array([[text[-1]], [len(text) - 1], [0]], self.level.dtype),
                )
                lcp_state.follow_empty_suffix(text[-1])
            for tuples, is_seed, min_symbol in self._in_order(queue):
                if self.cap:
                    self._compare_at_seams(tuples)
                yield tuples, is_seed
                preceding = self._symbols_before(tuples)
                indices = np.flatnonzero(
                    preceding >= np.maximum(tuples[SYMBOL] + is_seed, min_symbol)
                )
                indices = indices.take(_stable_argsort(preceding.take(indices)))
                symbols = preceding.take(indices)
                lcp = lcp_state.advance(tuples[COMMON], indices, symbols)
                self._push(
                    queue, np.stack([symbols, tuples[POSITION].take(indices) - 1, lcp])
                )

    def _in_order(
        self, queue: BucketQueue
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Drain the queue, yielding tuples, a seed mask and the smallest symbol left to induce."""
        bounds = self.bounds.tolist()
        for bucket, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if end - start > 1:
                queued = queue.pop(2 * bucket)
                seeds = queue.pop(2 * bucket + 1)
                induced = self._induced_within(queued, seeds, end)
                tuples = np.concatenate([queued, induced, seeds], axis=1)
                if tuples.size:
                    order = _stable_argsort(tuples[SYMBOL] - start)
                    yield tuples.take(order, axis=1), order >= len(order) - seeds.shape[
                        1
                    ], end
                continue
            for is_seed in (False, True):
                while (
                    tuples := queue.pop(2 * bucket + is_seed, self.level.space.block)
                ).size:
                    yield tuples, np.full(tuples.shape[1], is_seed), start

    def _induced_within(
        self, queued: np.ndarray, seeds: np.ndarray, end: int
    ) -> np.ndarray:
        """Return the sorted suffixes that a multi-symbol bucket induces into itself.

        For each symbol, they sort after the queued tuples and before the seeds. They form chains
        rooted at a queued tuple or a seed, and are ranked by pointer doubling.
        """
        tuples = np.concatenate([queued, seeds], axis=1)
        is_seed = np.arange(tuples.shape[1]) >= queued.shape[1]
        layers, keys, parents, offset = [], [], [], 0
        while True:
            preceding = self._symbols_before(tuples)
            indices = np.flatnonzero(
                (preceding >= tuples[SYMBOL] + is_seed) & (preceding < end)
            )
            if not len(indices):
                break
            if not layers:
                priorities = (
                    3 * tuples[SYMBOL, indices].astype(np.int64) + 2 * is_seed[indices]
                )
                keys.append(priorities << _INDEX_BITS | indices)
                parents += [np.arange(len(indices))] * 2
            else:
                offset += len(keys[-2])
                parents.append(offset + indices)
            tuples = np.stack(
                [
                    preceding[indices],
                    tuples[POSITION, indices] - 1,
                    np.zeros_like(preceding[indices]),
                ]
            )
            is_seed = False
            layers.append(tuples)
            keys.append((3 * tuples[SYMBOL].astype(np.int64) + 1) << _INDEX_BITS)
        if not layers:
            return queued[:, :0]
        key = np.concatenate(keys)
        parent = np.concatenate(parents)
        for _ in range(len(layers).bit_length()):
            rank = np.unique(key, return_inverse=True)[1]
            key = rank * len(rank) + rank[parent]
            parent = parent[parent]
        return np.concatenate(layers, axis=1).take(
            np.argsort(key[len(keys[0]) :]), axis=1
        )

    def _compare_at_seams(self, tuples: np.ndarray) -> None:
        """Fill in missing LCPs between neighbours of different origin by comparing the text."""
        symbols, starts = tuples[SYMBOL], tuples[POSITION]
        same_symbol = symbols == _lag(symbols, self.last_symbol)
        indices = np.flatnonzero(same_symbol & (tuples[COMMON] == 0))
        if len(indices):
            prev_starts = _lag(starts, self.last_position)[indices]
            tuples[COMMON, indices] = self.level.common_prefix(
                starts[indices], prev_starts, self.cap
            )
        self.last_symbol, self.last_position = symbols[-1], starts[-1]

    def _mirrored(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(self.level.dtype, copy=False)
        return self.level.alphabet - 1 - symbols if self.descending else symbols

    def _symbols_before(self, tuples: np.ndarray) -> np.ndarray:
        preceding = self._mirrored(self.level.text.take(tuples[POSITION] - 1))
        preceding[tuples[POSITION] == 0] = -1
        return preceding

    def _push(
        self, queue: BucketQueue, tuples: np.ndarray, as_seeds: bool = False
    ) -> None:
        """Enqueue tuples into their buckets. They must already be sorted by symbol."""
        offsets = np.searchsorted(
            tuples[SYMBOL], self.bounds.astype(tuples.dtype)
        ).tolist()
        for bucket, (start, end) in enumerate(zip(offsets, offsets[1:])):
            if start < end:
                queue.push(2 * bucket + as_seeds, tuples[:, start:end])


class _InducedLcp:
    """Computes LCP values for the suffixes induced during a pass.

    The LCP of two suffixes pushed consecutively with the same first symbol is one plus the minimum
    LCP of the tuples popped in between. From earlier blocks, only values smaller than all later
    ones matter, so they are kept in a monotonic stack whose size is bounded by ``cap``.
    """

    def __init__(self, level: _RecursionLevel, cap: int):
        self.cap = cap
        self.pushed_by = level.space.zeros(level.alphabet, level.dtype)
        self.ranks = np.array([1])
        self.minima = np.array([-1], np.int16)

    def follow_empty_suffix(self, symbol: int) -> None:
        self.pushed_by[symbol] = self.ranks[0]

    def advance(
        self, lcp: np.ndarray, indices: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume a block's LCPs; return those induced from ``indices`` for sorted ``symbols``."""
        if not self.cap:
            return np.zeros_like(symbols)
        depth = len(self.ranks)
        next_rank = self.ranks[-1] + 1
        values = np.concatenate([self.minima, lcp], dtype=np.int16)
        run_starts = np.flatnonzero(run_start_mask(symbols))
        ends = indices + (depth + 1)
        starts = _lag(ends, 0)
        starts[run_starts] = self.ranks.searchsorted(
            self.pushed_by.take(symbols[run_starts]), "right"
        )
        self.pushed_by[symbols[run_starts - 1]] = next_rank + indices[run_starts - 1]
        reverse_cummin = np.minimum.accumulate(values[::-1])
        min_idx = np.flatnonzero(run_start_mask(reverse_cummin)[::-1])
        ranks = [
            self.ranks[min_idx[min_idx < depth]],
            next_rank + min_idx[min_idx >= depth] - depth,
        ]
        self.ranks, self.minima = np.concatenate(ranks), values[min_idx]
        return np.minimum(_range_minima(values, starts, ends) + 1, self.cap)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:end]`` using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )


def _sliding_window_view(text: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose element ``i`` is the raw ``text[i : i + width]``, read in one lookup."""
    window_dtype = np.dtype((np.void, width * text.itemsize))
    return np.ndarray(len(text) - width + 1, window_dtype, text, strides=text.strides)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of small non-negative keys, using NumPy's fastest sort."""
    if keys.max(initial=0) < 1 << 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    packed = np.sort(keys.astype(np.int64) << _INDEX_BITS | np.arange(len(keys)))
    return packed & ((1 << _INDEX_BITS) - 1)


def _lag(values: np.ndarray, fill_value) -> np.ndarray:
    """Return ``values`` shifted right by one, with ``fill_value`` in the first position."""
    lagged = np.empty_like(values)
    lagged[:1], lagged[1:] = fill_value, values[:-1]
    return lagged
