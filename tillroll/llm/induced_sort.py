"""External-memory suffix sorting with longest common prefix (LCP) lengths, after Bingmann, Fischer and Osipov (2013).

A suffix is *L-type* if it is greater than the next one, and *S-type* otherwise. An *LMS* (leftmost S-type) suffix, or
valley, is an S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, two scans induce the order of
the rest: an ascending scan places the L-type predecessor of each suffix it visits, and a descending scan does the same
for S-type predecessors. LMS suffixes are sorted by naming each LMS substring by its rank and recursively sorting the
suffixes of the reduced string of names.

The suffix array is never materialized. A scan pops (key, position, LCP) tuples from a disk-backed priority queue and
pushes the tuples they induce. The key is a *bucket* followed by a sequence number. Each symbol has two buckets: an even
one for induced suffixes, followed by an odd one for the scan's input *seeds*. The texts are only used for lookups, and
large ones are memory-mapped.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.spill import DiskQueue, SpillSpace

_UNKNOWN = -1
_NO_BUCKET = np.iinfo(np.int64).max
_MAX_COMPARISON_WIDTH = 64
_WORKING_BYTES_PER_TUPLE = 256

IntOrArray = np.ndarray | int


class SuffixBatch(NamedTuple):
    """A batch of sorted suffixes: each one's start position, the previous one's start position, and their LCP length."""

    position: np.ndarray
    previous: np.ndarray
    common: np.ndarray


def sort_suffixes(
    blocks: Iterable[np.ndarray],
    alphabet_size: int,
    limit: int,
    spill_space: SpillSpace,
) -> Iterator[SuffixBatch]:
    """Yield all suffixes of the text in `blocks` in descending order, with LCP lengths capped at `limit`.

    Symbols are in `[0, alphabet_size)`. The greatest suffix's `previous` is the empty suffix at the end of the text.
    """
    return _RecursionLevel(blocks, alphabet_size, spill_space).suffixes(limit)


class _RecursionLevel:
    """One recursion level of the induced sort."""

    def __init__(
        self, blocks: Iterable[np.ndarray], alphabet_size: int, spill_space: SpillSpace
    ):
        self._symbols = spill_space.array(
            chain(blocks, [np.zeros(_MAX_COMPARISON_WIDTH)]),
            np.min_scalar_type(alphabet_size),
        )
        self._length = len(self._symbols) - _MAX_COMPARISON_WIDTH
        self._alphabet = alphabet_size
        self._space = spill_space
        self._serial_bits = (self._length + 1).bit_length()
        if self._serial_bits + (2 * alphabet_size).bit_length() > 63:
            raise ValueError(
                "the shard is too long for 64-bit keys; use more shuffle partitions"
            )
        self._batch_rows = max(
            1,
            min(
                max(self._length // 24, 4096),
                spill_space.memory_bytes // _WORKING_BYTES_PER_TUPLE,
            ),
        )

    def suffixes(self, limit: int) -> Iterator[SuffixBatch]:
        if self._length:
            lms_positions = self._space.array(self._valleys(), np.int64)
            seeds = (
                self._sorted_valleys(lms_positions, limit) if len(lms_positions) else ()
            )
            yield from (batch for batch, _ in self._induce(seeds, limit))

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions, where the symbol decreases and the next change is an increase."""
        change_points = np.empty(0, np.int64)
        for block in self._blocks(self._length - 1):
            change_points = np.append(
                change_points[-1:],
                block[self._symbols[block + 1] != self._symbols[block]] + 1,
            )
            is_decrease = (
                self._symbols[change_points] < self._symbols[change_points - 1]
            )
            yield change_points[:-1][is_decrease[:-1] & ~is_decrease[1:]]

    def _sorted_valleys(
        self, lms_positions: np.ndarray, limit: int
    ) -> Iterator[np.ndarray]:
        """Yield the sorted LMS suffixes as seeds. The reduced string's LCP gives a lower bound on the LCP in the text."""
        remaining = len(lms_positions)
        last_index = len(lms_positions) - 1
        for index, previous, reduced_lcp in self._suffixes_of_names(
            lms_positions, limit
        ):
            position = lms_positions[index]
            min_lcp = (
                lms_positions[np.minimum(index + reduced_lcp, last_index)] - position
            )
            lcp = self._common_prefix(
                position,
                lms_positions[np.minimum(previous, last_index)],
                min_lcp,
                limit,
            )
            yield self._reversed_seeds(position, lcp, remaining, descending=False)
            remaining -= len(index)

    def _suffixes_of_names(
        self, lms_positions: np.ndarray, limit: int
    ) -> Iterator[SuffixBatch]:
        """Name each LMS substring by its rank and sort the suffixes of the resulting reduced string."""
        unsorted_seeds = (
            self._tuples(
                self._bucket(lms_positions[block]) + 1, block, lms_positions[block]
            )
            for block in self._blocks(len(lms_positions))
        )
        by_index, n_names = self._queue(), 0
        position = np.array([self._length])
        length = np.array([0])
        for (start, _, _), is_seed in self._induce(unsorted_seeds, limit=0):
            start = start[~is_seed & (self._symbols[start - 1] > self._symbols[start])]
            index = lms_positions.searchsorted(start)
            end = np.where(
                index + 1 < len(lms_positions),
                lms_positions.take(index + 1, mode="clip"),
                self._length,
            )
            position = np.append(position[-1], start)
            length = np.append(length[-1], end - start + 1)
            compare_length = np.where(length[1:] == length[:-1], length[1:], 0)
            is_new_name = (
                self._common_prefix(position[1:], position[:-1], 0, compare_length)
                < length[1:]
            )
            by_index.push(np.column_stack([index, n_names + np.cumsum(is_new_name)]))
            n_names += int(is_new_name.sum())

        if n_names < len(lms_positions):
            return _RecursionLevel(
                (n_names - rows[:, 1] for rows in by_index.drain()),
                n_names,
                self._space,
            ).suffixes(limit)
        by_name = self._queue()
        for rows in by_index.drain():
            by_name.push(rows[:, ::-1])
        return (
            SuffixBatch(rows[:, 1], np.roll(rows[:, 1], 1), np.zeros(len(rows), int))
            for rows in by_name.drain()
        )

    def _induce(
        self, seeds: Iterable[np.ndarray], limit: int
    ) -> Iterator[tuple[SuffixBatch, np.ndarray]]:
        """Run both induction scans. The descending scan is seeded with the L-type suffixes and visits every suffix."""
        asc_queue = self._queue()
        desc_queue = self._queue()
        last_position = np.array([self._length - 1])
        for rows in chain(
            [self._tuples(self._bucket(last_position), 0, last_position)], seeds
        ):
            asc_queue.push(rows)
        remaining = self._length
        for (position, _, lcp), is_seed in self._scan(
            asc_queue, limit, descending=False
        ):
            desc_queue.push(
                self._reversed_seeds(
                    position[~is_seed], lcp[~is_seed], remaining, descending=True
                )
            )
            remaining -= len(position)
        return self._scan(desc_queue, limit, descending=True)

    def _scan(
        self, queue: DiskQueue, limit: int, descending: bool
    ) -> Iterator[tuple[SuffixBatch, np.ndarray]]:
        serial = 1
        last_position = self._length
        last_bucket = -1
        for rows in queue.drain():
            while (batch := self._complete(rows, descending)) is None:
                rows, deferred_rows = np.array_split(rows, 2)
                queue.push(deferred_rows)
            bucket, position, lcp, target = batch

            # A tuple's LCP is only known if it was pushed with its predecessor. Compute the rest by direct comparison.
            previous = np.append(last_position, position[:-1])
            boundaries = np.flatnonzero(
                (lcp == _UNKNOWN) | (bucket != np.append(last_bucket, bucket[:-1]))
            )
            lcp[boundaries] = (
                self._common_prefix(
                    position[boundaries], previous[boundaries], 0, limit
                )
                if limit
                else 0
            )
            last_position = position[-1]
            last_bucket = bucket[-1]

            source = np.flatnonzero((target >= last_bucket) & (target != _NO_BUCKET))
            keys = np.sort(target[source] << self._serial_bits | source)
            target = keys >> self._serial_bits
            source = keys & (2**self._serial_bits - 1)
            induced_lcp = (
                _compute_induced_lcp(target, source, lcp, limit) if limit else 0
            )
            queue.push(
                self._tuples(target, serial + source, position[source] - 1, induced_lcp)
            )
            serial += len(position)
            yield SuffixBatch(position, previous, lcp), (bucket & 1).astype(bool)

    def _complete(
        self, rows: np.ndarray, descending: bool
    ) -> tuple[np.ndarray, ...] | None:
        """Expand a batch with all suffixes it induces within its own key range, or return None if it grows too large.

        Returns each suffix's bucket, position and LCP, and the bucket of the suffix it induces, in sorted order.
        """
        bucket = rows[:, 0] >> self._serial_bits
        position = rows[:, 1].copy()
        source = np.arange(len(rows))
        last_bucket, rounds, size = bucket[-1], [], 0
        while len(bucket):
            preceding_bucket = self._bucket(position - 1, descending)
            target = np.where(
                (preceding_bucket >= bucket) & (position > 0),
                preceding_bucket,
                _NO_BUCKET,
            )
            rounds.append((bucket, position, target, source))
            in_range = np.flatnonzero(target < last_bucket)
            bucket, position, source, size = (
                target[in_range],
                position[in_range] - 1,
                size + in_range,
                size + len(bucket),
            )
            if size > len(rows) + 4 * self._batch_rows:
                return None
        bucket, position, target, source = map(np.concatenate, zip(*rounds))
        lcp = np.append(rows[:, 2], np.full(size - len(rows), _UNKNOWN))
        order = (
            _order_induced_suffixes(bucket, source, len(rows))
            if size > len(rows)
            else slice(None)
        )
        return bucket[order], position[order], lcp[order], target[order]

    def _common_prefix(
        self, a: np.ndarray, b: np.ndarray, min_lcp: IntOrArray, limit: IntOrArray
    ) -> np.ndarray:
        """Compute pairwise LCP lengths, capped at `limit`, by comparing growing windows from offset `min_lcp`."""
        max_lcp = np.minimum(limit, self._length - np.maximum(a, b))
        lcp = np.minimum(min_lcp, max_lcp)
        active, width = np.flatnonzero(lcp < max_lcp), 4
        while len(active):
            windows = sliding_window_view(self._symbols, width)
            offset = lcp[active]
            mismatches = windows[a[active] + offset] != windows[b[active] + offset]
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[:, 0] | (first_mismatch > 0)
            lcp[active] = offset = offset + np.where(
                has_mismatch, first_mismatch, width
            )
            active = active[~has_mismatch & (offset < max_lcp[active])]
            width = min(4 * width, _MAX_COMPARISON_WIDTH)
        return np.minimum(lcp, max_lcp)

    def _reversed_seeds(
        self, position: np.ndarray, lcp: np.ndarray, end_serial: int, descending: bool
    ) -> np.ndarray:
        """Convert sorted suffixes to seeds for a scan in the opposite direction, realigning LCPs to the new order."""
        position = position[::-1]
        lcp = np.append(lcp, _UNKNOWN)[:0:-1]
        serials = np.arange(end_serial - len(position), end_serial)
        return self._tuples(
            self._bucket(position, descending) + 1, serials, position, lcp
        )

    def _bucket(self, position: np.ndarray, descending: bool = False) -> np.ndarray:
        symbols = self._symbols.take(position).astype(np.int64)
        return 2 * (self._alphabet - 1 - symbols if descending else symbols)

    def _tuples(
        self,
        bucket: np.ndarray,
        serial: IntOrArray,
        position: np.ndarray,
        lcp: IntOrArray = _UNKNOWN,
    ) -> np.ndarray:
        return np.column_stack(
            np.broadcast_arrays(bucket << self._serial_bits | serial, position, lcp)
        )

    def _blocks(self, length: int) -> Iterator[np.ndarray]:
        return (
            np.arange(start, min(start + self._batch_rows, length))
            for start in range(0, length, self._batch_rows)
        )

    def _queue(self) -> DiskQueue:
        return DiskQueue(self._space, self._batch_rows)


def _order_induced_suffixes(
    bucket: np.ndarray, source: np.ndarray, n_queued: int
) -> np.ndarray:
    """Order suffixes by bucket. Within a bucket, the first `n_queued` keep their order and the rest follow by source rank.

    A source may itself be an induced suffix, so ranks are refined by pointer doubling along the source chains.
    """
    size = len(bucket)
    sort_key = bucket * (n_queued + 1) + np.minimum(np.arange(size), n_queued)
    order = np.argsort(sort_key, kind="stable")
    rank = np.empty(size, np.int64)
    while True:
        rank[order] = np.append(0, np.cumsum(np.diff(sort_key[order]) != 0))
        if rank[order[-1]] == size - 1:
            return order
        sort_key = rank * size + rank[source]
        source = source[source]
        order = order[np.argsort(sort_key[order], kind="stable")]


def _compute_induced_lcp(
    target: np.ndarray, source: np.ndarray, lcp: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes in a bucket as 1 plus the range minimum of the LCPs between their sources."""
    induced_lcp = np.full(len(source), _UNKNOWN)
    same_bucket = np.flatnonzero(target[1:] == target[:-1]) + 1
    if len(same_bucket):
        start = source[same_bucket - 1] + 1
        end = source[same_bucket] + 1
        level = np.frexp(end - start)[1].astype(np.int64) - 1
        sparse_table = np.tile(
            lcp.astype(np.min_scalar_type(limit)), (level.max() + 1, 1)
        )
        for row in range(1, len(sparse_table)):
            half = 2 ** (row - 1)
            np.minimum(
                sparse_table[row - 1, :-half],
                sparse_table[row - 1, half:],
                out=sparse_table[row, :-half],
            )
        row_offset = level * len(lcp)
        range_min = np.minimum(
            sparse_table.take(row_offset + start),
            sparse_table.take(row_offset + end - (1 << level)),
        )
        induced_lcp[same_bucket] = np.minimum(range_min, limit - 1) + 1
    return induced_lcp
