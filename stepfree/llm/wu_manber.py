"""Multi-pattern search (Wu and Manber, 1994) over word ids, vectorized across many cursors."""

import numpy as np

from stepfree.llm.words import GOLDEN_GAMMA, concat_ranges

# The stream is split into lanes of this many words, each scanned by its own cursor.
LANE_WORDS = 128

# Maximum number of words compared per batch when verifying candidate matches.
COMPARED_WORDS = 2**22


class WuManber:
    """Finds the rows of ``patterns``, a matrix of word ids, in a stream of word ids."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.table_bits = max(16, (16 * len(patterns)).bit_length())
        flat_patterns = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length

        # Shift table: how far a window can advance, given its last block, without skipping a match.
        last_block_offset = self.length - self.block
        self.shifts = np.full(
            2**self.table_bits,
            last_block_offset + 1,
            np.min_scalar_type(last_block_offset + 1),
        )
        for offset in range(last_block_offset + 1):
            self.shifts[self._slots(flat_patterns, starts + offset)] = (
                last_block_offset - offset
            )

        buckets = self._buckets(flat_patterns, starts)
        self.by_bucket = np.argsort(buckets)
        self.buckets = buckets[self.by_bucket]

    def search(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match."""
        candidates = self._stops(stream)
        buckets = self._buckets(stream, candidates)
        bucket_starts = np.searchsorted(self.buckets, buckets)
        sizes = np.searchsorted(self.buckets, buckets, side="right") - bucket_starts
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(sizes) * self.length // COMPARED_WORDS))
            + 1
        )
        matches = []
        for batch in np.split(np.arange(len(candidates)), split_indices):
            starts = np.repeat(candidates[batch], sizes[batch])
            pattern_ids = self.by_bucket[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]
            is_match = (
                stream[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matches.append(np.stack([starts[is_match], pattern_ids[is_match]]))
        return tuple(np.hstack(matches))

    def _stops(self, stream: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table can't rule out."""
        n_windows = len(stream) - self.length + 1
        cursors = np.arange(0, n_windows, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(stream, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _buckets(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's bucket key, which combines the hashes of its last and first blocks."""
        return self._slots(
            word_ids, starts + self.length - self.block
        ) << self.table_bits | self._slots(word_ids, starts)

    def _slots(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + word_ids[starts + offset].astype(np.uint64)
            ) * GOLDEN_GAMMA
        return (hashes >> (64 - self.table_bits)).astype(np.int64)
