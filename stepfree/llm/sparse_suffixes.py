"""Word-level sparse suffix array: sample suffixes, sort them, and compare adjacent entries to find repeats.

Every window of ``min_words`` words has one anchor: the position of its minimiser, the n-gram of ``seed_words`` words
with the lowest hash. Identical windows have their anchors at the same offset, so keeping only the suffixes at
anchors, about one in ``min_words / 4``, still finds every repeated window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stepfree.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    lengths_to_offsets,
    rolling_hashes,
)

# The low bits of a seed's sort key hold its position, so ties go to the leftmost seed.
POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SparseSuffixes:
    """Executor-side steps for finding repeats of at least ``min_words`` words."""

    min_words: int

    @property
    def seed_words(self) -> int:
        """The minimiser length, in words."""
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words in a window outside its seed, counting both sides."""
        return self.min_words - self.seed_words

    def seeds(self, texts: pa.Array) -> dict:
        """Return the seed hash at each anchor of each text."""
        words = Words(texts)
        anchors, seeds, _, _ = self._anchors(words, words.hashes())
        offsets = pa.array(np.searchsorted(anchors, words.bounds), pa.int32())
        return {"seeds": pa.ListArray.from_arrays(offsets, seeds)}

    def suffixes(self, texts: pa.Array, anchor_indices: pa.Array) -> dict:
        """Return each text's suffix records for the anchors in ``anchor_indices``.

        An anchor's windows start between ``least_left`` and ``most_left`` words before it. Its ``context`` holds the
        32-bit word hashes of those windows, first going left from the seed, then going right.
        """
        words = Words(texts)
        hashes = words.hashes()
        anchor_arrays = self._anchors(words, hashes)
        rows = pc.list_parent_indices(anchor_indices).to_numpy()
        flat_indices = (
            np.searchsorted(anchor_arrays[0], words.bounds)[rows]
            + anchor_indices.flatten().to_numpy()
        )
        anchors, seeds, min_left, max_left = (
            values[flat_indices] for values in anchor_arrays
        )
        steps = np.arange(self.reach)
        hashes32 = hashes.astype(np.uint32)
        left = hashes32.take(anchors[:, None] - 1 - steps, mode="clip") * (
            steps < max_left[:, None]
        )
        right = hashes32.take(anchors[:, None] + self.seed_words + steps, mode="clip")
        contexts = np.hstack([left, right * (steps < self.reach - min_left[:, None])])
        fields = {
            "seed": seeds,
            "place": anchors - words.bounds[rows],
            "least_left": min_left,
            "most_left": max_left,
            "context": pa.array(map(bytes, contexts), pa.binary()),
        }
        offsets = pa.array(
            lengths_to_offsets(anchor_indices.value_lengths().to_numpy()), pa.int32()
        )
        return {
            "suffixes": pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )
        }

    def matches(
        self, batch: pa.RecordBatch, bucket_offsets: np.ndarray
    ) -> Iterator[dict]:
        """Yield the repeated word spans around each bucket's anchors. Rows in a bucket must be in corpus order.

        Suffixes are sorted once by right context and once by left context. Two anchors share a window if all entries
        between them have a long enough common prefix in each sort order. For a salted bucket (``is_split``), each
        window's first occurrence is also emitted with a ``window`` hash, for matching against the other sub-buckets.
        """
        contexts = np.frombuffer(
            b"".join(batch["context"].to_pylist()), np.uint32
        ).reshape(batch.num_rows, 2, -1)
        positions, min_left, max_left = (
            batch[name].to_numpy() for name in ("place", "least_left", "most_left")
        )
        buckets = np.repeat(
            np.arange(len(bucket_offsets) - 1, dtype=np.uint32), np.diff(bucket_offsets)
        )
        sorted_left, sorted_right = (
            _SortedContexts(buckets, contexts[:, side]) for side in (0, 1)
        )

        is_first, is_later, has_duplicate = np.zeros(
            (3, batch.num_rows, self.reach + 1), bool
        )
        for left in range(self.reach + 1):
            rows = np.flatnonzero((min_left <= left) & (left <= max_left))
            window_ids = (
                sorted_left.runs(left)[rows] * batch.num_rows
                + sorted_right.runs(self.reach - left)[rows]
            )
            _, first_indices, inverse, counts = np.unique(
                window_ids, return_index=True, return_inverse=True, return_counts=True
            )
            is_first[rows[first_indices], left] = True
            is_later[rows, left], has_duplicate[rows, left] = (
                ~is_first[rows, left],
                counts[inverse] > 1,
            )

        def build_spans(
            rows: np.ndarray,
            max_offset: np.ndarray,
            min_offset: np.ndarray,
            later: bool,
            window_hashes: pa.Array,
        ) -> dict:
            starts = positions[rows] - max_offset
            ends = positions[rows] - min_offset + self.min_words
            flags = np.full(len(rows), later)
            return {
                "doc": batch["doc"].take(rows),
                "start": starts,
                "end": ends,
                "is_later": flags,
                "window": window_hashes,
            }

        for later, is_repeated in ((False, is_first & has_duplicate), (True, is_later)):
            rows = np.flatnonzero(is_repeated.any(axis=1))
            max_offset, min_offset = self.reach - is_repeated[rows, ::-1].argmax(
                axis=1
            ), is_repeated[rows].argmax(axis=1)
            yield build_spans(
                rows, max_offset, min_offset, later, pa.nulls(len(rows), pa.int64())
            )

        rows, left = np.nonzero(is_first & batch["is_split"].to_numpy(False)[:, None])
        position_salts = (
            np.arange(1, 2 * self.reach + 1, dtype=np.uint64).reshape(2, -1)
            * GOLDEN_GAMMA
        )
        prefix_sums = np.pad(
            np.cumsum(mix64(contexts + position_salts), axis=2),
            ((0, 0), (0, 0), (1, 0)),
        ).astype(np.int64)
        hashes = (
            batch["seed"].to_numpy()[rows]
            + prefix_sums[rows, 0, left]
            + prefix_sums[rows, 1, self.reach - left]
        )
        yield build_spans(rows, left, left, False, pa.array(hashes))

    def _anchors(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted anchors, their seed hashes, and each anchor's offset in its last and first window."""
        seeds = rolling_hashes(hashes, self.seed_words)
        rolling_min = seeds & ~POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = words.windows(self.min_words)
        window_anchors = (rolling_min[window_starts] & POSITION_MASK).astype(np.int64)
        first_indices = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        last_indices = np.flatnonzero(np.diff(window_anchors, append=-1))
        anchors = window_anchors[first_indices]
        return (
            anchors,
            mix64(seeds[anchors]).astype(np.int64),
            anchors - window_starts[last_indices],
            anchors - window_starts[first_indices],
        )


class _SortedContexts:
    """Contexts sorted by bucket and word hashes, with the longest common prefix (LCP) length of adjacent rows."""

    def __init__(self, buckets: np.ndarray, word_hashes: np.ndarray) -> None:
        keys = np.column_stack([buckets, word_hashes])
        order = np.argsort(keys.view(f"S{keys[0].nbytes}").ravel(), kind="stable")
        self.ranks = np.argsort(order)
        sorted_keys = keys[order]
        self.common = (
            np.logical_and.accumulate(sorted_keys[1:] == sorted_keys[:-1], axis=1).sum(
                axis=1
            )
            - 1
        )

    def runs(self, length: int) -> np.ndarray:
        """Return a group id per row, shared by rows with the same bucket and the same first ``length`` words."""
        return lengths_to_offsets(self.common < length)[self.ranks]
