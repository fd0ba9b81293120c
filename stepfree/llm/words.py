"""Vectorized word splitting and hashing for batches of texts, using flat NumPy arrays."""

import string

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words:
    """A batch of texts split on ASCII separators, with words indexed consecutively across all texts.

    Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``. With ``fold_case``, A-Z are lowercased.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        *,
        fold_case: bool = False
    ) -> None:
        uppercase = string.ascii_uppercase.encode() if fold_case else b""
        table = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + uppercase.lower()
        )
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        # Pad so that an 8-byte read from any position in a word stays in bounds.
        self.data = np.frombuffer(
            b" ".join([*raw_texts, b" " * 8]).translate(table), np.uint8
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in raw_texts])
        boundaries = np.flatnonzero(np.diff(self.data != ord(" "), prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def windows(self, length: int) -> np.ndarray:
        """Return the first word index of every sliding window of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def strings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.data != ord(" ")]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        offsets = lengths_to_offsets(block_counts)
        block_indices = np.arange(offsets[-1]) - np.repeat(offsets[:-1], block_counts)
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = strided_view[np.repeat(self.starts, block_counts) + 8 * block_indices]
        values[offsets[1:] - 1] <<= (8 * (8 * block_counts - lengths)).astype(np.uint64)
        values = mix64(mix64(values) + block_indices.astype(np.uint64) * GOLDEN_GAMMA)
        return mix64(segment_sums(values, offsets) + lengths.astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of every full sliding window of ``length`` values."""
    window_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return mix64(window_hashes)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets, modulo 2**64."""
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[
            offsets
        ]
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals and merge those that overlap. Intervals that are only adjacent stay separate."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]
