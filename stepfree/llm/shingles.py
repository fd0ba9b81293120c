"""Word shingle sets, MinHash sketches, and exact Jaccard comparison of small groups of sets within a task."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stepfree.llm.words import (
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)

# Number of two-byte MinHash values per sketch.
SKETCH_TOKENS = 128
PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

# Maximum number of cells of the set-by-shingle matrix held in memory at once.
MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the per-text offsets into it.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but fewer than ``length``
    yields a single shingle.
    """
    words = Words(texts, fold_case=True)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, length))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.where(words.counts > 0, np.diff(padded_offsets) - length + 1, 0)
    shingles = rolling_hashes(hashes, length)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def sketch_texts(texts: pa.Array, length: int) -> dict:
    """Compute ``n_shingles``, a 128-bit shingle set ``fingerprint`` and a MinHash ``sketch`` for each text."""
    shingles, offsets = compute_shingle_sets(texts, length)
    sizes = np.diff(offsets)
    fingerprints = np.column_stack(
        [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
    )
    hashes32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    sketches = np.zeros((len(texts), SKETCH_TOKENS), np.uint16)
    sketches[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in PERMUTATIONS]
    )
    return {
        "n_shingles": sizes,
        "fingerprint": list(map(bytes, fingerprints)),
        "sketch": list(map(bytes, sketches)),
    }


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.diff(shingles[order]) == 0

    # Only shingles shared by multiple sets can contribute to an intersection.
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    set_ids = set_ids[order][equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    intersections = np.diag(sizes)
    block_width = max(MATRIX_CELLS // len(shingle_sets), 1)
    block_starts = np.flatnonzero(np.diff(columns // block_width, prepend=-1))
    for start, end in pairwise([*block_starts.tolist(), len(columns)]):
        matrix = np.zeros(
            (len(shingle_sets), columns[end - 1] % block_width + 1), np.float32
        )
        matrix[set_ids[start:end], columns[start:end] % block_width] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
