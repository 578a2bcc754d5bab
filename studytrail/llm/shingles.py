"""Word shingling, MinHash labels and exact Jaccard similarity for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studytrail.llm.batches import extend_hashes, split_words

LABEL_DIGITS = 8
DIGIT_BITS = 8

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct lowercase shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    # Zero-pad each text so that shingles do not cross document boundaries.
    starts = np.cumsum(words.lengths + width) - words.lengths - width
    padded = np.zeros(len(words.indices) + width * len(texts), np.uint64)
    positions = np.arange(len(words.indices)) + np.repeat(
        width * np.arange(len(texts)), words.lengths
    )
    padded[positions] = words.vocabulary[words.indices]
    hashes = padded
    for offset in range(1, width):
        hashes = extend_hashes(hashes[:-1], padded[offset:])
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class LSHForestHasher:
    """Hashes a shingle set to its path in each tree of an LSH forest."""

    def __init__(self, trees: int, seed: int = 0) -> None:
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=(trees * LABEL_DIGITS, 1)
        )
        self._permutations = multipliers.astype(np.uint32) | np.uint32(1)

    def labels(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit label per tree, with one digit per MinHash, most significant first."""
        if not len(shingles):
            return np.empty(0, np.int64)
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        digits = min_hashes * np.uint32(0x9E3779B1) >> np.uint32(32 - DIGIT_BITS)
        return digits.astype(np.uint8).view(">i8").astype(np.int64)


def jaccard_similarities(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the ``left`` and ``right`` sets.

    Without ``right``, ``left`` is compared with itself and the diagonal is 0. Only shingles in at
    least two sets can add to an intersection, so only those get a column in the incidence matrix.
    """
    sets = [*left, *(right or [])]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    left_rows = slice(len(left))
    right_rows = slice(len(left) if right else 0, None)
    intersections = np.zeros((len(left), len(sizes[right_rows])))
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += incidence[left_rows] @ incidence[right_rows].T
    if not right:
        np.fill_diagonal(intersections, 0)
    return intersections / (sizes[left_rows, None] + sizes[right_rows] - intersections)
