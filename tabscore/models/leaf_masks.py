"""Bitmask-based evaluation of many trees at once on binned rows.

Each leaf is one bit. A bin's mask clears the leaves under the branches it does not take, so ANDing
the masks of a row's bins leaves one exit leaf per tree. The trees' masks are concatenated, so a row
needs one lookup per feature, regardless of the number or depth of the trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import iand

import numpy as np

WORD_BITS = 32
# Sized to fit in the CPU cache.
WORDS_PER_BATCH = 1 << 16


def build_exclusion_masks(leaf_sets: Iterable[int], n_leaves: int) -> np.ndarray:
    """Return the complement of each leaf bitset as a row of 32-bit words."""
    n_words = -(-n_leaves // WORD_BITS)
    full_mask = (1 << n_leaves) - 1
    buffer = b"".join(
        (full_mask & ~leaf_set).to_bytes(4 * n_words, "little")
        for leaf_set in leaf_sets
    )
    return np.frombuffer(buffer, "<u4").reshape(-1, n_words)


def find_exit_leaves(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    words_per_tree: Sequence[int],
    n_rows: int,
) -> Iterator[np.ndarray]:
    """Yield the exit leaf index of every row, one array per tree.

    Each feature is a ``(masks, bins)`` pair: one mask per bin, and the bin index of each row.
    ``words_per_tree`` gives the number of mask words that belong to each tree.
    """
    bit_positions = np.zeros((sum(words_per_tree), n_rows), np.uint8)
    batch_size = WORDS_PER_BATCH // len(bit_positions) + 1
    for start in range(0, n_rows if features else 0, batch_size):
        row_slice = slice(start, start + batch_size)
        leaf_bits = reduce(
            iand, (masks.take(bins[row_slice], axis=0) for masks, bins in features)
        )
        leaf_bits -= 1
        bit_positions[:, row_slice] = np.bitwise_count(leaf_bits).T
    for tree_positions in np.split(bit_positions, np.cumsum(words_per_tree)[:-1]):
        leaf_indices = tree_positions[0].astype(
            np.min_scalar_type(WORD_BITS * len(tree_positions))
        )
        # A word without the exit leaf counts as WORD_BITS, advancing the index to the next word.
        for word_index, position in enumerate(tree_positions[1:], 1):
            leaf_indices += position * (leaf_indices == WORD_BITS * word_index)
        yield leaf_indices.astype(np.intp)
