"""Task-level text array utilities: rebatching, byte buffers, word splitting and hashing."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabscore.operators.batches import Batches, coalesce_batches

_ROW_BYTES = 32
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def rebatch_by_text_size(batches: Batches, target_bytes: int) -> Batches:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, never splitting a text."""
    for batch in coalesce_batches(batches, size=target_bytes):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
        boundaries = np.linspace(
            0, end_offsets[-1], math.ceil(end_offsets[-1] / target_bytes) + 1
        )
        for start, end in pairwise(
            np.unique(np.searchsorted(end_offsets, boundaries, side="right"))
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(content or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def hash_to_buckets(keys: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit keys uniformly into ``2 ** bits`` buckets."""
    hashes = (keys + np.uint64((salt + 1) * _HASH_MULTIPLIER % 2**64)) * np.uint64(
        _HASH_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


class RollingHash:
    """Polynomial rolling hash that hashes any slice of a byte array in constant time."""

    def __init__(self, content: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(content) + 1))

        self._sums = compute_powers(_HASH_MULTIPLIER)
        self._sums[1:] *= content + np.uint16(1)
        np.cumsum(self._sums, out=self._sums)
        self._undo_shift = compute_powers(pow(_HASH_MULTIPLIER, -1, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo_shift[starts]
