"""Hashed unigram and bigram counts, and feature selection for detecting unwanted documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log

from tabscore.functions.runs import find_runs
from tabscore.llm.arrays import (
    RollingHash,
    hash_to_buckets,
    get_utf8_buffers,
    rebatch_by_text_size,
)
from tabscore.llm.expressions import null_to_empty
from tabscore.operators.batches import Batches, map_batches, sum_arrays, column_to_numpy

# A bucket is discriminative if it raises the odds of an unwanted document by at least this factor
# and its G-statistic is significant at p < 1e-6.
MIN_ODDS_RATIO = 10.0
MIN_DEVIANCE = 24.0

BLOCK_BYTES = 1 << 19

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _LETTER if byte.isalnum() or not byte.isascii() else _MARK
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)


def hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram.

    A token is a run of letters and digits, or a run of punctuation. Case is preserved.
    """
    content, offsets = get_utf8_buffers(texts)
    byte_classes = _BYTE_CLASSES.take(content)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[token_runs]
    token_hashes = RollingHash(content)(starts, boundaries[token_runs + 1])
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigram_hashes = (
        hash_to_buckets(token_hashes[:-1], 64).view(np.uint64) + token_hashes[1:]
    )[is_same_row]
    buckets = hash_to_buckets(np.concatenate([token_hashes, bigram_hashes]), bits)
    return buckets, np.concatenate([row_indices, row_indices[1:][is_same_row]])


@dataclass(frozen=True)
class BucketMapping:
    """A feature space: all ``2 ** bits`` buckets, or those in ``only`` plus one for the rest."""

    bits: int
    only: np.ndarray | None = None

    def __len__(self) -> int:
        return 1 << self.bits if self.only is None else len(self.only) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and row index of every n-gram."""
        buckets, row_indices = hash_ngrams(texts, self.bits)
        return buckets if self.only is None else self._by_bucket[buckets], row_indices

    @cached_property
    def _by_bucket(self) -> np.ndarray:
        feature_indices = np.full(1 << self.bits, len(self.only), np.int32)
        feature_indices[self.only] = np.arange(len(self.only))
        return feature_indices


def count_ngrams(documents: DataFrame, mapping: BucketMapping) -> np.ndarray:
    """Count the occurrences of each n-gram feature in the ``text`` column."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(mapping))
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            counts += np.bincount(mapping.of(batch["text"])[0], minlength=len(mapping))
        return counts

    return sum_arrays(
        documents.select(null_to_empty("text")), count_partition, (len(mapping),)
    )


def find_discriminative_buckets(
    labelled: DataFrame, positive_rate: float, bits: int
) -> np.ndarray:
    """Return the buckets that predict unwanted ``(text, is_wanted)`` rows, in ascending order.

    ``positive_rate`` is the fraction of wanted rows, strictly between 0 and 1. Counts are document
    frequencies: a text counts once per bucket. At most ``2 ** bits`` values are collected.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((1 << bits, 2), np.int64)
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            buckets, row_indices = hash_ngrams(batch["text"], bits)
            if len(buckets):
                pairs = np.sort(row_indices << bits | buckets)
                row_indices, buckets = np.divmod(pairs[find_runs(pairs)[0]], 1 << bits)
                np.add.at(
                    counts.ravel(),
                    2 * buckets + column_to_numpy(batch, "is_wanted")[row_indices],
                    1,
                )
        nonempty = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {
                "bucket": nonempty,
                "bad": counts[nonempty, 0],
                "good": counts[nonempty, 1],
            }
        )

    n_negative = F.sum("bad")
    n_positive = F.sum("good")

    def deviance_term(observed: Column, prior: float) -> Column:
        return coalesce(
            observed * log(observed / (prior * (n_negative + n_positive))), lit(0.0)
        )

    deviance = 2 * (
        deviance_term(n_positive, positive_rate)
        + deviance_term(n_negative, 1 - positive_rate)
    )
    meets_odds_ratio = (
        n_negative * positive_rate >= n_positive * (1 - positive_rate) * MIN_ODDS_RATIO
    )
    texts = labelled.select(null_to_empty("text"), "is_wanted")
    discriminative_buckets = (
        map_batches(texts, count_partition, "bucket long, bad long, good long")
        .groupBy("bucket")
        .agg((meets_odds_ratio & (deviance >= MIN_DEVIANCE)).alias("is_telling"))
        .filter("is_telling")
    )
    return np.sort(column_to_numpy(discriminative_buckets.toArrow(), "bucket"))
