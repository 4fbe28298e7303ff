"""A linear-chain conditional random field over words (Lafferty et al., 2001).

A word's score for a language sums hashed spelling features (prefixes, suffixes and byte n-grams)
and lexicon features based on the word's frequency in each language. Learned transition weights
encourage adjacent words to share a language. Sequences are batched and processed one position at a
time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tabscore.functions.runs import sizes_to_offsets, concat_ranges
from tabscore.llm.arrays import RollingHash, hash_to_buckets, get_utf8_buffers

AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = 3
SPELLING_BITS = 16
LEXICON_BITS = 18


@dataclass(frozen=True)
class WordFeatures:
    """Per-word ``spelling`` buckets, delimited by ``offsets``, and lexicon indices (``entries``)."""

    spelling: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordFeatures:
        content, byte_offsets = get_utf8_buffers(words)
        hasher = RollingHash(content)
        starts = byte_offsets[:-1]
        ends = byte_offsets[1:]
        n_affixes = 2 * len(AFFIX_BYTES)
        ngram_counts = np.maximum(ends - starts - NGRAM_BYTES + 1, 0)
        offsets = sizes_to_offsets(n_affixes + ngram_counts)
        spelling = np.empty(offsets[-1], np.int32)
        affixes = [
            hasher(starts, np.minimum(starts + size, ends)) for size in AFFIX_BYTES
        ]
        affixes += [
            hasher(np.maximum(ends - size, starts), ends) for size in AFFIX_BYTES
        ]
        for affix_index, affix in enumerate(affixes):
            spelling[offsets[:-1] + affix_index] = hash_to_buckets(
                affix, SPELLING_BITS, affix_index
            )
        ngram_starts = concat_ranges(starts, ngram_counts)
        spelling[concat_ranges(offsets[:-1] + n_affixes, ngram_counts)] = (
            hash_to_buckets(
                hasher(ngram_starts, ngram_starts + NGRAM_BYTES),
                SPELLING_BITS,
                n_affixes,
            )
        )
        return cls(
            spelling, offsets, hash_to_buckets(hasher(starts, ends), LEXICON_BITS)
        )

    def take(self, word_ids: np.ndarray) -> WordFeatures:
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        spelling = self.spelling[concat_ranges(self.offsets[word_ids], sizes)]
        return WordFeatures(spelling, sizes_to_offsets(sizes), self.entries[word_ids])


def get_lexicon_indices(words: pa.Array) -> np.ndarray:
    """Return ``WordFeatures.of(words).entries`` without computing the spelling features."""
    content, byte_offsets = get_utf8_buffers(words)
    return hash_to_buckets(
        RollingHash(content)(byte_offsets[:-1], byte_offsets[1:]), LEXICON_BITS
    )


def compute_lexicon_features(
    counts: np.ndarray, language_priors: np.ndarray
) -> np.ndarray:
    """Return the smoothed log ratio of observed to expected counts per word and language."""
    return np.log(
        (counts / language_priors + 1) / (counts.sum(axis=1, keepdims=True) + 1)
    )


@dataclass(frozen=True)
class Weights:
    """Per-language CRF weights for spelling buckets, lexicon features and transitions."""

    spelling: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray

    def word_scores(
        self, features: WordFeatures, lexicon_features: np.ndarray
    ) -> np.ndarray:
        """Return emission scores with shape ``(n_words, n_languages)``."""
        spelling_scores = [
            np.add.reduceat(weights.take(features.spelling), features.offsets[:-1])
            for weights in self.spelling
        ]
        return np.column_stack(spelling_scores) + lexicon_features @ self.lexicon


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Return ``exp(scores)``, scaled by each row's maximum and clipped to avoid underflow."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(
        np.float32
    )


def forward_backward(
    emissions: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal probabilities and the expected transition counts.

    ``word_ids`` holds the concatenated sequences, as row indices into the ``emissions`` potentials.
    """
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    # Pack by position, longest sequence first, so the active sequences always form a prefix.
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = sizes_to_offsets(n_active)
    packed_indices = offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(ranks, lengths)
    packed_word_ids = np.empty_like(word_ids)
    packed_word_ids[packed_indices] = word_ids
    steps = list(pairwise(offsets.tolist()))
    ones = np.ones_like(transition_potentials)

    forward = emissions.take(packed_word_ids, axis=0)
    backward = forward.copy()
    incoming = np.ones_like(forward)
    for (prev_start, _), (start, end) in pairwise(steps):
        current = forward[start:end]
        current *= np.dot(
            forward[prev_start : prev_start + end - start],
            transition_potentials,
            incoming[start:end],
        )
        current /= np.dot(current, ones)
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        current = backward[prev_start : prev_start + end - start]
        current *= np.dot(backward[start:end], transition_potentials.T)
        current /= np.dot(current, ones)

    backward /= np.dot(incoming * backward, ones)
    prev_forward = forward.take(concat_ranges(offsets[:-2], n_active[1:]), axis=0)
    expected_counts = transition_potentials * (
        prev_forward.T @ backward[len(backward) - len(prev_forward) :]
    )
    incoming *= backward
    return incoming.take(packed_indices, axis=0), expected_counts


def fit_weights(
    features: WordFeatures,
    lexicon_features: np.ndarray,
    languages: np.ndarray,
    sequences: np.ndarray,
    batch_size: int = 32,
    learning_rate: float = 0.1,
) -> Weights:
    """Maximise the conditional likelihood with AdaGrad. Rows of ``sequences`` hold word indices."""
    n_languages = lexicon_features.shape[1]
    one_hot = np.eye(n_languages)
    weights = Weights(
        np.zeros((n_languages, 1 << SPELLING_BITS)), 0 * one_hot, 0 * one_hot
    )
    squared_gradients = Weights(
        *(np.ones_like(param) for param in vars(weights).values())
    )

    def apply_gradient(name: str, gradient: np.ndarray, index=Ellipsis) -> None:
        getattr(squared_gradients, name)[index] += gradient**2
        getattr(weights, name)[index] += (
            learning_rate * gradient / np.sqrt(getattr(squared_gradients, name)[index])
        )

    for start in range(0, len(sequences), batch_size):
        batch = sequences[start : start + batch_size]
        word_ids = batch.ravel()
        lengths = np.full(len(batch), batch.shape[1])
        batch_features = features.take(word_ids)
        emissions = compute_potentials(
            weights.word_scores(batch_features, lexicon_features[word_ids])
        )
        marginals, expected_counts = forward_backward(
            emissions, np.arange(len(word_ids)), lengths, weights.transitions
        )
        errors = one_hot[languages[word_ids]] - marginals
        prev_labels, next_labels = (
            one_hot[languages[ids.ravel()]] for ids in (batch[:, :-1], batch[:, 1:])
        )
        buckets, bucket_indices = np.unique(
            batch_features.spelling, return_inverse=True
        )
        feature_errors = np.repeat(errors.T, np.diff(batch_features.offsets), axis=1)
        apply_gradient(
            "spelling",
            np.array([np.bincount(bucket_indices, row) for row in feature_errors]),
            np.s_[:, buckets],
        )
        apply_gradient("lexicon", lexicon_features[word_ids].T @ errors)
        apply_gradient("transitions", prev_labels.T @ next_labels - expected_counts)
    return weights
