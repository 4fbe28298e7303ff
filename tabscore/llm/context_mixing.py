"""Bitwise logistic context mixing (Mahoney, 2005).

A context is the last 0, 1, 2, ... bytes plus the bits seen so far of the current byte. Each context
has its own counts of the zeros and ones that followed it. A mixer computes a weighted sum of the
contexts' log-odds, using a weight set that a gate selects by context confidence and bit position.
An adaptive probability map (APM) then refines the sum. The mixer and the APM are trained online,
each on its own error.

A ``gram`` packs a byte and its history into a 64-bit integer, with the oldest byte least
significant. Equal grams have equal costs under a model, so callers deduplicate grams first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabscore.functions.runs import find_runs
from tabscore.llm.arrays import find_sorted_indices

# Observation counts at which a context's confidence level increases.
COUNT_THRESHOLDS = (1, 8, 128)
MAP_KNOTS, MAP_REACH = 25, 12.0

_SMOOTHING = np.float32(0.3)
_GRAM_BATCH_SIZE = 2048
_BIT_POSITIONS = np.arange(8, dtype=np.int32)[:, None]


@dataclass(frozen=True)
class ContextCounts:
    """Bit counts for the contexts of a set of grams.

    ``table`` holds the zero and one counts at all eight bit positions per (context, next byte).
    ``entries`` indexes its rows by order and gram, and ``following`` holds each gram's last byte.
    """

    table: np.ndarray
    entries: np.ndarray
    following: np.ndarray

    def events(
        self, batch: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return zero counts, one counts, 1-prefixed partial byte and target bit per bit and gram."""
        counts = self.table.take(self.entries[:, batch], axis=0)
        byte = self.following[batch]
        zeros, ones = np.ascontiguousarray(counts.transpose(3, 0, 2, 1))
        return (
            zeros,
            ones,
            (byte + 256) >> (8 - _BIT_POSITIONS),
            (byte >> (7 - _BIT_POSITIONS)) & 1,
        )


@dataclass(frozen=True)
class ContextConfig:
    """Configuration for contexts of up to ``max_order`` bytes (at most 7).

    A scoring task holds the costs of at most ``2 ** table_bits`` grams. This does not affect scores.
    """

    max_order: int = 5
    table_bits: int = 22

    def __post_init__(self):
        if not (0 <= self.max_order <= 7 and 8 <= self.table_bits <= 30):
            raise ValueError(
                "The order must be 0 to 7, and the table must have 8 to 30 bits."
            )

    @property
    def n_gates(self) -> int:
        return 8 * (len(COUNT_THRESHOLDS) * (self.max_order + 1) + 1)

    def last_bytes(self, grams: np.ndarray) -> np.ndarray:
        """Return each gram's last byte, which is the prediction target."""
        return (grams >> np.uint64(8 * self.max_order)).astype(np.int32)

    def keys(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return context keys per order: the context bytes, with the order in the highest byte."""
        return [
            grams >> np.uint64(8 * (self.max_order - order)) & np.uint64(256**order - 1)
            | np.uint64(order << 56)
            for order in range(self.max_order + 1)
        ]

    def count(
        self,
        grams: np.ndarray,
        frequencies: np.ndarray,
        hot_keys: np.ndarray,
        hot_counts: np.ndarray,
    ) -> ContextCounts:
        """Count the grams' bits, weighted by ``frequencies``.

        Contexts in the sorted array ``hot_keys`` take their counts from ``hot_counts`` instead,
        a matrix indexed by context and next byte.
        """
        next_bytes = self.last_bytes(grams)
        tables = []
        row_indices = []
        for keys in self.keys(grams):
            unique_keys, context_ids = np.unique(keys, return_inverse=True)
            hot_indices = find_sorted_indices(hot_keys, unique_keys)
            hot_context_ids = np.flatnonzero(hot_indices >= 0)
            rows, hot_next_bytes = np.nonzero(
                counts := hot_counts[hot_indices[hot_context_ids]]
            )
            pairs, pair_indices = np.unique(
                np.append(
                    context_ids << 8 | next_bytes,
                    hot_context_ids[rows] << 8 | hot_next_bytes,
                ),
                return_inverse=True,
            )
            local_counts = frequencies * (hot_indices < 0)[context_ids]
            totals = np.bincount(
                pair_indices, np.append(local_counts, counts[rows, hot_next_bytes])
            )
            row_indices.append(pair_indices[: len(grams)] + sum(map(len, tables)))
            tables.append(_count_bits(pairs, np.rint(totals)))
        return ContextCounts(np.concatenate(tables), np.array(row_indices), next_bytes)


def _count_bits(pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return per-bit zero and one counts from sorted ``context << 8 | byte`` pairs and totals."""
    table = np.empty((len(pairs), 8, 2), np.float32)
    child_counts = totals
    for shift in range(8):
        run_starts, run_lengths = find_runs(pairs >> shift + 1)
        parent_counts = np.repeat(np.add.reduceat(totals, run_starts), run_lengths)
        ones = np.where(pairs >> shift & 1, child_counts, parent_counts - child_counts)
        table[:, 7 - shift, 0], table[:, 7 - shift, 1], child_counts = (
            parent_counts - ones,
            ones,
            parent_counts,
        )
    return table


def compute_log_odds_and_confidence(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed log-odds of a 1 bit and the count-based confidence level."""
    total = zeros + ones
    confidence = sum(
        (total >= threshold).view(np.uint8) for threshold in COUNT_THRESHOLDS
    )
    return np.log((ones + _SMOOTHING) / (zeros + _SMOOTHING)), confidence


class Mixer:
    """Gated mixer weights and an adaptive probability map, both views of ``parameters``."""

    def __init__(self, config: ContextConfig, parameters: np.ndarray | None = None):
        n_inputs = config.max_order + 1
        n_weights = n_inputs * config.n_gates
        if parameters is None:
            parameters = np.append(
                np.full(n_weights, 1 / n_inputs), np.zeros(256 * MAP_KNOTS)
            )
        self.contexts = config
        self.parameters = parameters.astype(np.float32)
        self._n_weights = n_weights

    def _predict(
        self, log_odds: np.ndarray, confidence: np.ndarray, prefixes: np.ndarray
    ) -> tuple:
        """Return mixed and refined log-odds, gates, APM knots and interpolation fractions."""
        weights = self.parameters[: self._n_weights].reshape(len(log_odds), -1)
        corrections = self.parameters[self._n_weights :]
        gates = (
            confidence.sum(axis=0, dtype=np.uint8).astype(np.intp) * 8 + _BIT_POSITIONS
        )
        mixed = np.einsum("ibn,ibn->bn", weights.take(gates, axis=1), log_odds)
        position = (mixed + MAP_REACH) * ((MAP_KNOTS - 1) / (2 * MAP_REACH))
        position = position.clip(0, MAP_KNOTS - 1.001)
        lower_knot = np.floor(position)
        knots = prefixes * MAP_KNOTS + lower_knot.astype(np.intp)
        fraction = position - lower_knot
        lower_correction = corrections.take(knots)
        return (
            mixed,
            mixed
            + lower_correction
            + fraction * (corrections.take(knots + 1) - lower_correction),
            gates,
            knots,
            fraction,
        )

    def costs(self, counts: ContextCounts) -> np.ndarray:
        """Return the coding cost, in bits, of each gram's last byte."""
        nats = np.empty(len(counts.following))
        for start in range(0, len(nats), _GRAM_BATCH_SIZE):
            batch = slice(start, start + _GRAM_BATCH_SIZE)
            zeros, ones, prefixes, bits = counts.events(batch)
            refined = self._predict(
                *compute_log_odds_and_confidence(zeros, ones), prefixes
            )[1]
            error_log_odds = refined.clip(-30, 30) * (1 - 2 * bits).astype(np.float32)
            nats[batch] = np.log1p(np.exp(error_log_odds)).sum(axis=0)
        return nats / np.log(2)

    def learn(
        self,
        counts: ContextCounts,
        frequencies: np.ndarray,
        batch_size: int = 128,
        learning_rate: float = 0.03,
    ) -> None:
        """Run one online AdaGrad pass over the counted grams, in the given order.

        Each bit is predicted from leave-one-out counts to avoid overfitting to long contexts.
        """
        squared_gradients = np.ones_like(self.parameters)
        sample_weights = (frequencies / frequencies.mean()).astype(np.float32)
        n_gates = self.contexts.n_gates
        n_knots = 256 * MAP_KNOTS
        for start in range(0, len(frequencies), batch_size):
            batch = slice(start, start + batch_size)
            zeros, ones, prefixes, bits = counts.events(batch)
            targets = bits.astype(np.float32)
            log_odds, confidence = compute_log_odds_and_confidence(
                zeros - (1 - targets), ones - targets
            )
            mixed, refined, gates, knots, fraction = self._predict(
                log_odds, confidence, prefixes
            )
            mixer_error, map_error = (
                (targets - 0.5 - 0.5 * np.tanh(logits / 2)) * sample_weights[batch]
                for logits in (mixed, refined)
            )
            gradient = np.concatenate(
                [
                    *(
                        np.bincount(gates.ravel(), order_gradient.ravel(), n_gates)
                        for order_gradient in log_odds * mixer_error
                    ),
                    np.bincount(
                        knots.ravel(), (map_error * (1 - fraction)).ravel(), n_knots
                    )
                    + np.bincount(
                        knots.ravel() + 1, (map_error * fraction).ravel(), n_knots
                    ),
                ]
            )
            squared_gradients += gradient**2
            self.parameters += learning_rate * gradient / np.sqrt(squared_gradients)
