"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector passes it if their dot product reaches a threshold
(the cap height). The directions are all concatenations of one random codeword per coordinate block.
There can be billions, but list decoding finds the few that a vector passes with one small matrix
product per block.

The code is applied under several random rotations, so a pair's collision probability depends only
on its cosine similarity and not on the data distribution. The number of rotations needed for a
target recall can therefore be calibrated in advance on synthetic pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tabscore.functions.runs import concat_ranges

MIN_COORDINATES = 48
MAX_BLOCK_WORDS = 2048
FILTERS_PER_ROTATION = 1.5

_CALIBRATION_PAIRS = 4000
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class ProductCode:
    """A random product code for locality-sensitive filtering.

    Attributes:
        words: Codebooks, indexed by block, coordinate and codeword.
        height: Minimum dot product for a vector to pass a filter.
        rotations: Random rotation matrices applied before decoding.
    """

    words: np.ndarray
    height: float
    rotations: tuple[np.ndarray, ...] = ()

    @classmethod
    def design(
        cls,
        dimension: int,
        cap_fraction: float,
        cosine: float,
        recall: float,
        seed: int,
    ) -> ProductCode:
        """Build a code that finds pairs at similarity ``cosine`` with the target ``recall``.

        Each cap covers ``cap_fraction`` of the sphere.
        """
        rng = np.random.default_rng(seed)
        n_filters = FILTERS_PER_ROTATION / cap_fraction
        n_blocks = max(2, math.ceil(math.log(n_filters, MAX_BLOCK_WORDS)))
        width = math.ceil(max(dimension, MIN_COORDINATES) / n_blocks)
        words = rng.standard_normal(
            (n_blocks, width, math.ceil(n_filters ** (1 / n_blocks)))
        )
        words /= np.linalg.norm(words, axis=1, keepdims=True) * math.sqrt(n_blocks)
        code = cls(
            words.astype(np.float32), compute_cap_height(n_blocks * width, cap_fraction)
        )

        miss_rate = 1 - code._collision_rate(cosine, rng)
        rotations = [
            _random_rotation(dimension, n_blocks * width, rng)
            for _ in range(math.ceil(math.log(1 - recall) / math.log(miss_rate)))
        ]
        return replace(code, rotations=tuple(rotations))

    def filters(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted ``(rows, filter_ids)`` arrays for every filter that each vector passes."""
        n_blocks, _, n_words = self.words.shape
        rows, filter_ids = [], []
        for rotation_idx, rotation in enumerate(self.rotations):
            decoded = self.list_decode(unit_vectors.astype(np.float32) @ rotation)
            rows.append(decoded[0])
            filter_ids.append(decoded[1] + rotation_idx * n_words**n_blocks)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def list_decode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted ``(rows, codes)`` for pairs whose dot product is at least ``height``."""
        batches = [
            (offset, *self._decode_few(points[offset : offset + _ROW_BATCH_SIZE]))
            for offset in range(0, len(points), _ROW_BATCH_SIZE)
        ]
        rows = np.concatenate([offset + rows for offset, rows, _ in batches])
        return rows, np.concatenate([codes for *_, codes in batches])

    def _decode_few(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode one batch block by block, pruning prefixes that cannot reach ``height``."""
        n_blocks, width, n_words = self.words.shape
        scores = points.reshape(-1, n_blocks, width).swapaxes(0, 1) @ self.words
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        codes = np.zeros(len(rows), np.int64)
        remaining = slack[rows]
        for block_scores, block_max in zip(scores, max_scores):
            candidates = np.flatnonzero(block_scores >= (block_max - slack)[:, None])
            starts = np.searchsorted(candidates, rows * n_words)
            counts = np.searchsorted(candidates, (rows + 1) * n_words) - starts
            words = candidates[concat_ranges(starts, counts)] % n_words
            rows = rows.repeat(counts)
            codes = codes.repeat(counts) * n_words + words
            remaining = remaining.repeat(counts) - (
                block_max[rows] - block_scores[rows, words]
            )
            rows = rows[remaining >= 0]
            codes = codes[remaining >= 0]
            remaining = remaining[remaining >= 0]
        return rows, codes

    def _collision_rate(self, cosine: float, rng: np.random.Generator) -> float:
        """Estimate the probability that a pair at ``cosine`` shares a filter under one rotation."""
        n_blocks, width, _ = self.words.shape
        planes = np.linalg.qr(
            rng.standard_normal((_CALIBRATION_PAIRS, n_blocks * width, 2))
        )[0]
        planes *= rng.choice([-1, 1], (_CALIBRATION_PAIRS, 1, 2))
        pair_vectors = planes[:, :, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]
        decoded = [
            self.list_decode(vectors.astype(np.float32)) for vectors in pair_vectors
        ]
        collisions = np.intersect1d(
            *[codes * _CALIBRATION_PAIRS + rows for rows, codes in decoded]
        )
        return (len(np.unique(collisions % _CALIBRATION_PAIRS)) + 1) / (
            _CALIBRATION_PAIRS + 2
        )


def compute_cap_height(dimension: int, cap_fraction: float) -> float:
    """Return the dot-product threshold of a cap covering ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    tail_mass = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(tail_mass, cap_fraction * tail_mass[-1])])


def _random_rotation(
    input_dim: int, output_dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a uniformly random, angle-preserving map into ``output_dim`` dimensions."""
    q, r = np.linalg.qr(rng.standard_normal((output_dim, input_dim)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)
