"""AUCs for hundreds of scorings of the same rows, such as blend weightings or boosting rounds.

Exploding every row once per scoring would shuffle and sort hundreds of times the input size.
Instead, each task scores and sorts its own rows and bins them using edges shared by all tasks.
Even bins hold the scores strictly between two edges and odd bins hold those equal to an edge, so a
heavily tied score gets its own bin and only its two class counts are shuffled.

* ``auc_bounds`` aggregates only the bin counts, giving lower and upper bounds on each AUC.
* ``exact_aucs`` also shuffles the packed scores between edges and ranks each bin independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tabscore.cluster import broadcast, get_task_slots
from tabscore.functions.numbers import wide
from tabscore.operators.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    pack,
    sum_arrays,
    unpack,
    column_to_numpy,
)
from tabscore.operators.ordering import RANGE_COLUMN
from tabscore.operators.roc import auc_of_ranges

# Given a record batch, yields (scoring ID, scores, positive-class mask) for each scoring.
Scorer = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]

ROWS_PER_BIN = 2_000_000
SCORES_PER_TASK = 16_000_000
MAX_EDGES = 4096
SAMPLES_PER_EDGE = 8

_NO_EDGES = np.empty(0)
_BIN_SCHEMA = (
    f"scoring bigint, {RANGE_COLUMN} bigint, negatives bigint, positives bigint"
)


def _sample_rows(table: DataFrame, share: float) -> DataFrame:
    return table.sample(share, seed=0)


class ScoringSpec(NamedTuple):
    """A table of ``n_rows`` rows, a scorer producing ``n_scorings`` scorings, and a sampler."""

    table: DataFrame
    scorer: Scorer
    n_rows: int
    n_scorings: int = 1
    sampler: Callable[[DataFrame, float], DataFrame] = _sample_rows


def exact_aucs(spec: ScoringSpec, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """Compute the exact ``auc`` per ``scoring``, counting ties as half; null if only one class."""
    table, scorer, n_rows, n_scorings, _ = spec
    spark = table.sparkSession
    n_edges = n_rows // rows_per_bin
    n_partitions = max(
        get_task_slots(spark), math.ceil(n_rows * n_scorings / SCORES_PER_TASK)
    )
    edges_bc = spark.sparkContext.broadcast(_sample_bin_edges(spec, n_edges))

    def bin_scores(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            for scoring, scores, labels in scorer(batch):
                yield _pack_bins(
                    scoring, scores, labels, edges_bc.value.get(scoring, _NO_EDGES)
                )

    schema = f"{_BIN_SCHEMA}, negative_scores binary, positive_scores binary"
    bins_df = (
        map_batches(
            table,
            lambda batches: coalesce_batches(bin_scores(batches), size=1 << 20),
            schema,
        )
        .repartition(n_partitions, "scoring", RANGE_COLUMN)
        .groupBy("scoring", RANGE_COLUMN)
        .applyInArrow(_count_concordant_pairs, f"{_BIN_SCHEMA}, half_pairs bigint")
    )
    tied_pairs = wide(col("positives")) * wide(col("negatives"))
    half_pairs = when(col(RANGE_COLUMN) % 2 == 1, tied_pairs).otherwise(
        col("half_pairs")
    )
    return auc_of_ranges(bins_df.withColumn("half_pairs", half_pairs), ["scoring"])


def auc_bounds(
    spec: ScoringSpec, n_scorings: int, n_edges: int = 2048
) -> dict[int, tuple[float, float]]:
    """Compute lower and upper bounds on each scoring's AUC without shuffling the full table.

    The bounds always hold and are about ``1 / n_edges`` apart. Single-class scorings are omitted.
    """
    table, scorer, *_ = spec
    shape = (n_scorings, 2, 2 * n_edges + 1)

    def build_histograms(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in coalesce_batches(batches):
            for scoring, scores, labels in scorer(batch):
                edges = edges_bc.value.get(scoring, _NO_EDGES)
                for class_counts, mask in zip(counts[scoring], (~labels, labels)):
                    class_counts[: 2 * len(edges) + 1] += _bin_counts(
                        np.sort(scores[mask]), edges
                    )
        return counts

    with broadcast(table.sparkSession, _sample_bin_edges(spec, n_edges)) as edges_bc:
        counts = sum_arrays(table, build_histograms, shape)
    bounds = {}
    for scoring, (negatives, positives) in enumerate(counts):
        if n_pairs := negatives.sum() * positives.sum():
            in_bin = positives * negatives
            lower = (
                positives @ (negatives.cumsum() - negatives) + in_bin[1::2].sum() / 2
            )
            bounds[scoring] = float(lower / n_pairs), float(
                (lower + in_bin[::2].sum()) / n_pairs
            )
    return bounds


def _sample_bin_edges(spec: ScoringSpec, n_edges: int) -> dict[int, np.ndarray]:
    """Estimate up to ``MAX_EDGES`` quantiles per scoring. They affect balance, not correctness."""
    table, scorer, n_rows, _, sampler = spec
    n_edges = min(n_edges, MAX_EDGES)
    if not n_edges or not n_rows:
        return {}

    def compute_edges(batches: Batches) -> Batches:
        for batch in islice(coalesce_batches(batches), 1):
            for scoring, scores, _ in scorer(batch):
                step = len(scores) // (n_edges + 1) + 1
                edges = np.unique(np.sort(scores)[step - 1 :: step])
                yield pa.record_batch({"scoring": [scoring], "edges": [edges]})

    sample_df = sampler(
        table, min(1.0, n_edges * SAMPLES_PER_EDGE / n_rows)
    ).repartition(1)
    result = map_batches(
        sample_df, compute_edges, "scoring bigint, edges array<double>"
    ).toArrow()
    edges = (np.array(edge_list.values) for edge_list in result["edges"])
    return dict(zip(result["scoring"].to_pylist(), edges))


def _bin_counts(sorted_scores: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Count the scores per bin: below the first edge, equal to it, before the next, and so on."""
    offsets = np.full(2 * len(edges) + 2, len(sorted_scores))
    offsets[0] = 0
    offsets[1:-1:2] = sorted_scores.searchsorted(edges, "left")
    offsets[2::2] = sorted_scores.searchsorted(edges, "right")
    return np.diff(offsets)


def _pack_bins(
    scoring: int, scores: np.ndarray, labels: np.ndarray, edges: np.ndarray
) -> pa.RecordBatch:
    """Build one row per non-empty bin, with the count and packed scores of each class."""
    bins = np.arange(2 * len(edges) + 1)
    counts, packed = [], []
    for mask in (~labels, labels):
        class_scores = scores.compress(mask)
        class_scores.sort()
        bin_sizes = _bin_counts(class_scores, edges)
        runs = enumerate(np.split(class_scores, bin_sizes.cumsum()[:-1]))
        encoded = [
            _delta_encode(run) if len(run) and i % 2 == 0 else None for i, run in runs
        ]
        counts.append(bin_sizes)
        packed.append(pa.array(encoded, pa.binary()))
    names = [
        "scoring",
        RANGE_COLUMN,
        "negatives",
        "positives",
        "negative_scores",
        "positive_scores",
    ]
    batch = pa.record_batch(
        [np.full(len(bins), scoring), bins, *counts, *packed], names=names
    )
    return batch.filter(counts[0] + counts[1] > 0)


def _delta_encode(sorted_scores: np.ndarray) -> bytes:
    """Losslessly delta-encode the bit patterns of sorted scores. Integer values compress best."""
    return pack(
        np.diff(sorted_scores.astype(np.float64, copy=False).view(np.int64), prepend=0)
    )


def _delta_decode(pieces: pa.ChunkedArray) -> np.ndarray:
    runs = [
        unpack(encoded, np.int64).cumsum() for encoded in pieces.drop_null().to_pylist()
    ]
    return np.concatenate(runs).view(np.float64) if runs else np.empty(0)


def half_pairs(negatives: np.ndarray, positives: np.ndarray) -> int:
    """Return twice the Mann-Whitney U statistic: 2 * concordant pairs + tied pairs."""
    negatives = np.sort(negatives)
    positives = np.sort(positives)
    if not len(negatives):
        return 0
    lower = negatives.searchsorted(positives)
    tied = np.flatnonzero(negatives.take(lower, mode="clip") == positives)
    return (
        2 * lower.sum()
        + (negatives.searchsorted(positives[tied], "right") - lower[tied]).sum()
    )


def half_pairs_per_scoring(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute ``half_pairs`` for each row of an integer ``scores`` matrix with shared ``labels``.

    The positives' ranks are summed twice, breaking ties first in their favour, then against them.
    """
    doubled_scores = 2 * scores.astype(np.int64)
    ranks = np.arange(len(labels))
    max_rank_sum = (np.sort(doubled_scores + labels) & 1) @ ranks
    min_rank_sum = (np.sort(doubled_scores - labels) & 1) @ ranks
    return max_rank_sum + min_rank_sum - labels.sum() * (labels.sum() - 1)


def _count_concordant_pairs(pieces: pa.Table) -> pa.Table:
    """Merge all tasks' partial results for one bin into class counts and ``half_pairs``."""
    negatives, positives = (
        _delta_decode(pieces[name]) for name in ("negative_scores", "positive_scores")
    )
    return pa.table(
        {
            "scoring": pieces["scoring"][:1],
            RANGE_COLUMN: pieces[RANGE_COLUMN][:1],
            "negatives": column_to_numpy(pieces, "negatives").sum(keepdims=True),
            "positives": column_to_numpy(pieces, "positives").sum(keepdims=True),
            "half_pairs": np.array([half_pairs(negatives, positives)]),
        }
    )
