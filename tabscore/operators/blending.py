"""Model blending: weight search, threshold tuning and holdout evaluation.

Inputs are wide score tables, ``(id, actual, prob_<model>...)``, whose values are all valid.
Weights are represented as integer step counts, so that they sum to exactly 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from tabscore.cluster import checkpoint, create_local_df, spread
from tabscore.functions.labels import decode_label
from tabscore.functions.scores import (
    BLEND_DECIMALS,
    MODELS,
    blended_score,
    decide,
    f1,
    precision,
    recall,
    score_column,
    weight_column_name,
)
from tabscore.operators.batches import column_to_numpy
from tabscore.operators.decisions import (
    BLEND_CUTOFFS,
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    best_threshold,
    confusion_counts,
    cutoff_counts,
    tune_threshold,
)
from tabscore.operators.groups import apply_by_size
from tabscore.operators.rankings import (
    ROWS_PER_BIN,
    ScoringSpec,
    auc_bounds,
    exact_aucs,
    half_pairs_per_scoring,
)
from tabscore.operators.roc import roc_auc
from tabscore.operators.skew import salted_join
from tabscore.operators.splits import stratified_split

WEIGHT_STEPS = 20
MAX_TASK_ROWS = 100_000
MAX_SCORES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Blend:
    """Model weights and the decision threshold for the blended score."""

    weights: Mapping[str, float]
    threshold: float

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add the blended ``score`` and the yes/no ``prediction`` to a wide score table."""
        scored = scores.withColumn("score", blended_score(self.weights))
        return scored.withColumn(
            "prediction", decode_label(decide(col("score"), self.threshold))
        )

    def columns(self) -> dict[str, Column]:
        """Return the weights and the threshold as literal columns."""
        weights = {
            weight_column_name(model): lit(weight)
            for model, weight in self.weights.items()
        }
        return {**weights, "threshold": lit(self.threshold)}


def weightings(n_models: int, steps: int = WEIGHT_STEPS) -> list[tuple[int, ...]]:
    """Enumerate every allocation of ``steps`` across the models, in tie-breaking order."""
    if n_models == 1:
        return [(steps,)]
    return [
        (first, *rest)
        for first in range(steps + 1)
        for rest in weightings(n_models - 1, steps - first)
    ]


class WeightSearch:
    """Grid search over model weights, evaluated by AUC on one wide score table."""

    def __init__(
        self,
        scores: DataFrame,
        models: Sequence[str] = MODELS,
        steps: int = WEIGHT_STEPS,
        rows_per_cell: int = ROWS_PER_BIN,
    ):
        checkpointed = checkpoint(scores.select("actual", *map(score_column, models)))
        self.n_rows = checkpointed.count()
        self.weightings = weightings(len(models), steps)
        self._rows = spread(checkpointed)
        self._models = tuple(models)
        self._steps = steps
        self._rows_per_cell = rows_per_cell

    def table(self) -> DataFrame:
        """Return every weighting as ``k_<model>`` steps, with its exact ``auc`` and ``is_best``."""
        step_cols = [f"k_{model}" for model in self._models]
        grid = create_local_df(
            self._rows.sparkSession,
            [(index, *weighting) for index, weighting in enumerate(self.weightings)],
            ", ".join(["scoring bigint", *[f"{name} int" for name in step_cols]]),
        )
        rank = row_number().over(Window.orderBy(desc_nulls_last("auc"), "scoring"))
        aucs = self._exact(range(len(self.weightings)))
        return grid.join(aucs, "scoring", "left").select(
            *step_cols, "auc", (rank == 1).alias("is_best")
        )

    def best(self) -> dict[str, float]:
        """Return the weights with the highest exact AUC.

        On a large table, count-based AUC bounds first prune the weightings that cannot be optimal.
        """
        indices: Iterable[int] = range(len(self.weightings))
        if self.n_rows > min(self._rows_per_cell, MAX_TASK_ROWS):
            indices = _prune_candidates(self._bounds())
        best_index, _ = self._exact_winner(indices)
        return {
            model: k / self._steps
            for model, k in zip(self._models, self.weightings[best_index])
        }

    def nearly_best(
        self, tolerance: float = 0.001
    ) -> tuple[tuple[int, ...], float | None]:
        """Return a weighting guaranteed to be within ``tolerance`` of the best, and its AUC.

        The AUC is accurate to the same tolerance. Rows are ranked only if the count-based bounds
        are too wide.
        """
        bounds = self._bounds()
        if not bounds:
            return self.weightings[0], None
        best_index = min(bounds, key=lambda index: (-bounds[index][0], index))
        auc = sum(bounds[best_index]) / 2
        if (
            max(upper for _, upper in bounds.values()) - bounds[best_index][0]
            > tolerance
        ):
            best_index, auc = self._exact_winner(_prune_candidates(bounds))
        return self.weightings[best_index], auc

    def _bounds(self) -> dict[int, tuple[float, float]]:
        n_weightings = len(self.weightings)
        return auc_bounds(self._scorings(range(n_weightings)), n_weightings)

    def _exact(self, indices: Iterable[int]) -> DataFrame:
        return exact_aucs(self._scorings(indices), self._rows_per_cell)

    def _exact_winner(self, indices: Iterable[int]) -> tuple[int, float | None]:
        valid_aucs = self._exact(indices).filter(col("auc").isNotNull())
        best_row = valid_aucs.orderBy(desc("auc"), "scoring").first()
        return (best_row.scoring, best_row.auc) if best_row else (0, None)

    def _scorings(self, indices: Iterable[int]) -> ScoringSpec:
        weights = {
            index: np.array(self.weightings[index]) / self._steps for index in indices
        }
        scorer = partial(_iter_blended_scores, weights, self._models)
        return ScoringSpec(self._rows, scorer, self.n_rows, len(weights))


def _iter_blended_scores(
    weights: Mapping[int, np.ndarray],
    models: Sequence[str],
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each weighting's index, its blended scores and the positive-class mask.

    Scores are scaled by ``10**BLEND_DECIMALS`` and rounded half up.
    """
    is_positive = column_to_numpy(rows, "actual") == 1
    model_scores = [column_to_numpy(rows, score_column(model)) for model in models]
    for index, model_weights in weights.items():
        blended = sum(
            weight * scores for weight, scores in zip(model_weights, model_scores)
        )
        yield index, np.floor(blended * 10.0**BLEND_DECIMALS + 0.5), is_positive


def _prune_candidates(bounds: Mapping[int, tuple[float, float]]) -> list[int]:
    """Return the indices of candidates whose AUC upper bound reaches the highest lower bound."""
    max_lower_bound = max((lower for lower, _ in bounds.values()), default=0.0)
    return [
        index
        for index, (_, upper) in bounds.items()
        if upper >= max_lower_bound - 1e-12
    ]


def split_tune_eval(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``subset``, a stratified 50/50 split into ``tune`` and ``eval`` rows."""
    subsets = ("tune", "eval")
    return checkpoint(
        stratified_split(
            checkpoint(scores), Fraction(1, 2), subsets, "actual", group_cols
        )
    )


def tune_blend(split_df: DataFrame, models: Sequence[str] = MODELS) -> Blend:
    """Select the weights by AUC, then the threshold by F1, on the tuning subset."""
    tune_df = split_df.filter(col("subset") == "tune")
    weights = WeightSearch(tune_df, models).best()
    scored = tune_df.withColumn("score", blended_score(weights))
    return Blend(weights, tune_threshold(scored, "score", BLEND_CUTOFFS))


def tune_blends(
    split_df: DataFrame,
    group_cols: Sequence[str],
    models: Sequence[str] = MODELS,
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Tune each group like ``tune_blend``, returning one row of ``w_<model>`` and ``threshold`` each.

    A group with at most ``task_rows`` tuning rows evaluates all weightings in one task. A larger one
    uses a distributed ``WeightSearch``. Neither path cross joins the records with the weightings.
    """
    weight_cols = [weight_column_name(model) for model in models]
    schema = ", ".join(f"{name} double" for name in weight_cols)
    grid = np.array(weightings(len(models))) / WEIGHT_STEPS

    def search_local(rows: pa.Table) -> pa.Table:
        chunk_size = MAX_SCORES_PER_CHUNK // rows.num_rows + 1
        chunks = {
            i: grid[i : i + chunk_size].T[:, :, None]
            for i in range(0, len(grid), chunk_size)
        }
        blends = _iter_blended_scores(chunks, models, rows)
        pair_counts = np.concatenate(
            [
                half_pairs_per_scoring(scores, is_positive)
                for _, scores, is_positive in blends
            ]
        )
        return pa.table(list(grid[np.argmax(pair_counts)][:, None]), weight_cols)

    def search_distributed(rows: DataFrame) -> DataFrame:
        return create_local_df(
            rows.sparkSession, [WeightSearch(rows, models).best().values()], schema
        )

    tune_df = split_df.filter(col("subset") == "tune")
    weights = checkpoint(
        apply_by_size(
            tune_df, group_cols, search_local, search_distributed, schema, task_rows
        )
    )
    scored = salted_join(tune_df, weights, group_cols, "id").withColumn(
        "score", blend_with_row_weights(models)
    )
    thresholds = best_threshold(
        cutoff_counts(scored, group_cols, "score"), group_cols, BLEND_CUTOFFS
    )
    return weights.join(thresholds.select(*group_cols, "threshold"), list(group_cols))


def blend_with_row_weights(models: Sequence[str] = MODELS) -> Column:
    """Return the blended score using each row's ``w_<model>`` columns as weights."""
    return blended_score({model: col(weight_column_name(model)) for model in models})


def evaluate_scores(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUC, confusion counts and metrics per group from ``score`` and ``threshold``."""
    predictions = scored.withColumn(
        "prediction", decide(col("score"), col("threshold"))
    )
    metrics = confusion_counts(predictions, group_cols).select(
        "*", recall(), precision(), f1()
    )
    n_rows = (col("n_positive") + col("n_negative")).alias("n_rows")
    aucs = roc_auc(scored, group_cols, "score").select(*group_cols, n_rows, "auc")
    return aucs.join(metrics, list(group_cols))


def holdout_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group: each subset's size, AUC and F1, and the ``eval`` confusion counts."""

    def subset_metric(subset: str, name: str, default: float | None = None) -> Column:
        return coalesce(F.max(when(col("subset") == subset, col(name))), lit(default))

    return (
        evaluate_scores(scored, [*group_cols, "subset"])
        .groupBy(*group_cols)
        .agg(
            subset_metric("tune", "n_rows", 0).alias("n_tune"),
            subset_metric("eval", "n_rows", 0).alias("n_eval"),
            subset_metric("tune", "auc").alias("tune_auc"),
            subset_metric("tune", "f1", 0.0).alias("tune_f1"),
            subset_metric("eval", "auc").alias("eval_auc"),
            subset_metric("eval", "f1", 0.0).alias("eval_f1"),
            *[subset_metric("eval", cell, 0).alias(cell) for cell in CONFUSION_CELLS],
        )
    )


def holdout_report(split_df: DataFrame, blend: Blend) -> DataFrame:
    """Return one row with a blend's weights, threshold and ``holdout_metrics``."""
    metrics = holdout_metrics(blend.apply(split_df).withColumns(blend.columns()))
    size_cols = metrics.columns[:2]
    metric_cols = metrics.columns[2:]
    return metrics.withColumns(blend.columns()).select(
        *size_cols, *blend.columns(), *metric_cols
    )


def compare_models(split_df: DataFrame, blend: Blend) -> DataFrame:
    """Evaluate each model and the blend on the ``eval`` subset, with thresholds from ``tune``."""
    models = list(blend.weights)
    long_df = (
        split_df.withColumn("blend", blended_score(blend.weights))
        .withColumnsRenamed({score_column(model): model for model in models})
        .unpivot(["subset", "actual"], [*models, "blend"], "model", "score")
    )
    tune_counts = cutoff_counts(
        long_df.filter(col("subset") == "tune"), ["model"], "score"
    )
    tuned = {
        row.model: row.threshold
        for row in best_threshold(tune_counts, ["model"]).collect()
    }
    model_thresholds = [
        (model, tuned.get(model, DEFAULT_THRESHOLD)) for model in models
    ]
    thresholds = create_local_df(
        split_df.sparkSession,
        [*model_thresholds, ("blend", blend.threshold)],
        "model string, threshold double",
    )
    eval_df = long_df.filter(col("subset") == "eval").join(
        broadcast(thresholds), "model"
    )
    metric_cols = ["recall", "precision", "f1"]
    return (
        thresholds.join(evaluate_scores(eval_df, ["model"]), "model", "left")
        .select("model", "threshold", "auc", *metric_cols)
        .fillna(0.0, metric_cols)
    )
