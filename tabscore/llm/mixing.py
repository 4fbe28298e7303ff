"""Corpus mixing to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Tokens are counted per cell, a combination of source, language and topic or any other margins. The
cells' sampling rates are raked: rescaled to match each margin's targets in turn until convergence.
Each document is then sampled with its cell's probability. This takes two scans, and documents are
shuffled only if there are too many cells to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    to_json,
    try_divide,
    when,
)

from tabscore.cluster import checkpoint, broadcast_if_small, create_local_df
from tabscore.functions.literals import map_lookup
from tabscore.llm.expressions import uniform_draw
from tabscore.operators.batches import column_to_numpy
from tabscore.operators.skew import broadcast_or_salted_join, with_group_sums

MAX_RAKING_ITERATIONS = 200
TOLERANCE = 1e-6

# Clip raking weights so that infeasible targets cannot make them vanish or diverge.
_LEAST_WEIGHT, _MOST_WEIGHT = 1e-12, 1e3

# Keywords for three coarse topics, for corpora that have no topic column.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "All rights reserved"),
    "software": ("=", "{", "://"),
    "contact": ("@", "+1 "),
}


@dataclass(frozen=True)
class Margin:
    """The target token distribution over one column's values, with null as its own category.

    A value's share is proportional to its entry in ``weights`` (``default`` if missing), times its
    token count to the power ``exponent``. Without weights, an exponent of 0 gives a uniform
    distribution, 1 preserves the original distribution, and values in between flatten it.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 0.0
    default: float = 0.0

    def stated_weight(self, value: Column) -> Column:
        """Return the configured weight for ``value``, or 1 if ``weights`` is None."""
        if self.weights is None:
            return lit(1.0)
        return coalesce(
            map_lookup(value, self.weights, "double"), lit(float(self.default))
        )


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or ``general`` if none matches."""
    matches = [
        when(text.contains(keyword), topic)
        for topic, topic_keywords in keywords.items()
        for keyword in topic_keywords
    ]
    return coalesce(*matches, lit("general"))


def sample_to_margins(
    documents: DataFrame,
    margins: Sequence[Margin],
    fraction: float = 0.5,
    token_count_col: str = "n_tokens",
    seed: int = 42,
) -> DataFrame:
    """Add ``probability`` and ``kept`` to sample a ``fraction`` of tokens matching the margins.

    Sampling is without replacement. A category with too few tokens for its target is kept in full,
    and the shortfall is redistributed to the others. If margins conflict, the first takes priority.

    The random draw depends only on ``doc_id`` and ``seed``, so duplicate rows share a draw, as do
    rows with a null id. Null token counts are treated as 0; such rows, like empty texts, are
    sampled at their cell's rate. Existing ``probability`` and ``kept`` columns are replaced, and
    other columns are preserved. Empty input produces an empty result.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The share to keep must be above 0 and at most 1, not {fraction}."
        )
    values = array(*[col(margin.column).cast("string") for margin in margins])
    keyed = documents.drop("probability", "kept").withColumn("_cell", to_json(values))
    cell_totals = keyed.groupBy("_cell", values.alias("_values")).agg(
        F.sum(greatest(col(token_count_col), lit(0))).cast("double").alias("tokens")
    )
    margin_columns = [
        column
        for index, margin in enumerate(margins)
        for column in (
            to_json(F.slice("_values", index + 1, 1)).alias(f"value_{index}"),
            margin.stated_weight(col("_values")[index]).alias(f"stated_{index}"),
        )
    ]
    cells = checkpoint(cell_totals.select("_cell", "tokens", *margin_columns))
    cells_broadcast = broadcast_if_small(cells)
    if cells_broadcast is None:
        rates = _rake_distributed(cells, margins, fraction)
    else:
        rates = _rake_local(cells_broadcast, margins, fraction)
    return (
        broadcast_or_salted_join(keyed, rates, ["_cell"], "doc_id")
        .withColumn("kept", uniform_draw("doc_id", "mixing", seed) < col("probability"))
        .drop("_cell")
    )


def _solve_tokens_per_weight(
    budget: float, compute_totals: Callable[[float], tuple[float, float]]
) -> float:
    """Find the scale at which ``min(tokens, scale * weight)`` sums to ``budget`` over a margin.

    ``compute_totals(scale)`` returns the tokens in saturated categories and the weight of the rest.
    """
    scale = 0.0
    while True:
        saturated_tokens, remaining_weight = compute_totals(scale)
        next_scale = (
            (budget - saturated_tokens) / remaining_weight
            if remaining_weight
            else scale
        )
        if next_scale <= scale or math.isclose(next_scale, scale):
            return scale
        scale = next_scale


def _rake_local(
    cells_df: DataFrame, margins: Sequence[Margin], fraction: float
) -> DataFrame:
    """Rake sampling rates on the driver. ``cells_df`` must be small enough to collect."""
    cells = cells_df.toArrow().sort_by("_cell")
    tokens = column_to_numpy(cells, "tokens")

    def compute_targets(index: int, margin: Margin) -> tuple[np.ndarray, np.ndarray]:
        categories = column_to_numpy(cells, f"value_{index}")
        _, first_indices, category_ids = np.unique(
            categories, return_index=True, return_inverse=True
        )
        available = np.bincount(category_ids, tokens)
        weight = (
            column_to_numpy(cells, f"stated_{index}")[first_indices]
            * available**margin.exponent
        )
        tokens_per_weight = _solve_tokens_per_weight(
            fraction * tokens.sum(),
            lambda scale: (
                available[available <= scale * weight].sum(),
                weight[available > scale * weight].sum(),
            ),
        )
        return (
            category_ids,
            np.minimum(available, tokens_per_weight * weight)[category_ids],
        )

    margin_targets = [
        compute_targets(index, margin) for index, margin in enumerate(margins)
    ]
    is_eligible = np.all(
        [column_to_numpy(cells, f"stated_{i}") > 0 for i in range(len(margins))], axis=0
    )
    weights = fraction * is_eligible
    for _ in range(MAX_RAKING_ITERATIONS):
        previous_rates = np.minimum(weights, 1)
        for category_ids, targets in reversed(margin_targets):
            expected = np.bincount(category_ids, tokens * np.minimum(weights, 1))[
                category_ids
            ]
            factors = np.divide(
                targets, expected, out=np.ones(len(expected)), where=expected > 0
            )
            weights = (
                np.clip(weights * factors, _LEAST_WEIGHT, _MOST_WEIGHT) * is_eligible
            )
        if np.abs(np.minimum(weights, 1) - previous_rates).max(initial=0) < TOLERANCE:
            break
    rates = zip(cells["_cell"].to_pylist(), np.minimum(weights, 1).tolist())
    return create_local_df(
        cells_df.sparkSession, rates, "_cell string, probability double"
    )


def _rake_distributed(
    cells: DataFrame, margins: Sequence[Margin], fraction: float
) -> DataFrame:
    """Rake sampling rates with salted aggregations, which scale to any number of cells."""
    budget = fraction * cells.agg(F.sum("tokens")).first()[0]
    for index, margin in enumerate(margins):
        targets = _compute_token_targets(cells, index, margin, budget)
        cells = checkpoint(
            broadcast_or_salted_join(cells, targets, [f"value_{index}"], "_cell")
        )

    is_eligible = array_min(array(*[f"stated_{i}" for i in range(len(margins))])) > 0
    rate = least("weight", lit(1.0))
    cells = cells.withColumn(
        "weight", when(is_eligible, float(fraction)).otherwise(0.0)
    )
    for _ in range(MAX_RAKING_ITERATIONS):
        cells = cells.withColumn("before", rate)
        for index in reversed(range(len(margins))):
            with_totals = with_group_sums(
                cells, [f"value_{index}"], "_cell", drawn=col("tokens") * rate
            )
            scaled = col("weight") * coalesce(
                try_divide(f"goal_{index}", "drawn"), lit(1)
            )
            weight = least(greatest(scaled, lit(_LEAST_WEIGHT)), lit(_MOST_WEIGHT))
            weight = when(is_eligible, weight).otherwise(0.0)
            cells = checkpoint(with_totals.withColumn("weight", weight).drop("drawn"))
        if cells.filter(F.abs(rate - col("before")) >= TOLERANCE).isEmpty():
            break
    return cells.select("_cell", rate.alias("probability"))


def _compute_token_targets(
    cells: DataFrame, index: int, margin: Margin, budget: float
) -> DataFrame:
    """Compute the target token count for each category of one margin."""
    category_col = f"value_{index}"
    available = col("supply")
    categories = checkpoint(
        cells.groupBy(category_col, f"stated_{index}").agg(
            F.sum("tokens").alias("supply")
        )
    )
    weight = col(f"stated_{index}") * available**margin.exponent

    def compute_totals(scale: float) -> tuple[float, float]:
        is_saturated = (available <= scale * weight).cast("double")
        return categories.agg(
            F.sum(available * is_saturated), F.sum(weight * (1 - is_saturated))
        ).first()

    target = least(available, _solve_tokens_per_weight(budget, compute_totals) * weight)
    return categories.select(category_col, target.alias(f"goal_{index}"))
