"""Column expressions for probabilities, predictions and confusion-matrix metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnan, when

from tabscore.functions.numbers import safe_divide

# Model families in the blend, in the order their scores are summed.
MODELS = ("dt", "lr", "gbm")

# Round blended scores so floating-point error cannot break a tie or flip a threshold comparison.
BLEND_DECIMALS = 12


def score_column(model: str) -> str:
    """Return the name of a model's column in a wide score table."""
    return f"prob_{model}"


def weight_column_name(model: str) -> str:
    """Return the name of a model's blend weight column."""
    return f"w_{model}"


def is_probability(score: Column) -> Column:
    """Return whether a score is in [0, 1]. False for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def decide(score: Column, threshold: Column | float) -> Column:
    """Return 1 if ``score >= threshold``, otherwise 0; null if the score is null or NaN."""
    return when(~isnan(score), (score >= threshold).cast("int"))


def blended_score(weights: Mapping[str, Column | float]) -> Column:
    """Compute the weighted sum of the model columns in a wide score table."""
    terms = [col(score_column(model)) * weight for model, weight in weights.items()]
    return F.round(reduce(add, terms), BLEND_DECIMALS)


def precision() -> Column:
    """Compute precision from the columns ``tp`` and ``fp``; 0 when undefined."""
    return safe_divide(col("tp"), col("tp") + col("fp")).alias("precision")


def recall() -> Column:
    """Compute recall from the columns ``tp`` and ``fn``; 0 when undefined."""
    return safe_divide(col("tp"), col("tp") + col("fn")).alias("recall")


def f1() -> Column:
    """Compute F1 from the columns ``tp``, ``fp`` and ``fn``; 0 when undefined."""
    return safe_divide(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn")).alias("f1")


def accuracy() -> Column:
    """Compute accuracy from the columns ``tp``, ``fp``, ``fn`` and ``tn``."""
    correct = col("tp") + col("tn")
    return safe_divide(correct, correct + col("fp") + col("fn")).alias("accuracy")
