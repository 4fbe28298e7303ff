"""Clean and join model scores delivered as long-format ``(id, model, ...)`` rows.

Deliveries contain duplicates, and a template id may be rescored later. The models' tables are joined
by one aggregation on ``id``, which needs a single shuffle and avoids join fan-out from duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tabscore.functions.labels import is_binary
from tabscore.functions.numbers import nan_to_null
from tabscore.functions.scores import MODELS, is_probability, score_column


def clean_validation_scores(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated validation rows with a binary label and a valid probability."""
    is_valid = is_binary(col("actual")) & is_probability(col("probability"))
    return (
        deliveries.filter(is_valid)
        .select("model", "id", "actual", "probability")
        .distinct()
    )


def clean_validation_predictions(
    deliveries: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return deduplicated validation rows with a binary label and a binary prediction."""
    is_valid = is_binary(col("actual")) & is_binary(col("prediction"))
    columns = ["model", "id", "actual", "prediction", *extra_cols]
    return deliveries.filter(is_valid).select(*columns).distinct()


def get_latest_scores(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``probability`` per model and id, even if that score is invalid."""
    latest_score = nan_to_null(max_by("probability", "scored_at"))
    return deliveries.groupBy("model", "id").agg(latest_score.alias("probability"))


def _value_for_model(model: str, value: Column) -> Column:
    return when(col("model") == model, value)


def pivot_scores(
    deliveries: DataFrame,
    models: Sequence[str] = MODELS,
    keys: Sequence[str] = ("id",),
    recency: Column | None = None,
) -> DataFrame:
    """Pivot scores into ``prob_<model>`` columns, with one row per key that all ``models`` scored.

    For each model and key, the row with the greatest ``recency`` is used. Without ``recency``, the
    rows are assumed to be exact duplicates. ``actual``, if present, comes from the first model.
    """
    order_key = lit(0) if recency is None else recency

    def latest_value(model: str, name: str) -> Column:
        return max_by(name, _value_for_model(model, order_key))

    label_cols = (
        [latest_value(models[0], "actual").alias("actual")]
        if "actual" in deliveries.columns
        else []
    )
    score_cols = [
        nan_to_null(latest_value(name, "probability")).alias(score_column(name))
        for name in models
    ]
    has_all_models = reduce(and_, [bool_or(col("model") == model) for model in models])
    return (
        deliveries.filter(col("model").isin(*models))
        .groupBy(*keys)
        .agg(*label_cols, *score_cols, has_all_models.alias("complete"))
        .filter("complete")
        .drop("complete")
    )


def all_scores_valid(models: Sequence[str] = MODELS) -> Column:
    """Return whether every model's column in a wide score table holds a valid probability."""
    return reduce(and_, [is_probability(col(score_column(model))) for model in models])


def filter_valid_scores(scores: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Filter a wide score table to rows whose scores and label (if present) are all valid."""
    valid_df = scores.filter(all_scores_valid(models))
    return (
        valid_df.filter(is_binary(col("actual")))
        if "actual" in scores.columns
        else valid_df
    )


def audit_predictions(
    deliveries: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return one ``(id, model, problem)`` row for each failed data quality check.

    An inner join would hide these problems: a model is ``absent`` or ``repeated`` for an id, has a
    ``bad_score`` or a ``bad_label``, or has a ``label_conflict`` with the first model.
    """
    has_label = "actual" in deliveries.columns
    actual = col("actual") if has_label else lit(0)

    def summarise_model(model: str) -> Column:
        return struct(
            lit(model).alias("model"),
            count_if(col("model") == model).alias("n_rows"),
            bool_and(_value_for_model(model, is_probability(col("probability")))).alias(
                "sound"
            ),
            F.max(_value_for_model(model, when(is_binary(actual), actual))).alias(
                "label"
            ),
        )

    checks = {
        "absent": col("n_rows") == 0,
        "repeated": col("n_rows") > 1,
        "bad_score": ~col("sound"),
        "bad_label": (col("n_rows") > 0) & col("label").isNull(),
        "label_conflict": col("label") != col("first_label"),
    }
    failed_checks = array(
        *[when(condition, name) for name, condition in checks.items()]
    )
    return (
        deliveries.filter(col("model").isin(*models))
        .groupBy("id")
        .agg(array(*map(summarise_model, models)).alias("models"))
        .select("id", col("models")[0]["label"].alias("first_label"), inline("models"))
        .select("id", "model", explode(failed_checks).alias("problem"))
        .filter(col("problem").isNotNull())
    )


def score_correlation(scores: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Compute the Pearson correlation of each ordered model pair, over ids with both scores valid.

    The result is null for a constant score, where the built-in ``corr`` would raise.
    """

    def correlate(model_a: str, model_b: str) -> Column:
        left, right = (col(score_column(model)) for model in sorted((model_a, model_b)))
        both_valid = is_probability(left) & is_probability(right)
        x = when(both_valid, left)
        y = when(both_valid, right)
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return struct(
            lit(model_a).alias("model_a"),
            lit(model_b).alias("model_b"),
            count(x).alias("n_rows"),
            when(has_variance, 1.0 if model_a == model_b else pearson).alias(
                "correlation"
            ),
        )

    pairs = array(
        *[correlate(model_a, model_b) for model_a in models for model_b in models]
    )
    return scores.agg(pairs.alias("pairs")).select(inline("pairs"))
