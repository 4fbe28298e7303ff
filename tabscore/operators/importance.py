"""Roll up, normalise, rank and blend feature importances across many groups.

An importance list is the set of ``(feature, importance)`` rows with the same ``group_cols`` values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    rank,
    row_number,
    try_divide,
    when,
)

from tabscore.cluster import checkpoint
from tabscore.functions.literals import map_lookup
from tabscore.functions.numbers import finite_or_null
from tabscore.functions.scores import MODELS, weight_column_name
from tabscore.operators.features import Features
from tabscore.operators.ordering import number_rows
from tabscore.operators.skew import salted_join, with_group_sums

# Maps importance origins to models in priority order: a model's first available origin is used.
ORIGIN_TO_MODEL = {"dt": "dt", "lr": "lr", "gbm_tuned": "gbm", "gbm_basic": "gbm"}

TOP_COEFFICIENTS = 5
TOP_IMPORTANCES = 20


def model_for_origin(origin: Column) -> Column:
    """Look up the model for an origin, returning null if the origin is unknown."""
    return map_lookup(origin, ORIGIN_TO_MODEL)


def select_preferred_origins(
    origins: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Given one row per group and ``origin``, add ``model`` and keep its highest-priority origin."""
    priority = array_position(lit(list(ORIGIN_TO_MODEL)), col("origin"))
    return (
        origins.withColumn("model", model_for_origin(col("origin")))
        .filter(col("model").isNotNull())
        .withColumn(
            "_choice",
            rank().over(Window.partitionBy(*group_cols, "model").orderBy(priority)),
        )
        .filter(col("_choice") == 1)
        .drop("_choice")
    )


def source_column(term: Column, features: Features) -> Column:
    """Resolve a term name to its source feature, for weights that were saved without lineage.

    An exact match on a numeric feature takes precedence, then the longest categorical
    ``<feature>_`` prefix. Unmatched terms are returned unchanged.
    """
    source = when(term.isin(list(features.numeric)), term)
    for name in sorted(features.categorical, key=len, reverse=True):
        source = source.when(term.startswith(f"{name}_"), name)
    return source.otherwise(term)


def roll_up(
    terms: DataFrame,
    feature: Column,
    importance: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum the importances of encoded terms into one ``importance`` per source ``feature``."""
    return terms.groupBy(*group_cols, feature.alias("feature")).agg(
        F.sum(importance).alias("importance")
    )


def normalise(importances: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Keep positive importances and add ``importance_norm``, their fraction of the group total."""
    positive_df = checkpoint(importances.filter(finite_or_null(col("importance")) > 0))
    normalised = col("importance") / col("total")
    with_totals = with_group_sums(
        positive_df, group_cols, "feature", total="importance"
    )
    return with_totals.select(*importances.columns, normalised.alias("importance_norm"))


def rank_importances(
    importances: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank_no`` per group by descending importance, breaking ties by feature name."""
    order = [-col("importance"), "feature"]
    numbered = number_rows(checkpoint(importances), order, group_cols, name="rank_no")
    return numbered.withColumn("rank_no", (col("rank_no") + 1).cast("int"))


def top_n_per_group(
    df: DataFrame,
    order_col: str,
    tiebreak_col: str,
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``n`` rows by descending ``order_col``, with their ``rank_no``.

    Ties are broken by ``tiebreak_col``. Spark applies the limit before the shuffle, so each task
    shuffles only a few rows of a large group.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(order_col), tiebreak_col)
    return df.withColumn("rank_no", row_number().over(window)).filter(
        col("rank_no") <= n
    )


def _clean_importances(
    importances: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the importances with null or non-finite values set to 0, and the valid origins.

    An origin is valid if it is its model's preferred origin and its total importance is positive.
    """
    filled = coalesce(finite_or_null(col("importance")), lit(0.0)).alias("importance")
    cleaned_df = checkpoint(
        importances.select(*group_cols, "origin", "feature", filled)
    )
    totals = cleaned_df.groupBy(*group_cols, "origin").agg(
        F.sum("importance").alias("total")
    )
    return cleaned_df, select_preferred_origins(totals, group_cols).filter(
        col("total") > 0
    )


def feature_union(importances: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the distinct features across valid origins, with ``feature_no`` and ``n_models``."""
    cleaned_df, valid_origins = _clean_importances(importances, group_cols)
    feature_counts = (
        salted_join(
            cleaned_df, valid_origins, [*group_cols, "origin"], salt_by="feature"
        )
        .groupBy(*group_cols, "feature")
        .agg(count("*").cast("int").alias("n_models"))
    )
    numbered = number_rows(
        checkpoint(feature_counts), ["feature"], group_cols, name="feature_no"
    )
    return numbered.select(
        *group_cols, "feature", col("feature_no").cast("int"), "n_models"
    )


def blend_importances(
    importances: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str],
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Average the models' normalised importances per group, weighted by the blend weights.

    ``weights`` has one row of ``w_<model>`` for each group. The weights of the models with a valid
    origin are rescaled to sum to 1, or made equal if they sum to 0.
    """
    cleaned_df, valid_origins = _clean_importances(importances, group_cols)
    raw_weight = coalesce(
        *[when(col("model") == name, col(weight_column_name(name))) for name in models]
    )
    weight = greatest(finite_or_null(raw_weight), lit(0.0))
    group_window = Window.partitionBy(*group_cols)
    rescaled = coalesce(
        try_divide(weight, F.sum(weight).over(group_window)),
        1 / count("*").over(group_window),
    )
    origin_weights = valid_origins.join(weights, list(group_cols)).select(
        *group_cols, "origin", "total", rescaled.alias("weight")
    )
    contribution = col("weight") * (col("importance") / col("total"))
    joined = salted_join(
        cleaned_df, origin_weights, [*group_cols, "origin"], salt_by="feature"
    )
    return roll_up(joined, col("feature"), contribution, group_cols)


def blend_with_weights(
    importances: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Apply ``blend_importances`` to the importances of a single run."""
    weight_cols = {
        weight_column_name(model): lit(weight) for model, weight in weights.items()
    }
    weights_df = importances.sparkSession.range(1).withColumns(weight_cols)
    keyed_df = importances.withColumn("id", lit(0))
    return blend_importances(keyed_df, weights_df, ["id"], list(weights)).drop("id")
