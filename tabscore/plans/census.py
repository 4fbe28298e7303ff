"""Census table loaders shared by multiple queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabscore.cluster import spread
from tabscore.functions.labels import is_binary, parse_label_strict
from tabscore.models.trees import Forest
from tabscore.operators.blending import Blend
from tabscore.operators.deliveries import (
    filter_valid_scores,
    pivot_scores,
    clean_validation_scores,
)
from tabscore.operators.features import (
    TREE_EXCLUDED_FEATURES,
    boosting_features,
    with_boosting_features,
)
from tabscore.sources.tables import CENSUS_FEATURES, read_table

TREE_FEATURES = CENSUS_FEATURES.without(TREE_EXCLUDED_FEATURES)
BOOSTING_FEATURES = boosting_features(CENSUS_FEATURES)

# Used when no blend has been tuned.
DEFAULT_BLEND = Blend({"dt": 0.1, "lr": 0.4, "gbm": 0.5}, threshold=0.39)


def load_labelled_rows(
    spark: SparkSession,
    data_dir: str,
    label_parser: Callable[[Column], Column] = parse_label_strict,
) -> DataFrame:
    """Load the census records whose ``label``, as parsed by ``label_parser``, is 0 or 1."""
    train_df = read_table(spark, data_dir, "census_train").withColumn(
        "label", label_parser(col("y"))
    )
    return train_df.filter(is_binary(col("label")))


def load_combined_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and template records, returning ``dataset``, ``id``, ``y`` and features."""
    columns = ["id", *CENSUS_FEATURES.names]
    train_df = read_table(spark, data_dir, "census_train").select(*columns, "y")
    template_df = read_table(spark, data_dir, "census_submit").select(*columns)
    return train_df.withColumn("dataset", lit("train")).unionByName(
        template_df.withColumn("dataset", lit("submit")), allowMissingColumns=True
    )


def load_boosting_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the template, partition it across the cores and add the boosting features."""
    return with_boosting_features(spread(read_table(spark, data_dir, "census_submit")))


def load_stored_nodes(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Load the tree nodes of a stored model (``dt`` or ``gbm``)."""
    return read_table(spark, data_dir, "tree_nodes").filter(col("model") == model)


def load_stored_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the stored gradient boosting model."""
    return Forest.from_table(load_stored_nodes(spark, data_dir, "gbm"))


def load_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each model's validation scores, dropping invalid and duplicate rows."""
    return clean_validation_scores(read_table(spark, data_dir, "valid_predictions"))


def load_joined_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pivoted validation scores for ids with a true label and three valid scores."""
    return filter_valid_scores(
        pivot_scores(read_table(spark, data_dir, "valid_predictions"))
    )


def load_latest_template_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each model's latest score for the template ids scored by all three models."""
    predictions_df = read_table(spark, data_dir, "test_predictions")
    return pivot_scores(predictions_df, recency=col("scored_at"))
