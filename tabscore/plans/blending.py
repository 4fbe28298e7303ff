"""Queries that join, compare and blend the three models' scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from tabscore.cluster import checkpoint, create_local_df
from tabscore.functions import labels
from tabscore.functions.scores import decide
from tabscore.operators import blending, deliveries
from tabscore.operators.roc import roc_points, trapezoid_area
from tabscore.plans.census import (
    DEFAULT_BLEND,
    load_latest_template_scores,
    load_joined_validation_scores,
)
from tabscore.sources.tables import read_table


def join_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot validation scores to one column per model, taking the true label from the ``dt`` rows."""
    return deliveries.pivot_scores(read_table(spark, data_dir, "valid_predictions"))


def join_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest template scores to one column per model."""
    return load_latest_template_scores(spark, data_dir)


def score_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, invalid or conflicting validation records by id and model."""
    return deliveries.audit_predictions(
        read_table(spark, data_dir, "valid_predictions")
    )


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the three models' validation scores."""
    return deliveries.score_correlation(join_valid_scores(spark, data_dir))


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default blend's score for each validation id scored by all three models."""
    blended_df = DEFAULT_BLEND.apply(load_joined_validation_scores(spark, data_dir))
    return blended_df.select("id", "actual", "score")


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 0/1 prediction to the blended validation scores using the default blend's threshold."""
    prediction = decide(col("score"), DEFAULT_BLEND.threshold)
    return blend_scores(spark, data_dir).withColumn("prediction", prediction)


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latest template prediction for each model and id to ``yes`` or ``no``."""
    latest_label = labels.decode_label(max_by("prediction", "scored_at")).alias("label")
    return (
        read_table(spark, data_dir, "test_predictions")
        .groupBy("model", "id")
        .agg(latest_label)
    )


def curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the default blend's ROC curve using the trapezoidal rule."""
    scores_df = checkpoint(blend_scores(spark, data_dir))
    area_df = trapezoid_area(roc_points(scores_df, score="score"), "fpr", "tpr")
    return area_df.select(lit(scores_df.count()).cast("bigint").alias("n_rows"), "area")


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC for all 231 weight combinations of the three models."""
    return blending.WeightSearch(load_joined_validation_scores(spark, data_dir)).table()


def approx_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blend weights with an AUC within 0.001 of the best, using counts instead of ranks."""
    search = blending.WeightSearch(load_joined_validation_scores(spark, data_dir))
    weight_steps, auc = search.nearly_best()
    schema = "n_rows bigint, k_dt int, k_lr int, k_gbm int, auc double"
    return create_local_df(spark, [(search.n_rows, *weight_steps, auc)], schema)


def blend_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the blend on half of the validation scores and evaluate it on the other half."""
    split_df = blending.split_tune_eval(load_joined_validation_scores(spark, data_dir))
    return blending.holdout_report(split_df, blending.tune_blend(split_df))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models and their tuned blend on the same holdout set."""
    split_df = blending.split_tune_eval(load_joined_validation_scores(spark, data_dir))
    return blending.compare_models(split_df, blending.tune_blend(split_df))
