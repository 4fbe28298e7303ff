"""Evaluation metrics for the models' validation scores and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.cluster import checkpoint
from tabscore.functions import scores
from tabscore.operators import decisions, roc
from tabscore.operators.deliveries import clean_validation_predictions
from tabscore.plans.census import load_validation_scores
from tabscore.sources.tables import read_table

MODEL = ["model"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return roc.roc_auc(load_validation_scores(spark, data_dir), MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to three decimal places without ranking the rows."""
    return roc.approx_roc_auc(load_validation_scores(spark, data_dir), MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corner points of each model's ROC curve."""
    return roc.roc_curve(load_validation_scores(spark, data_dir), MODEL)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points for plotting."""
    return roc.approx_roc_curve(load_validation_scores(spark, data_dir), MODEL)


def _prediction_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = clean_validation_predictions(
        read_table(spark, data_dir, "valid_predictions")
    )
    return decisions.confusion_counts(predictions_df, MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's stored predictions by true and predicted class."""
    return decisions.confusion_matrix(
        _prediction_confusion_counts(spark, data_dir), MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each model's stored predictions."""
    return decisions.classification_report(
        _prediction_confusion_counts(spark, data_dir), MODEL
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each model's stored predictions."""
    return _prediction_confusion_counts(spark, data_dir).select(
        "model", scores.accuracy()
    )


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive-class F1 score of each model's stored predictions."""
    return _prediction_confusion_counts(spark, data_dir).select("model", scores.f1())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at every threshold from 0.10 to 0.89."""
    counts_df = decisions.cutoff_counts(load_validation_scores(spark, data_dir), MODEL)
    return decisions.threshold_sweep(counts_df, MODEL)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold that maximises F1 for each model."""
    counts_df = decisions.cutoff_counts(load_validation_scores(spark, data_dir), MODEL)
    return decisions.best_threshold(counts_df, MODEL)


def district_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and the best threshold per model and district, tolerating skewed district sizes."""
    group_cols = ["model", "district_id"]
    districts_df = (
        read_table(spark, data_dir, "census_train").select("id", "district_id").dropna()
    )
    scores_df = checkpoint(
        load_validation_scores(spark, data_dir).join(districts_df, "id").drop("id")
    )
    thresholds_df = decisions.best_threshold(
        decisions.cutoff_counts(scores_df, group_cols), group_cols
    )
    metric_cols = ["n_rows", "n_positive", "auc", "threshold", "f1"]
    return (
        roc.roc_auc(scores_df, group_cols)
        .join(thresholds_df, group_cols)
        .select(*group_cols, *metric_cols)
    )
