"""Streaming model quality metrics computed from validation results.

Rows may be duplicated and arbitrarily late, so deduplication keeps its keys without a watermark.
Aggregation state per model is small: four counters per day, or two per 0.01-wide score bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

from tabscore.functions.scores import accuracy, f1
from tabscore.operators.decisions import best_threshold, confusion_counts, cutoff_counts
from tabscore.operators.deliveries import (
    clean_validation_predictions,
    clean_validation_scores,
)
from tabscore.streaming.sinks import StreamOutput

SECONDS_PER_DAY = 86_400


def track_daily_confusion(predictions_df: DataFrame, output: StreamOutput) -> DataFrame:
    """Maintain confusion counts, accuracy and F1 per model and UTC day."""
    epoch_day = floor(unix_seconds("scored_at") / SECONDS_PER_DAY).cast("int")
    cleaned_df = clean_validation_predictions(
        predictions_df, date_from_unix_date(epoch_day).alias("day")
    )
    counts_df = confusion_counts(cleaned_df, ["model", "day"])
    return output.keep_summary(counts_df, lambda df: df.select("*", accuracy(), f1()))


def track_best_threshold(predictions_df: DataFrame, output: StreamOutput) -> DataFrame:
    """Track the threshold with the best F1 for each model, over all scores received so far."""
    counts_df = cutoff_counts(clean_validation_scores(predictions_df), ["model"])
    return output.keep_summary(counts_df, lambda df: best_threshold(df, ["model"]))
