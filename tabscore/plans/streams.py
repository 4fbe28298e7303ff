"""Backfills of the streaming jobs from stored tables. Each query returns the job's output table.

Rerunning a job with the same ``output`` resumes after its last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.plans.census import DEFAULT_BLEND, load_stored_forest
from tabscore.sources.versions import resolve_resumable_path
from tabscore.streaming.inbox import replay_table
from tabscore.streaming.monitoring import track_best_threshold, track_daily_confusion
from tabscore.streaming.scoring import blend_score_stream, score_stream
from tabscore.streaming.sinks import StreamOutput


def _replay(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> tuple[DataFrame, StreamOutput]:
    root = resolve_resumable_path(spark, output, "stream")
    return replay_table(spark, data_dir, table, f"{root}/replay"), StreamOutput(
        spark, root
    )


def stream_score_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of template rows with the stored boosted model."""
    stream_df, sink = _replay(spark, data_dir, "census_submit", output)
    return score_stream(stream_df, load_stored_forest(spark, data_dir), sink)


def stream_blend_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend out-of-order template scores, updating predictions as newer scores arrive."""
    stream_df, sink = _replay(spark, data_dir, "test_predictions", output)
    return blend_score_stream(stream_df, DEFAULT_BLEND, sink)


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily confusion matrix as validation predictions arrive."""
    return track_daily_confusion(*_replay(spark, data_dir, "valid_predictions", output))


def stream_best_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's best decision threshold as validation scores arrive."""
    return track_best_threshold(*_replay(spark, data_dir, "valid_predictions", output))
