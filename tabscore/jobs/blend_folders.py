"""Blend model scores for many folders of raw files, treating each as an independent dataset.

All folders are processed in the same Spark stages, grouped by ``folder_id``, rather than in a loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from tabscore.cluster import checkpoint, run_concurrently
from tabscore.functions.labels import decode_label
from tabscore.functions.scores import MODELS, decide, weight_column_name
from tabscore.jobs.templates import join_predictions, write_templates
from tabscore.operators.blending import (
    holdout_metrics,
    blend_with_row_weights,
    split_tune_eval,
    tune_blends,
)
from tabscore.operators.deliveries import filter_valid_scores, pivot_scores
from tabscore.operators.importance import blend_importances
from tabscore.operators.skew import broadcast_or_salted_join
from tabscore.sources import raw_results
from tabscore.sources.csv_io import write_csv
from tabscore.sources.encodings import UTF_8
from tabscore.sources.raw_census import with_placeholders
from tabscore.sources.raw_files import TEMPLATE_FILE, RawFiles, write_per_folder
from tabscore.sources.results import write_importances
from tabscore.sources.versions import VersionedFolder

FOLDER_KEY = ["folder_id"]


def blend_folders(files_df: DataFrame, output: VersionedFolder) -> DataFrame:
    """Blend each folder's scores and return one row per folder with its ``status`` and metrics.

    A folder needs at least one tuning row scored by all three models. Folders without one are
    still reported, and their templates are written without scores.
    """
    prediction_files = [
        *raw_results.VALID_PREDICTION_FILES,
        *raw_results.TEST_PREDICTION_FILES,
    ]
    raw = RawFiles.parse(
        files_df, [TEMPLATE_FILE, *prediction_files, *raw_results.IMPORTANCE_FILES]
    )
    valid = raw_results.valid_predictions(raw)
    submit = raw_results.template_predictions(raw)
    importances = raw_results.importances(raw)
    templates = with_placeholders(raw.named(TEMPLATE_FILE))

    tune_eval_df = split_tune_eval(_join_model_scores(valid.rows), FOLDER_KEY)
    blends_df = checkpoint(tune_blends(tune_eval_df, FOLDER_KEY))
    predictions_df, metrics_df = run_concurrently(
        files_df.sparkSession,
        lambda: _apply_blends(_join_model_scores(submit.rows), blends_df),
        lambda: holdout_metrics(_apply_blends(tune_eval_df, blends_df), FOLDER_KEY),
    )
    summary_df = checkpoint(
        _build_folder_summary(files_df, blends_df, metrics_df, predictions_df)
    )
    blended_importances_df = blend_importances(importances.rows, blends_df, FOLDER_KEY)
    quarantine_dfs = [
        templates.quarantine(),
        valid.quarantine,
        submit.quarantine,
        importances.quarantine,
    ]

    with output.publish() as output_dir:
        run_concurrently(
            files_df.sparkSession,
            lambda: write_templates(
                templates, join_predictions(templates, predictions_df), output_dir
            ),
            lambda: _write_submissions(
                blends_df, predictions_df, f"{output_dir}/submissions"
            ),
            lambda: write_importances(
                blended_importances_df,
                f"{output_dir}/feature_importance_blend",
                FOLDER_KEY,
            ),
            lambda: reduce(DataFrame.unionByName, quarantine_dfs).write.parquet(
                f"{output_dir}/quarantine"
            ),
            lambda: write_csv(
                summary_df.orderBy("folder_id"), f"{output_dir}/report/folders"
            ),
        )
    return summary_df


def _join_model_scores(scores_df: DataFrame) -> DataFrame:
    """Pivot each folder's scores by model and drop invalid rows. Duplicate ids keep the first row."""
    keyed_df = checkpoint(scores_df).filter(col("id").isNotNull())
    return filter_valid_scores(
        pivot_scores(keyed_df, keys=["folder_id", "id"], recency=-col("row_no"))
    )


def _apply_blends(scores_df: DataFrame, blends_df: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction`` using each folder's blend weights and threshold."""
    blended_df = broadcast_or_salted_join(
        scores_df, blends_df, FOLDER_KEY, salt_by="id"
    ).withColumn("score", blend_with_row_weights())
    prediction = decode_label(decide(col("score"), col("threshold")))
    return checkpoint(blended_df.withColumn("prediction", prediction))


def _write_submissions(
    blends_df: DataFrame, predictions_df: DataFrame, path: str
) -> None:
    encoding = lit(UTF_8).alias("encoding")
    headers_df = blends_df.select(
        "folder_id", encoding, lit(["prediction", "score"]).alias("header")
    )
    fields = array("prediction", col("score").cast("string")).alias("fields")
    records_df = predictions_df.select(
        "folder_id", encoding, col("id").alias("row_no"), fields
    )
    write_per_folder(headers_df, records_df, path, in_place=True)


def _build_folder_summary(
    files_df: DataFrame,
    blends_df: DataFrame,
    metrics_df: DataFrame,
    predictions_df: DataFrame,
) -> DataFrame:
    counts_df = predictions_df.groupBy("folder_id").agg(count("*").alias("n_submitted"))
    status = (
        when(col("threshold").isNull(), "too few validation scores")
        .when(col("n_submitted").isNull(), "no template scores")
        .otherwise("blended")
    )
    return (
        files_df.select("folder_id")
        .distinct()
        .join(blends_df, "folder_id", "left")
        .join(metrics_df, "folder_id", "left")
        .join(counts_df, "folder_id", "left")
        .select(
            "folder_id",
            status.alias("status"),
            *map(weight_column_name, MODELS),
            "threshold",
            *metrics_df.drop("folder_id").columns,
            coalesce("n_submitted", lit(0)).alias("n_submitted"),
        )
    )
