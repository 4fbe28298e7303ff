"""Queries that export model scores. Each query reads its output back and returns it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabscore import storage
from tabscore.cluster import checkpoint, run_concurrently
from tabscore.functions.labels import decode_label
from tabscore.functions.numbers import nan_to_null
from tabscore.functions.scores import MODELS, decide, is_probability
from tabscore.jobs.reports import first_rows, write_report
from tabscore.operators.decisions import (
    DEFAULT_THRESHOLD,
    best_threshold,
    cutoff_counts,
)
from tabscore.operators.deliveries import filter_valid_scores, get_latest_scores
from tabscore.plans.census import (
    DEFAULT_BLEND,
    load_latest_template_scores,
    load_validation_scores,
)
from tabscore.sources import results
from tabscore.sources.csv_io import read_csv, read_csv_in_order
from tabscore.sources.encodings import SHIFT_JIS
from tabscore.sources.inputs import read_template
from tabscore.sources.keyed_table import KeyedTable
from tabscore.sources.tables import SCHEMAS, read_table, table_path
from tabscore.sources.versions import (
    VersionedFolder,
    resolve_output_folder,
    resolve_resumable_path,
)

UPSERT_BATCHES = 3


def _model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_validation_scores(spark, data_dir).filter(col("model").isin(*MODELS))


def _valid_latest_scores(spark: SparkSession, data_dir: str, *models: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "test_predictions").filter(
        col("model").isin(*models)
    )
    return get_latest_scores(predictions_df).filter(is_probability(col("probability")))


def _publish_predictions(
    scores_df: DataFrame, tuning_df: DataFrame, split_name: str, output: str | None
) -> DataFrame:
    """Write each model's predictions for ``scores_df``, using its best threshold on ``tuning_df``."""
    spark = scores_df.sparkSession
    thresholds_df = best_threshold(cutoff_counts(tuning_df, ["model"]), ["model"])
    thresholds = dict(thresholds_df.select("model", "threshold").collect())

    def write_and_read_back(model: str) -> DataFrame:
        prediction = decide(
            col("probability"), thresholds.get(model, DEFAULT_THRESHOLD)
        )
        model_df = (
            scores_df.filter(col("model") == model)
            .drop("model")
            .withColumn("prediction", prediction)
        )
        path = f"{folder}/{split_name}_prediction_{model}"
        results.write_predictions(model_df, model, path)
        return read_csv(spark, path, model_df.schema).select(
            lit(model).alias("model"), "*"
        )

    with resolve_output_folder(
        spark, output, f"{split_name}-predictions"
    ).publish() as folder:
        written_dfs = run_concurrently(
            spark, *[partial(write_and_read_back, model) for model in MODELS]
        )
    return reduce(DataFrame.unionByName, written_dfs)


def write_valid_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's validation predictions at its tuned threshold, in the blend's input format."""
    scores_df = checkpoint(_model_scores(spark, data_dir))
    return _publish_predictions(scores_df, scores_df, "valid", output)


def write_test_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's latest template scores, with predictions at its validation-tuned threshold."""
    scores_df = checkpoint(_valid_latest_scores(spark, data_dir, *MODELS))
    return _publish_predictions(
        scores_df, _model_scores(spark, data_dir), "test", output
    )


def write_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the default blend's predictions and scores sorted by id, omitting the id column."""
    blended_df = DEFAULT_BLEND.apply(
        filter_valid_scores(load_latest_template_scores(spark, data_dir))
    )
    predictions_df = checkpoint(blended_df.select("id", "prediction", "score"))
    with resolve_output_folder(spark, output, "submission").publish() as folder:
        run_concurrently(
            spark,
            lambda: results.write_submission(predictions_df, f"{folder}/submission"),
            lambda: write_report(
                first_rows(predictions_df).drop("id"), folder, "first_rows"
            ),
        )
    return read_csv_in_order(
        spark, f"{folder}/submission", predictions_df.drop("id").schema
    )


def write_filled_template(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the template in Shift-JIS, filled with the boosted model's latest scores."""
    scores_df = _valid_latest_scores(spark, data_dir, "gbm").withColumnRenamed(
        "probability", "score"
    )
    prediction = decode_label(decide(col("score"), DEFAULT_THRESHOLD))
    template = read_template(spark, table_path(data_dir, "census_submit"))
    with resolve_output_folder(spark, output, "filled-template").publish() as folder:
        results.write_filled_template(
            template, scores_df.withColumn("prediction", prediction), folder
        )
    schema = read_table(spark, data_dir, "census_submit").drop("id").schema
    written_df = read_csv_in_order(
        spark, f"{folder}/filled_template", schema, SHIFT_JIS
    )
    return written_df.replace("", None)


def upsert_test_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the template scores in batches, keeping the latest record for each id and model.

    Batch ids are derived from a fingerprint of the input files, so a restarted run skips completed
    batches and changed input is merged again.
    """
    folder = VersionedFolder(
        spark, resolve_resumable_path(spark, output, "current-scores")
    )
    table = KeyedTable(
        folder, SCHEMAS["test_predictions"], ["id", "model"], "scored_at"
    )
    predictions_df = read_table(spark, data_dir, "test_predictions")
    fingerprint = storage.compute_path_fingerprint(
        spark, table_path(data_dir, "test_predictions")
    )
    cleaned_df = predictions_df.withColumn(
        "probability", nan_to_null(col("probability"))
    )
    table.merge_in_batches(cleaned_df, fingerprint, UPSERT_BATCHES)
    return table.read()
