"""Fill the raw template files of multiple folders, which may have different column layouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, min_by, size, when, xxhash64

from tabscore.cluster import checkpoint, run_concurrently
from tabscore.functions.labels import decode_label
from tabscore.functions.scores import decide, is_probability
from tabscore.models.logistic import score_linear
from tabscore.models.trees import Forest, with_leaf_predictions
from tabscore.operators.decisions import DEFAULT_THRESHOLD
from tabscore.operators.features import Features, with_boosting_features
from tabscore.sources import raw_results
from tabscore.sources.csv_io import write_csv
from tabscore.sources.encodings import UTF_8
from tabscore.sources.raw_census import (
    filled_fields,
    typed_features,
    with_features,
    with_placeholders,
)
from tabscore.sources.raw_files import TEMPLATE_FILE, RawFiles, write_per_folder
from tabscore.sources.versions import VersionedFolder


def write_templates(templates: RawFiles, filled_df: DataFrame, output_dir: str) -> None:
    """Write templates filled with ``prediction`` and ``score``, and report unscored records."""
    records = filled_df.withColumn(
        "fields", filled_fields(col("prediction"), col("score"))
    )
    headers = templates.accepted_files()
    write_per_folder(headers, records, f"{output_dir}/filled_templates", in_place=True)
    unscored_df = filled_df.filter(col("score").isNull()).select("folder_id", "row_no")
    write_csv(unscored_df, f"{output_dir}/report/unscored_records")


def join_predictions(templates: RawFiles, predictions: DataFrame) -> DataFrame:
    """Left join ``prediction`` and ``score`` to templates by folder and row number (``id``)."""
    keyed_df = predictions.select(
        "folder_id", col("id").alias("row_no"), "prediction", "score"
    )
    return checkpoint(
        templates.records().join(keyed_df, ["folder_id", "row_no"], "left")
    )


def fill_templates(
    files: DataFrame, output: VersionedFolder, model: str = "gbm"
) -> DataFrame:
    """Fill each folder's template with one model's scores and its predictions at threshold 0.5."""
    raw = RawFiles.parse(files, [TEMPLATE_FILE, f"test_prediction_{model}.csv"])
    templates = with_placeholders(raw.named(TEMPLATE_FILE))
    model_results = raw_results.template_predictions(raw)
    first_score = min_by("probability", "row_no")
    predictions = (
        model_results.rows.groupBy("folder_id", "id")
        .agg(when(is_probability(first_score), first_score).alias("score"))
        .withColumn("prediction", decode_label(decide(col("score"), DEFAULT_THRESHOLD)))
    )
    filled_df = join_predictions(templates, predictions)
    quarantine_df = templates.quarantine().unionByName(model_results.quarantine)
    with output.publish() as output_dir:
        run_concurrently(
            files.sparkSession,
            lambda: write_templates(templates, filled_df, output_dir),
            lambda: quarantine_df.write.parquet(f"{output_dir}/quarantine"),
        )
    return filled_df.select(
        "folder_id",
        "row_no",
        element_at("header", col("label_at")).alias("label_column"),
        element_at("header", col("score_at")).alias("score_column"),
        "prediction",
        "score",
    )


def score_templates(
    files: DataFrame, terms: DataFrame, features: Features, output: VersionedFolder
) -> DataFrame:
    """Score templates with a logistic model, fill their last two columns and write as UTF-8."""
    templates = with_features(
        RawFiles.parse(files, [TEMPLATE_FILE]), features
    ).with_layout(
        label_at=size("header") - 1, score_at=size("header"), encoding=lit(UTF_8)
    )
    template_cols = [
        "folder_id",
        "row_no",
        "header",
        "fields",
        "label_at",
        "score_at",
        "encoding",
    ]
    typed_df = templates.records().select(
        *template_cols,
        xxhash64("folder_id", "row_no").alias("id"),
        *typed_features(features),
    )
    prediction = decode_label((col("log_odds") > 0).cast("int")).alias("prediction")
    scored_df = score_linear(checkpoint(typed_df), terms).withColumnRenamed(
        "probability", "score"
    )
    filled_df = checkpoint(scored_df.select(*template_cols, "score", prediction))
    with output.publish() as output_dir:
        run_concurrently(
            files.sparkSession,
            lambda: write_templates(templates, filled_df, output_dir),
            lambda: templates.quarantine().write.parquet(f"{output_dir}/quarantine"),
        )
    return filled_df.select(
        "folder_id", "row_no", col("score").alias("probability"), "prediction"
    )


def score_with_trees(
    files: DataFrame,
    tree: DataFrame,
    forest: Forest,
    features: Features,
    output: VersionedFolder,
) -> DataFrame:
    """Write each folder's test predictions from a decision tree and a boosted model.

    Features missing from a template default to 0 if numeric, or to level ``0`` if categorical.
    """
    templates = with_features(RawFiles.parse(files, [TEMPLATE_FILE]), features)
    keys = ["folder_id", "row_no"]
    feature_cols = typed_features(features, absent="0")
    typed_df = checkpoint(
        templates.records().select(*keys, xxhash64(*keys).alias("id"), *feature_cols)
    )
    tree_scores = with_leaf_predictions(typed_df, tree).withColumnRenamed(
        "probability", "dt"
    )
    scores = checkpoint(
        forest.score(with_boosting_features(tree_scores), *keys, "dt")
        .withColumnRenamed("probability", "gbm")
        .unpivot(keys, ["dt", "gbm"], "model", "probability")
        .withColumn("prediction", decide(col("probability"), DEFAULT_THRESHOLD))
    )

    def write_predictions(model: str) -> None:
        model_scores = scores.filter(col("model") == model)
        raw_results.write_folder_predictions(
            model_scores, model, f"{output_dir}/test_prediction_{model}"
        )

    with output.publish() as output_dir:
        run_concurrently(
            files.sparkSession,
            *[partial(write_predictions, model) for model in ("dt", "gbm")],
            lambda: templates.quarantine().write.parquet(f"{output_dir}/quarantine"),
        )
    return scores.select("folder_id", "model", "row_no", "probability", "prediction")
