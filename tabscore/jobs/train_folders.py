"""Train one logistic regression model per folder of raw files, each with its own schema.

All folders go through the same Spark stages, grouped by ``folder_id``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from tabscore.cluster import checkpoint, run_concurrently
from tabscore.functions.fields import get_field, find_label_position, find_column
from tabscore.functions.labels import decode_label, is_binary, parse_label_lenient
from tabscore.functions.numbers import parse_number
from tabscore.functions.scores import accuracy, decide, f1
from tabscore.jobs.templates import join_predictions, write_templates
from tabscore.models.group_logistic import fit_groups, score_groups
from tabscore.operators.decisions import (
    DEFAULT_THRESHOLD,
    best_threshold,
    classification_report,
    confusion_counts,
    confusion_matrix,
    cutoff_counts,
)
from tabscore.operators.importance import (
    TOP_COEFFICIENTS,
    normalise,
    rank_importances,
    roll_up,
    top_n_per_group,
)
from tabscore.operators.preparation import term_name
from tabscore.operators.roc import roc_auc, roc_points
from tabscore.operators.skew import broadcast_or_salted_join
from tabscore.operators.splits import stratified_split
from tabscore.sources.csv_io import write_csv
from tabscore.sources.encodings import UTF_8
from tabscore.sources.raw_census import column_roles, with_placeholders
from tabscore.sources.raw_files import (
    LABELLED_FILE,
    TEMPLATE_FILE,
    RawFiles,
    write_folder_tables,
)
from tabscore.sources.raw_results import write_folder_predictions
from tabscore.sources.versions import VersionedFolder

FOLDER_KEY = ["folder_id"]


def train_folders(files: DataFrame, output: VersionedFolder) -> DataFrame:
    """Train, evaluate and apply one logistic model per folder, and return all predictions.

    A folder's features are the columns of its labelled file, excluding the label and any ``id``.
    Folders whose training records do not contain both classes are quarantined.
    """
    raw = RawFiles.parse(files, [LABELLED_FILE, TEMPLATE_FILE])
    label = parse_label_lenient(get_field(col("fields"), col("label_at")))
    labelled = raw.named(LABELLED_FILE).with_layout(
        label_at=find_label_position(col("header"))
    )
    features = checkpoint(_get_feature_columns(labelled))
    validated = labelled.rejecting_records(when(~is_binary(label), "no usable label"))

    records = checkpoint(
        _parse_records(validated, features, by_name=False, label=label)
    )
    split_df = checkpoint(stratified_split(records, groups=FOLDER_KEY))
    train_df = split_df.filter(col("subset") == "train")
    has_both_classes = (F.min("label") < F.max("label")).alias("has_both")
    trainable_folders = checkpoint(
        train_df.groupBy(*FOLDER_KEY)
        .agg(has_both_classes)
        .filter("has_both")
        .select(*FOLDER_KEY)
    )
    terms = fit_groups(
        broadcast_or_salted_join(train_df, trainable_folders, FOLDER_KEY, salt_by="id"),
        "folder_id",
    )

    templates = raw.named(TEMPLATE_FILE)
    unlabelled_df = _parse_records(
        templates, features, by_name=True, label=lit(None).cast("int")
    )
    scoring_df = split_df.filter(col("subset") == "valid").unionByName(
        unlabelled_df.withColumn("subset", lit("submit"))
    )
    predictions = _apply_best_thresholds(
        score_groups(scoring_df, terms, "folder_id", "subset", "label")
    )

    untrainable_folders = raw.files().select(*FOLDER_KEY).subtract(trainable_folders)
    quarantine_df = (
        validated.quarantine()
        .unionByName(templates.quarantine())
        .unionByName(
            untrainable_folders.withColumn("reason", lit("untrainable folder")),
            allowMissingColumns=True,
        )
    )
    validation_df, submission_df = (
        predictions.filter(col("dataset") == name) for name in ("valid", "submit")
    )
    with output.publish() as output_dir:
        run_concurrently(
            files.sparkSession,
            lambda: _fill_templates(templates, submission_df, output_dir),
            lambda: _write_coefficients(terms, features, output_dir),
            lambda: _write_evaluation_report(validation_df, output_dir),
            lambda: write_folder_predictions(
                validation_df, "lr", f"{output_dir}/valid_prediction_lr"
            ),
            lambda: write_folder_predictions(
                submission_df.drop("actual"), "lr", f"{output_dir}/test_prediction_lr"
            ),
            lambda: quarantine_df.write.parquet(f"{output_dir}/quarantine"),
        )
    return predictions


def _get_feature_columns(labelled: RawFiles) -> DataFrame:
    """Return ``(folder_id, column_no, column_name, role)`` for each feature column."""
    is_feature = (col("role") != "label") & (col("column_name") != "id")
    return (
        column_roles(labelled)
        .filter(is_feature)
        .join(labelled.files().select("file_id", "folder_id"), "file_id")
        .select("folder_id", "column_no", "column_name", "role")
    )


def _parse_records(
    raw: RawFiles, features: DataFrame, by_name: bool, label: Column
) -> DataFrame:
    """Parse records to ``(folder_id, id, label, numbers, levels)``; invalid numbers become null."""
    feature_list = sort_array(collect_list(struct("column_no", "column_name", "role")))
    folder_features = features.groupBy(*FOLDER_KEY).agg(feature_list.alias("features"))
    chunks = broadcast_or_salted_join(
        raw.chunks, folder_features, FOLDER_KEY, salt_by="first_row_no", how="left"
    )

    def build_position_map(role: str) -> Column:
        def to_map_entry(feature: Column) -> Column:
            header_position = find_column(col("header"), feature["column_name"])
            return struct(
                feature["column_no"],
                header_position if by_name else feature["column_no"] + 1,
            )

        role_features = F.filter(
            coalesce("features", array()), lambda feature: feature["role"] == role
        )
        return map_from_entries(transform(role_features, to_map_entry))

    def extract_fields(map_col: str) -> Column:
        return transform_values(
            map_col, lambda _, position: get_field(col("fields"), position)
        )

    return (
        RawFiles(chunks, raw.record_problem)
        .with_layout(
            numbers=build_position_map("numeric"),
            levels=build_position_map("categorical"),
        )
        .records()
        .select(
            "folder_id",
            col("row_no").alias("id"),
            label.alias("label"),
            transform_values(
                extract_fields("numbers"), lambda _, text: parse_number(text)
            ).alias("numbers"),
            extract_fields("levels").alias("levels"),
        )
    )


def _apply_best_thresholds(scored_df: DataFrame) -> DataFrame:
    """Select each folder's best threshold on its validation set and apply it to all its scores."""
    scores = checkpoint(
        scored_df.toDF("folder_id", "row_no", "dataset", "actual", "probability")
    )
    counts = cutoff_counts(scores.filter(col("dataset") == "valid"), FOLDER_KEY)
    thresholds = best_threshold(counts, FOLDER_KEY).select(*FOLDER_KEY, "threshold")
    return broadcast_or_salted_join(
        scores, thresholds, FOLDER_KEY, salt_by="row_no"
    ).select(
        "folder_id",
        "dataset",
        "row_no",
        "actual",
        "probability",
        "threshold",
        decide(col("probability"), col("threshold")).alias("prediction"),
    )


def _fill_templates(
    templates: RawFiles, submission_df: DataFrame, output_dir: str
) -> None:
    predictions = submission_df.select(
        "folder_id",
        col("row_no").alias("id"),
        decode_label(col("prediction")).alias("prediction"),
        col("probability").alias("score"),
    )
    fillable = with_placeholders(templates).with_layout(encoding=lit(UTF_8))
    write_templates(fillable, join_predictions(fillable, predictions), output_dir)


def _write_coefficients(terms: DataFrame, features: DataFrame, output_dir: str) -> None:
    coefficients = broadcast_or_salted_join(
        terms, features, [*FOLDER_KEY, "column_no"], salt_by="level"
    ).select(
        "folder_id",
        "column_name",
        term_name(col("column_name"), col("level")).alias("term"),
        "coefficient",
        F.abs("coefficient").alias("abs_coef"),
    )
    importances = normalise(
        roll_up(coefficients, col("column_name"), col("abs_coef"), FOLDER_KEY),
        FOLDER_KEY,
    )
    ranked_df = rank_importances(importances, FOLDER_KEY).withColumnRenamed(
        "rank_no", "row_no"
    )
    write_folder_tables(ranked_df, f"{output_dir}/feature_importance_lr")
    top_coefficients = top_n_per_group(
        coefficients.drop("column_name"),
        "abs_coef",
        "term",
        TOP_COEFFICIENTS,
        FOLDER_KEY,
    )
    write_csv(top_coefficients, f"{output_dir}/report/largest_coefficients")


def _write_evaluation_report(validation_df: DataFrame, output_dir: str) -> None:
    """Write each folder's AUC, ROC curve and classification metrics at the default threshold."""
    predictions = validation_df.withColumn(
        "prediction", decide(col("probability"), DEFAULT_THRESHOLD)
    )
    counts = checkpoint(confusion_counts(predictions, FOLDER_KEY))
    reports = {
        "summary": roc_auc(validation_df, FOLDER_KEY)
        .join(counts, FOLDER_KEY)
        .select(*FOLDER_KEY, "auc", accuracy(), f1()),
        "roc_curve": roc_points(validation_df, FOLDER_KEY).orderBy(
            *FOLDER_KEY, "fp", "tp"
        ),
        "confusion_matrix": confusion_matrix(counts, FOLDER_KEY),
        "classification_report": classification_report(counts, FOLDER_KEY),
    }
    writers = [
        partial(write_csv, df, f"{output_dir}/report/{name}")
        for name, df in reports.items()
    ]
    run_concurrently(validation_df.sparkSession, *writers)
