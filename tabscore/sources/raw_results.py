"""I/O for the raw prediction and feature importance files produced by the models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    nullif,
    when,
)

from tabscore.functions.fields import get_field, find_column, find_prediction_positions
from tabscore.functions.literals import map_lookup
from tabscore.functions.numbers import parse_number, parse_whole_number
from tabscore.functions.scores import MODELS
from tabscore.operators.importance import (
    ORIGIN_TO_MODEL,
    model_for_origin,
    select_preferred_origins,
)
from tabscore.operators.skew import salted_join
from tabscore.sources.raw_files import RawFiles, write_folder_tables
from tabscore.sources.results import prediction_columns

VALID_PREDICTION_FILES = {f"valid_prediction_{model}.csv": model for model in MODELS}
TEST_PREDICTION_FILES = {f"test_prediction_{model}.csv": model for model in MODELS}
IMPORTANCE_FILES = {
    f"feature_importance_{origin}.csv": origin for origin in ORIGIN_TO_MODEL
}


class LoadResult(NamedTuple):
    """The loaded rows and quarantined input from a set of files."""

    rows: DataFrame
    quarantine: DataFrame


def _look_up_by_file_name(mapping: Mapping[str, str]) -> Column:
    return map_lookup(col("file_name"), mapping)


def _require_columns(raw_files: RawFiles, positions: Mapping[str, Column]) -> RawFiles:
    """Add a ``<role>_at`` index per required column; reject files missing any, listing which."""
    errors = [
        when(col(f"{role}_at").isNull(), f"no {role} column") for role in positions
    ]
    indexed_files = raw_files.with_layout(
        **{f"{role}_at": position for role, position in positions.items()}
    )
    return indexed_files.rejecting_files(nullif(concat_ws(", ", *errors), lit("")))


def _field(role: str) -> Column:
    return get_field(col("fields"), col(f"{role}_at"))


def _predictions(
    raw_files: RawFiles, file_to_model: Mapping[str, str], roles: tuple[str, ...]
) -> LoadResult:
    positions = find_prediction_positions(col("header"))
    validated_files = _require_columns(
        raw_files.named(*file_to_model), {role: positions[role] for role in roles}
    )
    parsed_columns = {
        "id": parse_whole_number(_field("id")).alias("id"),
        "actual": parse_whole_number(_field("actual")).try_cast("int").alias("actual"),
        "score": parse_number(_field("score")).alias("probability"),
    }
    records_df = validated_files.with_layout(
        model=_look_up_by_file_name(file_to_model)
    ).records()
    predictions_df = records_df.select(
        "folder_id", "model", "row_no", *[parsed_columns[role] for role in roles]
    )
    return LoadResult(predictions_df, validated_files.quarantine())


def valid_predictions(raw_files: RawFiles) -> LoadResult:
    """Load ``(folder_id, model, row_no, id, actual, probability)``; unparsable fields are null."""
    return _predictions(raw_files, VALID_PREDICTION_FILES, ("id", "actual", "score"))


def template_predictions(raw_files: RawFiles) -> LoadResult:
    """Load ``(folder_id, model, row_no, id, probability)``; unparsable fields are null."""
    return _predictions(raw_files, TEST_PREDICTION_FILES, ("id", "score"))


def write_folder_predictions(df: DataFrame, model: str, path: str) -> None:
    """Write each folder's prediction file in the blend input format, with ``row_no`` as the id."""
    keyed_df = df.withColumn("id", col("row_no"))
    write_folder_tables(
        keyed_df.select("folder_id", "row_no", *prediction_columns(keyed_df, model)),
        path,
    )


def importances(raw_files: RawFiles) -> LoadResult:
    """``(folder_id, model, origin, row_no, feature, importance)`` from each model's file.

    A tuned model's file hides the basic one even if it turns out to be invalid.
    """
    importance_files = raw_files.named(*IMPORTANCE_FILES).with_layout(
        origin=_look_up_by_file_name(IMPORTANCE_FILES)
    )
    preferred_df = select_preferred_origins(
        importance_files.files(), ["folder_id"]
    ).select("file_id", "model")
    chunks_df = salted_join(
        importance_files.chunks, preferred_df, ["file_id"], salt_by="first_row_no"
    )
    positions = {
        role: find_column(col("header"), role) for role in ("feature", "importance")
    }
    validated_files = _require_columns(
        RawFiles(chunks_df, raw_files.record_problem), positions
    )
    importances_df = validated_files.records().select(
        "folder_id",
        "model",
        "origin",
        "row_no",
        _field("feature").alias("feature"),
        parse_number(_field("importance")).alias("importance"),
    )
    return LoadResult(
        importances_df.dropna(subset=["feature", "importance"]),
        validated_files.quarantine(),
    )


def models_without_importances(files_df: DataFrame) -> DataFrame:
    """Return the ``(folder_id, model)`` pairs that have no feature importance file."""
    present_models = collect_set(
        model_for_origin(_look_up_by_file_name(IMPORTANCE_FILES))
    )
    missing_df = files_df.groupBy("folder_id").agg(
        array_except(lit(list(MODELS)), present_models).alias("all")
    )
    return missing_df.select("folder_id", explode("all").alias("model"))
