"""The blend job: combine the models' scores into the final submission."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tabscore import storage
from tabscore.cluster import checkpoint, run_concurrently
from tabscore.jobs.reports import first_rows, write_report, write_evaluation_report
from tabscore.operators.blending import (
    Blend,
    holdout_report,
    split_tune_eval,
    tune_blend,
)
from tabscore.operators.deliveries import (
    filter_valid_scores,
    score_correlation,
    pivot_scores,
)
from tabscore.operators.importance import ORIGIN_TO_MODEL, blend_with_weights
from tabscore.sources.inputs import Template, require_columns
from tabscore.sources.results import (
    read_importances,
    read_predictions,
    write_filled_template,
    write_importances,
    write_submission,
)
from tabscore.sources.tables import read_table, table_path
from tabscore.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelScores:
    """Per-model predictions and feature importances used as input to the blend.

    ``valid`` is ``(model, id, actual, probability)``. ``submit`` is ``(model, id, probability)``,
    plus ``scored_at`` if ids can be rescored. ``importances`` has one feature list per ``origin``.
    """

    valid: DataFrame
    submit: DataFrame
    importances: DataFrame | None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ModelScores:
        """Read the prediction tables and the feature importances for the highest ``run_id``."""
        required_columns = {
            "valid_predictions": ["id", "model", "probability", "actual"],
            "test_predictions": ["id", "model", "probability", "scored_at"],
        }
        for name, columns in required_columns.items():
            path = table_path(data_dir, name)
            require_columns(spark.read.parquet(path).columns, columns, path)
        all_runs_df = read_table(spark, data_dir, "feature_importances")
        max_run_id = all_runs_df.agg(F.max("run_id")).first()[0]
        importances_df = (
            all_runs_df.filter(col("run_id") == lit(max_run_id))
            .drop("run_id")
            .distinct()
        )
        return cls(
            *[read_table(spark, data_dir, name) for name in required_columns],
            importances_df,
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        model_dirs: Mapping[str, str],
        importance_paths: Mapping[str, Sequence[str]] | None = None,
    ) -> ModelScores:
        """Read each model's CSV outputs, which may be single files or directories of files.

        Feature importances come from the model's first existing path in ``importance_paths``. If it
        has no entry, the default file names in its directory are tried, tuned before baseline.
        """

        def resolve_path(model: str, name: str) -> str:
            path = f"{model_dirs[model]}/{name}"
            return path if storage.exists(spark, path) else f"{path}.csv"

        def load_predictions(split: str) -> DataFrame:
            paths = {
                model: resolve_path(model, f"{split}_prediction_{model}")
                for model in model_dirs
            }
            df = read_predictions(spark, paths, labelled=split == "valid").dropna(
                subset="id"
            )
            return _require_no_conflicts(checkpoint(df))

        path_by_origin = {}
        for model in model_dirs:
            origins = [
                name for name in ORIGIN_TO_MODEL if ORIGIN_TO_MODEL[name] == model
            ]
            default_paths = [
                resolve_path(model, f"feature_importance_{name}") for name in origins
            ]
            paths = (importance_paths or {}).get(model, default_paths)
            if existing_paths := [
                path for path in paths if storage.exists(spark, path)
            ]:
                path_by_origin[origins[0]] = existing_paths[0]
            else:
                log.warning(
                    "Model %s has no importance file; tried %s.",
                    model,
                    ", ".join(paths),
                )
        importances_df = (
            read_importances(spark, path_by_origin) if path_by_origin else None
        )
        return cls(load_predictions("valid"), load_predictions("test"), importances_df)


def _require_no_conflicts(df: DataFrame) -> DataFrame:
    """Raise on conflicting rows for a ``(model, id)`` key; files have no timestamp to resolve them."""
    conflict = df.distinct().groupBy("model", "id").count().filter("count > 1").first()
    if conflict:
        raise ValueError(
            f"Model {conflict.model} has conflicting rows for id {conflict.id}."
        )
    return df


class BlendResult(NamedTuple):
    """The tuned blend, with its scores and predictions for the tune/eval splits and the template."""

    blend: Blend
    halves: DataFrame
    submit: DataFrame


def run_blend(
    model_scores: ModelScores,
    template: Template,
    output: VersionedFolder,
    **metadata: Any,
) -> BlendResult:
    """Tune on half of the validation scores, evaluate on the rest and publish the submission."""
    spark = model_scores.valid.sparkSession
    joined_df = checkpoint(pivot_scores(model_scores.valid))
    tune_eval_df = split_tune_eval(filter_valid_scores(joined_df))
    blend = tune_blend(tune_eval_df)
    recency = col("scored_at") if "scored_at" in model_scores.submit.columns else None
    submit_df = checkpoint(
        blend.apply(
            filter_valid_scores(pivot_scores(model_scores.submit, recency=recency))
        )
    )
    eval_df = blend.apply(tune_eval_df.filter(col("subset") == "eval"))

    def write_blended_importances() -> None:
        importances_df = model_scores.importances
        blended_df = (
            None
            if importances_df is None
            else checkpoint(blend_with_weights(importances_df, blend.weights))
        )
        if blended_df is None or blended_df.isEmpty():
            log.warning("No model has a usable importance list, so none is blended.")
        else:
            normalized_df = blended_df.withColumn("importance_norm", col("importance"))
            write_importances(normalized_df, f"{output_dir}/feature_importance_blend")

    counts_df = joined_df.agg(
        count("*").alias("n_joined"), lit(tune_eval_df.count()).alias("n_usable")
    )
    with output.publish(**metadata) as output_dir:
        run_concurrently(
            spark,
            write_blended_importances,
            lambda: write_filled_template(template, submit_df, output_dir),
            lambda: write_evaluation_report(
                eval_df.withColumnRenamed("score", "probability"),
                blend.threshold,
                output_dir,
            ),
            lambda: write_report(
                holdout_report(tune_eval_df, blend), output_dir, "blend"
            ),
            lambda: write_submission(submit_df, f"{output_dir}/submission"),
            lambda: write_report(counts_df, output_dir, "joined_rows"),
            lambda: write_report(
                score_correlation(joined_df), output_dir, "score_correlation"
            ),
            lambda: write_report(
                first_rows(submit_df).select("prediction", "score"),
                output_dir,
                "first_rows",
            ),
        )
    return BlendResult(blend, blend.apply(tune_eval_df), submit_df)
