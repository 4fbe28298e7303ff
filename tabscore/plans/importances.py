"""Queries over the feature importances and term weights saved by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabscore.functions.numbers import finite_or_null
from tabscore.operators import importance
from tabscore.sources import results
from tabscore.sources.csv_io import read_csv
from tabscore.sources.tables import CENSUS_FEATURES, read_table
from tabscore.sources.versions import resolve_output_folder

FIT_KEYS = ["fit_id", "model"]
RUN_KEYS = ["run_id"]
LIST_KEYS = ["run_id", "origin"]


def _term_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, finite term weights and add a ``strength`` column.

    Logistic regression coefficients are signed, so their strength is their absolute value.
    """
    weight = col("weight")
    terms_df = read_table(spark, data_dir, "encoded_weights").filter(
        finite_or_null(weight).isNotNull()
    )
    strength = when(col("model") == "lr", F.abs(weight)).otherwise(weight)
    return terms_df.distinct().withColumn("strength", strength)


def _load_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_importances").distinct()


def rollup_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum term strengths by source column and normalise them within each fit."""
    source_col = importance.source_column(col("term"), CENSUS_FEATURES)
    totals_df = importance.roll_up(
        _term_strengths(spark, data_dir), source_col, col("strength"), FIT_KEYS
    )
    return importance.normalise(totals_df, FIT_KEYS)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fit's top 5 coefficients by magnitude or top 20 importances."""
    terms_df = _term_strengths(spark, data_dir)
    top_df = importance.top_n_per_group(
        terms_df, "strength", "term", importance.TOP_IMPORTANCES, FIT_KEYS
    )
    within_limit = (col("model") != "lr") | (
        col("rank_no") <= importance.TOP_COEFFICIENTS
    )
    return top_df.filter(within_limit).select(
        *FIT_KEYS, "rank_no", "term", "weight", "strength"
    )


def normalize_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the positive importances to sum to 1 within each run and origin."""
    return importance.normalise(_load_importances(spark, data_dir), LIST_KEYS)


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the features reported by each run's models, indexed in name order."""
    return importance.feature_union(_load_importances(spark, data_dir), RUN_KEYS)


def _write_and_read_back(
    df: DataFrame, group_cols: list[str], output: str | None
) -> DataFrame:
    """Write feature importances as CSV, then read them back."""
    with resolve_output_folder(
        df.sparkSession, output, "importances"
    ).publish() as folder:
        results.write_importances(df, f"{folder}/importances", group_cols)
    return read_csv(df.sparkSession, f"{folder}/importances", df.schema)


def write_importances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the normalised positive importances as CSV, in descending order per run and origin."""
    return _write_and_read_back(
        importance.rank_importances(normalize_importance(spark, data_dir), LIST_KEYS),
        LIST_KEYS,
        output,
    )


def blend_importances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weighted average of the models' importances, using each run's blend weights."""
    weights_df = read_table(spark, data_dir, "blend_runs")
    blended_df = importance.blend_importances(
        _load_importances(spark, data_dir), weights_df, RUN_KEYS
    )
    return _write_and_read_back(blended_df, RUN_KEYS, output)
