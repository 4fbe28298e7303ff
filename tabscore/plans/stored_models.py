"""Batch scoring, evaluation and explanation of the stored models on the current data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tabscore.cluster import checkpoint
from tabscore.functions.scores import MODELS, decide, score_column
from tabscore.models import shapley
from tabscore.models.boosting import search
from tabscore.models.cart.grid import ALPHAS
from tabscore.models.cart.pruning import MeasuredTree
from tabscore.models.logistic import score_linear
from tabscore.models.trees import gain_importances, with_leaf_predictions
from tabscore.operators.decisions import DEFAULT_THRESHOLD
from tabscore.operators.features import with_boosting_features
from tabscore.operators.ordering import whole
from tabscore.operators.splits import stratified_split
from tabscore.plans.census import (
    BOOSTING_FEATURES,
    DEFAULT_BLEND,
    load_boosting_template,
    load_labelled_rows,
    load_stored_forest,
    load_stored_nodes,
)
from tabscore.sources.tables import read_table
from tabscore.sources.versions import resolve_output_folder


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the template with the stored logistic model."""
    template_df = read_table(spark, data_dir, "census_submit")
    scored_df = score_linear(template_df, read_table(spark, data_dir, "linear_terms"))
    prediction = (col("log_odds") > 0).cast("int").alias("prediction")
    return scored_df.select("id", "log_odds", "probability", prediction)


def score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the template with the stored decision tree."""
    template_df = read_table(spark, data_dir, "census_submit")
    scored_df = with_leaf_predictions(
        template_df, load_stored_nodes(spark, data_dir, "dt")
    )
    prediction = decide(col("probability"), DEFAULT_THRESHOLD).alias("prediction")
    return scored_df.select("id", "leaf_id", "probability", prediction)


def score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the template with the stored boosted trees."""
    scored_df = load_stored_forest(spark, data_dir).score(
        load_boosting_template(spark, data_dir), "id"
    )
    return scored_df.withColumn("prediction", decide(col("log_odds"), 0.0))


def score_and_blend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score with all three stored models in one pass, blend, and write the filled template."""
    passthrough_columns = (
        read_table(spark, data_dir, "census_submit").drop("y", "probability").columns
    )
    boosted_df = load_stored_forest(spark, data_dir).score(
        load_boosting_template(spark, data_dir), *passthrough_columns
    )
    scored_df = boosted_df.withColumnRenamed("probability", score_column("gbm"))
    scored_df = score_linear(scored_df, read_table(spark, data_dir, "linear_terms"))
    scored_df = scored_df.withColumnRenamed("probability", score_column("lr"))
    scored_df = with_leaf_predictions(
        scored_df, load_stored_nodes(spark, data_dir, "dt")
    )
    scored_df = scored_df.withColumnRenamed("probability", score_column("dt"))
    score_columns = [score_column(model) for model in MODELS]
    blended_df = checkpoint(
        DEFAULT_BLEND.apply(scored_df.select(*passthrough_columns, *score_columns))
    )
    output_columns = [col("prediction").alias("y"), col("score").alias("probability")]
    with resolve_output_folder(spark, output, "scored-template").publish() as folder:
        blended_df.select(*passthrough_columns, *output_columns).write.parquet(
            f"{folder}/filled_template"
        )
    return blended_df.select("id", *score_columns, "score", "prediction")


def _measured_tree(spark: SparkSession, data_dir: str) -> MeasuredTree:
    return MeasuredTree(
        load_stored_nodes(spark, data_dir, "dt"), load_labelled_rows(spark, data_dir)
    )


def prune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the stored tree on the labelled rows for each positive alpha in the grid."""
    return _measured_tree(spark, data_dir).pruned(
        round(1000 * alpha) for alpha in ALPHAS if alpha
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored tree's impurity-based feature importances on the labelled rows."""
    return _measured_tree(spark, data_dir).importances()


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored boosted model's features by their total split gain."""
    gains_df = gain_importances(load_stored_nodes(spark, data_dir, "gbm")).filter(
        col("importance") > 0
    )
    # An unpartitioned window is safe because there is only one row per feature.
    rank_window = Window.orderBy(desc("importance"), "feature")
    share = col("importance") / F.sum("importance").over(whole(rank_window))
    return gains_df.withColumns(
        {"importance_norm": share, "rank_no": row_number().over(rank_window)}
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored boosted model's AUC per round and its early stopping point."""
    features_df = with_boosting_features(
        stratified_split(load_labelled_rows(spark, data_dir))
    )
    return search.boosting_curve(features_df, load_stored_forest(spark, data_dir))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each template row's boosted log-odds into a base value and SHAP values."""
    forest = load_stored_forest(spark, data_dir)
    template_df = load_boosting_template(spark, data_dir)
    shap_df = shapley.contributions(template_df, forest, BOOSTING_FEATURES.names, "id")
    return shap_df.withColumn("base_value", lit(shapley.base_value(forest)))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by mean absolute SHAP value over the template."""
    forest = load_stored_forest(spark, data_dir)
    template_df = load_boosting_template(spark, data_dir)
    return shapley.summarise(
        shapley.contributions(template_df, forest, BOOSTING_FEATURES.names)
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's SHAP dependence for the ``age`` feature."""
    forest = load_stored_forest(spark, data_dir)
    template_df = load_boosting_template(spark, data_dir)
    return shapley.dependence(
        shapley.contributions(template_df, forest, ["age"], "age"), "age"
    )


def shap_direction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write SHAP values with their feature values, and return the direction of each effect."""
    forest = load_stored_forest(spark, data_dir)
    template_df = load_boosting_template(spark, data_dir)
    with resolve_output_folder(spark, output, "shap-direction").publish() as folder:
        shap_df = shapley.with_values(template_df, forest, BOOSTING_FEATURES, "id")
        shap_df.write.parquet(f"{folder}/explanations")
    return shapley.directions(
        spark.read.parquet(f"{folder}/explanations"), BOOSTING_FEATURES
    )
