"""Numbering, labelling, profiling, splitting and sampling census records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tabscore.cluster import checkpoint
from tabscore.functions.labels import is_binary, parse_label_lenient, parse_label_strict
from tabscore.jobs.reports import first_rows
from tabscore.operators import splits
from tabscore.operators.ordering import number_rows
from tabscore.plans.census import load_labelled_rows
from tabscore.sources.tables import CENSUS_FEATURES, read_table, table_path


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers to the training table in ``id`` (file) order."""
    return number_rows(read_table(spark, data_dir, "census_train").select("id"), ["id"])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five training records in file order, with missing numerics as null."""
    train_df = read_table(spark, data_dir, "census_train")
    return first_rows(train_df.select("id", *CENSUS_FEATURES.cleaned(), "y"))


def label_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labels for the tree models; anything but an exact yes or no becomes null."""
    train_df = read_table(spark, data_dir, "census_train")
    return train_df.select("id", parse_label_strict(col("y")).alias("label"))


def label_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labels leniently for logistic regression and flag those valid for training."""
    train_df = read_table(spark, data_dir, "census_train")
    labels_df = train_df.select("id", parse_label_lenient(col("y")).alias("label"))
    return labels_df.withColumn("usable", is_binary(col("label")))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's dimensions and label distribution (yes, no, unusable)."""
    train_df = spark.read.parquet(table_path(data_dir, "census_train"))
    label = col("label")
    class_conditions = {"yes": label == 1, "no": label == 0, "unusable": label.isNull()}
    class_counts = [
        struct(lit(name).alias("label_class"), count_if(condition).alias("n_rows"))
        for name, condition in class_conditions.items()
    ]
    share = when(col("label_class") != "unusable", try_divide("n_rows", "n_usable"))
    return (
        train_df.select(parse_label_strict(col("y")).alias("label"))
        .agg(
            array(*class_counts).alias("lines"),
            count(label).alias("n_usable"),
            count("*").alias("total_rows"),
        )
        .select("*", inline("lines"))
        .select("label_class", "n_rows", share.alias("share"), "total_rows")
        .withColumn("n_columns", lit(len(train_df.columns)))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled rows, stratified by label."""
    return splits.stratified_split(
        load_labelled_rows(spark, data_dir).select("id", "label")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five stratified folds: shuffled for boosting, in id order for the decision tree."""
    labels_df = load_labelled_rows(spark, data_dir).select("id", "label")
    shuffled_df = checkpoint(
        splits.with_shuffled_folds(labels_df, name="shuffled_fold")
    )
    return splits.with_ordered_folds(shuffled_df, name="ordered_fold")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 rows from the submission template."""
    sample_df = splits.sample_rows(read_table(spark, data_dir, "census_submit"))
    return sample_df.select("id", "sample_no", *CENSUS_FEATURES.cleaned())


def balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sample weights that give both classes the same total weight."""
    return splits.with_balance_weights(
        load_labelled_rows(spark, data_dir).select("id", "label")
    )
