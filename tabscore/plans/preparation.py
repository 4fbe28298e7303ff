"""Queries that impute, scale and encode the census features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from tabscore.cluster import checkpoint, spread
from tabscore.functions import amounts
from tabscore.functions.labels import parse_label_lenient, parse_label_strict
from tabscore.functions.literals import array_literal
from tabscore.operators.features import (
    SKEWED_AMOUNTS,
    TREE_EXCLUDED_FEATURES,
    Features,
    with_boosting_features,
)
from tabscore.operators.preparation import Preprocessor
from tabscore.operators.splits import stratified_split
from tabscore.operators.statistics import approx_medians
from tabscore.operators.vocabulary import Vocabulary
from tabscore.plans.census import (
    BOOSTING_FEATURES,
    TREE_FEATURES,
    load_combined_datasets,
    load_labelled_rows,
)
from tabscore.sources.tables import CENSUS_FEATURES, read_table
from tabscore.sources.versions import resolve_output_folder

NUMERIC_FEATURES = CENSUS_FEATURES.without(CENSUS_FEATURES.categorical)
CATEGORICAL_FEATURES = CENSUS_FEATURES.without(CENSUS_FEATURES.numeric)


def _fit_on_all_rows(
    spark: SparkSession, data_dir: str, features: Features
) -> Preprocessor:
    return Preprocessor.fit(read_table(spark, data_dir, "census_train"), features)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the template's placeholder columns and the features excluded from the tree models."""
    template_df = read_table(spark, data_dir, "census_submit")
    return template_df.select(
        "id", *Features.of(template_df).without(TREE_EXCLUDED_FEATURES).cleaned()
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the labelled table's features as numeric or categorical and count missing values."""
    train_df = read_table(spark, data_dir, "census_train")
    features = Features.of(train_df)
    summary_structs = [
        struct(
            lit(name).alias("feature"),
            lit("numeric" if name in features.numeric else "categorical").alias("kind"),
            count_if(col(name).isNull()).alias("n_missing"),
        )
        for name in features.names
    ]
    summary_df = train_df.select(*features.cleaned()).agg(
        array(*summary_structs).alias("lines")
    )
    return summary_df.select(inline("lines"))


def positive_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag positive capital gain and capital loss amounts for each labelled record."""
    flag_cols = [
        amounts.positive_flag(col(name)).alias(f"has_{name}") for name in SKEWED_AMOUNTS
    ]
    return read_table(spark, data_dir, "census_train").select("id", *flag_cols)


def log_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each labelled record's capital gain and capital loss."""
    log_cols = [
        amounts.log_amount(col(name)).alias(f"{name}_log") for name in SKEWED_AMOUNTS
    ]
    return read_table(spark, data_dir, "census_train").select("id", *log_cols)


def fit_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit imputation, scaling and encoding on the training split, save them and return a summary."""
    train_df = stratified_split(load_labelled_rows(spark, data_dir)).filter(
        col("subset") == "train"
    )
    with resolve_output_folder(spark, output, "preparation").publish() as folder:
        Preprocessor.fit(train_df, CENSUS_FEATURES).save(folder)
    return Preprocessor.load(spark, folder).summary().drop("feature_no")


def approx_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the numeric features' medians in a single scan."""
    return approx_medians(
        read_table(spark, data_dir, "census_train"), NUMERIC_FEATURES.names
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in both tables with the labelled table's exact medians."""
    imputed_df = _fit_on_all_rows(spark, data_dir, NUMERIC_FEATURES).fill(
        load_combined_datasets(spark, data_dir)
    )
    return imputed_df.select("dataset", "id", *NUMERIC_FEATURES.names)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in both tables with the labelled table's modes."""
    imputed_df = _fit_on_all_rows(spark, data_dir, CATEGORICAL_FEATURES).fill(
        load_combined_datasets(spark, data_dir)
    )
    return imputed_df.select("dataset", "id", *CATEGORICAL_FEATURES.names)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features in both tables with the labelled table's statistics."""
    scaled_df = _fit_on_all_rows(spark, data_dir, NUMERIC_FEATURES).standardise(
        load_combined_datasets(spark, data_dir)
    )
    return scaled_df.select("dataset", "id", *NUMERIC_FEATURES.names)


def dummy_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tree features with categories one-hot encoded and return the column lineage."""
    train_df = read_table(spark, data_dir, "census_train").select(
        "id", *TREE_FEATURES.names
    )
    preprocessor = Preprocessor.fit(
        train_df, CATEGORICAL_FEATURES.without(TREE_EXCLUDED_FEATURES)
    )
    with resolve_output_folder(spark, output, "dummy-columns").publish() as folder:
        preprocessor.wide_table(preprocessor.fill(spread(train_df))).write.parquet(
            f"{folder}/encoded"
        )
        counts_df = _count_ones(spark.read.parquet(f"{folder}/encoded"))
        preprocessor.terms().join(counts_df, "column_no").write.parquet(
            f"{folder}/lineage"
        )
    return spark.read.parquet(f"{folder}/lineage")


def _count_ones(encoded_df: DataFrame) -> DataFrame:
    indicator_fields = [
        field for field in encoded_df.schema if "column_no" in field.metadata
    ]
    column_indices = array_literal(
        [field.metadata["column_no"] for field in indicator_fields], "int"
    )
    sums = array(*[F.sum(field.name) for field in indicator_fields]).cast(
        "array<bigint>"
    )
    totals_df = encoded_df.agg(
        count("*"), map_from_arrays(column_indices, sums).alias("sums")
    )
    return totals_df.select(explode("sums").alias("column_no", "n_ones"))


def one_hot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the template with the labelled table's vocabulary and return non-zero entries."""
    template_df = read_table(spark, data_dir, "census_submit")
    return (
        _fit_on_all_rows(spark, data_dir, CATEGORICAL_FEATURES)
        .entries(template_df, "id")
        .drop("term_value")
    )


def _index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, "census_train")
    return Vocabulary.fit(train_df, TREE_FEATURES.categorical).index(
        load_combined_datasets(spark, data_dir)
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the tree models' categorical features as integer indices shared by both tables."""
    return _index_categories(spark, data_dir).select(
        "dataset", "id", *TREE_FEATURES.categorical
    )


def prepare_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boosted model's input for both tables: label, flags, log amounts and category indices."""
    label = parse_label_strict(col("y")).alias("label")
    features_df = with_boosting_features(_index_categories(spark, data_dir))
    return features_df.select("dataset", "id", label, *BOOSTING_FEATURES.cleaned())


def prepare_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic regression feature matrix in long format, fitting on the training split only."""
    columns = ["id", *CENSUS_FEATURES.names]
    split_df = stratified_split(
        load_labelled_rows(spark, data_dir, parse_label_lenient)
    )
    labelled_df = checkpoint(
        spread(split_df.select(col("subset").alias("dataset"), *columns))
    )
    template_df = read_table(spark, data_dir, "census_submit").select(
        lit("submit"), *columns
    )
    preprocessor = Preprocessor.fit(
        labelled_df.filter(col("dataset") == "train"), CENSUS_FEATURES
    )
    scaled_df = preprocessor.standardise(labelled_df.union(template_df))
    return preprocessor.entries(scaled_df, "dataset", "id").drop("source_column")
