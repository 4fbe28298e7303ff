"""Census tables and their schemas. Each is stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators.features import Features

FEATURE_TYPES = {
    "age": "bigint",
    "workclass": "string",
    "fnlwgt": "bigint",
    "education": "string",
    "education_num": "bigint",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "bigint",
    "capital_loss": "bigint",
    "hours_per_week": "double",
    "native_country": "string",
}

CENSUS_FEATURES = Features(
    names=tuple(FEATURE_TYPES),
    numeric=tuple(
        name for name, data_type in FEATURE_TYPES.items() if data_type != "string"
    ),
)

_RECORD_SCHEMA = "id bigint, district_id bigint, " + ", ".join(
    map(" ".join, FEATURE_TYPES.items())
)

SCHEMAS = {
    "census_train": f"{_RECORD_SCHEMA}, y string",
    "census_submit": f"{_RECORD_SCHEMA}, y string, probability double",
    "valid_predictions": (
        "id bigint, model string, actual int, probability double, prediction int, "
        "scored_at timestamp"
    ),
    "test_predictions": (
        "id bigint, model string, probability double, prediction int, scored_at timestamp"
    ),
    "csv_files": "file_id bigint, folder_id bigint, file_name string, content binary",
    "blend_runs": "run_id bigint, w_dt double, w_lr double, w_gbm double",
    "feature_importances": "run_id bigint, origin string, feature string, importance double",
    "encoded_weights": "fit_id bigint, model string, term string, weight double",
    "tree_nodes": (
        "node_id bigint, model string, tree_no int, node_depth int, kind string, feature string, "
        "threshold double, left_levels array<string>, missing_left boolean, left_id bigint, "
        "right_id bigint, n_rows bigint, node_value double, gain double"
    ),
    "linear_terms": (
        "term string, kind string, feature string, category string, is_fill boolean, "
        "fill_value double, center double, spread double, coefficient double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
