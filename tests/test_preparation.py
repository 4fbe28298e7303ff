"""Tests for fitted preprocessing: imputation, scaling and encoding."""

import math
import statistics

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tabscore.cluster import create_local_df
from tabscore.operators.features import Features, align_columns
from tabscore.operators.preparation import Preprocessor
from tabscore.operators.vocabulary import MAX_INLINE_LEVELS, Vocabulary
from tabscore.plans.preparation import approx_fill_values, dummy_columns
from tests.support import (
    assert_same_rows,
    get_latest_version_path,
    read_records,
    write_table,
)

SCHEMA = "id bigint, size double, fixed double, unknown int, kind string, blank string"
ROWS = [
    (1, 1.0, 0.1, None, "b", None),
    (2, 2.0, 0.1, None, "a", None),
    (3, 3.0, None, None, "b", None),
    (4, 4.0, 0.1, None, "a", None),
    (5, math.nan, 0.1, None, None, None),
    (6, -math.inf, 0.1, None, "B", None),
]


@pytest.fixture(scope="module")
def preparation(spark):
    df = create_local_df(spark, ROWS, SCHEMA)
    return Preprocessor.fit(df, Features.of(df))


def test_statistics_handle_missing_values_ties_and_constants(preparation):
    stddev = statistics.pstdev([1, 2, 3, 4, 2.5, 2.5])
    assert preparation.numbers["size"] == pytest.approx((2, 2.5, 2.5, stddev))
    assert preparation.numbers["fixed"] == (1, 0.1, 0.1, 1.0)
    assert preparation.numbers["unknown"] == (6, 0.0, 0.0, 1.0)
    assert preparation.vocabulary.summaries == {
        "kind": (1, "a", 3),
        "blank": (6, None, 0),
    }


def test_unseen_and_reference_levels_encode_as_zeros(spark, preparation):
    rows = [
        (key, 2.5, 0.1, 0, kind, "new")
        for key, kind in enumerate(["B", "a", "b", "z", None])
    ]
    entries_df = preparation.entries(
        preparation.standardise(create_local_df(spark, rows, SCHEMA)), "id"
    )
    nonzero_df = entries_df.filter("term_value != 0").select("id", "column_no", "term")
    assert_same_rows(nonzero_df, [(1, 3, "kind_a"), (2, 4, "kind_b"), (4, 3, "kind_a")])


def test_preprocessor_save_load_round_trip(spark, preparation, tmp_path):
    preparation.save(str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    df = create_local_df(spark, ROWS, SCHEMA)
    assert loaded.features == preparation.features
    assert_same_rows(
        *[prep.entries(prep.standardise(df), "id") for prep in (loaded, preparation)]
    )


def test_wide_table_supports_terms_differing_only_in_case(spark, tmp_path):
    levels = ["", " x", "X", "x", "x\n" * 40_000]
    df = create_local_df(spark, enumerate(levels), "id bigint, kind string")
    Preprocessor.fit(df, Features.of(df)).wide_table(df).write.parquet(
        str(tmp_path / "wide")
    )
    stored_df = spark.read.parquet(str(tmp_path / "wide"))
    terms = [field.metadata["term"] for field in stored_df.schema[1:]]
    assert terms == [f"kind_{level}" for level in levels[1:]]
    assert_same_rows(
        stored_df,
        [(key, *[int(key == index) for index in range(1, 5)]) for key in range(5)],
    )


def test_high_cardinality_encoding_writes_single_table(spark, tmp_path):
    rows = [{"id": key, "occupation": f"job {key % 601}"} for key in range(1202)]
    lineage_df = dummy_columns(
        spark, write_table(tmp_path, "census_train", rows), tmp_path / "out"
    )
    assert_same_rows(
        lineage_df.select("column_no", "n_ones"), [(index, 2) for index in range(600)]
    )
    (encoded_path,) = get_latest_version_path(tmp_path / "out").glob("encoded*")
    assert (
        sum(
            "term" in field.metadata
            for field in spark.read.parquet(str(encoded_path)).schema
        )
        == 600
    )


def test_vocabulary_above_inline_limit_is_joined(spark):
    code = when(col("id") % 3 == 0, "hot").when(col("id") > 1, col("id").cast("string"))
    df = spark.range(4 * MAX_INLINE_LEVELS).select(
        "id", code.alias("code"), lit("x").alias("few")
    )
    train_df = df.filter("id < 900")
    levels = sorted({row.code for row in train_df.collect()} - {None})
    level_to_index = {level: index for index, level in enumerate(levels)}
    indexed_df = Vocabulary.fit(train_df, ["code", "few"]).index(df)
    assert_same_rows(
        indexed_df, [(row.id, level_to_index.get(row.code), 0) for row in df.collect()]
    )


def test_columns_are_reordered_dropped_and_added(spark):
    df = create_local_df(
        spark, [("x", 2, True)], "kind string, size int, extra boolean"
    )
    schema = StructType.fromDDL("size double, absent double, kind string")
    assert_same_rows(align_columns(df, schema), [(2.0, None, "x")])
    assert_same_rows(align_columns(df, schema, fill=0), [(2.0, 0.0, "x")])


def test_approximate_medians_are_within_rank_tolerance(spark, small_dir):
    records = read_records(small_dir, "census_train")
    estimates = approx_fill_values(spark, small_dir).collect()
    assert len(estimates) == 6
    for name, n_present, n_missing, median in estimates:
        values = [
            row[name]
            for row in records
            if row[name] is not None and math.isfinite(row[name])
        ]
        assert (n_present, n_missing) == (len(values), len(records) - len(values))
        assert sum(value <= median for value in values) >= 0.499 * len(values)
        assert sum(value >= median for value in values) >= 0.499 * len(values)
