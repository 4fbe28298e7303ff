"""Readers and writers for the model outputs consumed by the blend, and for its final outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, desc, lit, when

from tabscore.cluster import checkpoint, run_concurrently
from tabscore.functions.fields import find_prediction_positions
from tabscore.functions.numbers import parse_number, parse_whole_number
from tabscore.operators.ordered_join import left_join_in_order
from tabscore.sources.csv_io import write_csv
from tabscore.sources.encodings import RAW_BYTES, SHIFT_JIS, UTF_8, encode_column
from tabscore.sources.inputs import PROBLEM, HeadedCsv, Template, require_columns

log = logging.getLogger(__name__)


def prediction_columns(df: DataFrame, model: str) -> list[Column]:
    """Return ``id``, ``Actual`` (if present), ``<M>_Probability`` and ``<M>_Prediction``."""
    label_cols = [col("actual").alias("Actual")] if "actual" in df.columns else []
    return [
        col("id"),
        *label_cols,
        col("probability").alias(f"{model.upper()}_Probability"),
        col("prediction").alias(f"{model.upper()}_Prediction"),
    ]


def write_predictions(df: DataFrame, model: str, path: str) -> None:
    """Write the ``prediction_columns`` to CSV as input for the blend."""
    write_csv(df.select(prediction_columns(df, model)), path)


def _read_well_formed(spark: SparkSession, path: str) -> HeadedCsv:
    """UTF-8 files without their overlong records, whose fields cannot be told apart."""
    csv = HeadedCsv.read(spark, path, [UTF_8])
    if n_overlong := csv.records.filter(col(PROBLEM).isNotNull()).count():
        log.warning("%s has %d overlong records, which are left out.", path, n_overlong)
    return replace(csv, records=csv.records.filter(col(PROBLEM).isNull()))


def _read_and_union(
    spark: SparkSession, read_fn: Callable[[str], DataFrame], names: Iterable[str]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(read_fn, name) for name in names]),
    )


def read_predictions(
    spark: SparkSession, paths: Mapping[str, str], labelled: bool
) -> DataFrame:
    """Read each model's prediction CSV as ``(model, id, [actual,] probability)`` rows.

    The score is the first column whose name contains ``prob`` or ``score``. Raises ``ValueError``
    if a required column is missing. Overlong records are dropped with a warning.
    """

    def read_model_predictions(model: str) -> DataFrame:
        csv = _read_well_formed(spark, paths[model])
        position_exprs = find_prediction_positions(col("header"))
        role_indices = zip(position_exprs, csv.locate(*position_exprs.values()))
        fields = {
            role: csv.field(index) for role, index in role_indices if index is not None
        }
        required_cols = ["id", "actual", "score"] if labelled else ["id", "score"]
        require_columns(list(fields), required_cols, paths[model])
        columns = {"model": lit(model), "id": parse_whole_number(fields["id"])}
        if labelled:
            columns["actual"] = parse_whole_number(fields["actual"]).try_cast("int")
        columns["probability"] = parse_number(fields["score"])
        return csv.records.select(
            [column.alias(name) for name, column in columns.items()]
        )

    return _read_and_union(spark, read_model_predictions, paths)


def write_importances(
    importances_df: DataFrame, path: str, group_cols: Sequence[str] = ()
) -> None:
    """Write feature importances to CSV, in descending order within each group."""
    write_csv(
        checkpoint(importances_df).orderBy(*group_cols, desc("importance"), "feature"),
        path,
    )


def read_importances(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Each origin's importance CSV as ``(origin, feature, importance)`` rows."""

    def read_origin_importances(origin: str) -> DataFrame:
        csv = _read_well_formed(spark, paths[origin])
        require_columns(csv.header, ["feature", "importance"], paths[origin])
        return csv.records.select(
            lit(origin).alias("origin"),
            csv.field(csv.header.index("feature")).alias("feature"),
            parse_number(csv.field(csv.header.index("importance"))).alias("importance"),
        ).dropna()

    return _read_and_union(spark, read_origin_importances, paths)


def write_submission(decisions_df: DataFrame, path: str) -> None:
    """Write ``prediction`` and ``score`` sorted by ``id``. Rows are identified by position only."""
    write_csv(decisions_df.orderBy("id").select("prediction", "score"), path)


def write_filled_template(
    template: Template,
    decisions_df: DataFrame,
    output_dir: str,
    encoding: str = SHIFT_JIS,
) -> None:
    """Fill a template from ``(id, prediction, score)`` rows and write it in id order, without ids.

    The result goes to ``filled_template``. The ``quarantine/template`` table records rows written
    without a score or truncated to the header width, and rows dropped as lossy in ``encoding``.
    """
    field_cols = [f"field_{index}" for index in range(len(template.header))]
    fill_mapping = {
        field_cols[template.label_at]: "prediction",
        field_cols[template.score_at]: "score",
    }
    missing_score_reason = when(col("score").isNull(), "no score")
    filled_df = (
        left_join_in_order(
            template.text, decisions_df.select("id", "prediction", "score"), "id"
        )
        .withColumns(
            {name: col(source_col) for name, source_col in fill_mapping.items()}
        )
        .select(
            "id", *field_cols, coalesce(missing_score_reason, PROBLEM).alias(PROBLEM)
        )
    )
    header, write_encoding, encoded_cols = template.header, UTF_8, {}
    if encoding != UTF_8:
        header = [name.encode(encoding).decode(RAW_BYTES) for name in header]
        write_encoding = RAW_BYTES
        string_cols = [
            name
            for name, dtype in filled_df.dtypes
            if dtype == "string" and name not in fill_mapping
        ]
        encoded_cols = {name: f"encoded_{name}" for name in string_cols}
        filled_df = filled_df.withColumns(
            {encoded_cols[c]: encode_column(col(c), encoding) for c in string_cols}
        )

    encoding_failures = [
        col(name).isNotNull() & col(encoded).isNull()
        for name, encoded in encoded_cols.items()
    ]
    is_lossy = reduce(or_, encoding_failures, lit(False))
    reason = when(is_lossy, f"not encodable in {encoding}").otherwise(col(PROBLEM))
    original_fields = array(*[col(name).cast("string") for name in field_cols])
    flagged_df = checkpoint(
        filled_df.select(
            "id",
            *[col(encoded_cols.get(name, name)).alias(name) for name in field_cols],
            (~is_lossy).alias("is_written"),
            reason.alias("reason"),
            when(reason.isNotNull(), original_fields).alias("fields"),
        )
    )
    # The checkpoint preserves the row order of the join.
    output_df = flagged_df.filter("is_written").select(*field_cols).toDF(*header)
    quarantine_df = flagged_df.filter(col("reason").isNotNull()).drop(*field_cols)
    run_concurrently(
        flagged_df.sparkSession,
        lambda: write_csv(output_df, f"{output_dir}/filled_template", write_encoding),
        lambda: quarantine_df.write.parquet(f"{output_dir}/quarantine/template"),
    )
