"""Per-group logistic regression, where each group may have different features.

Features are stored in two maps keyed by column number: ``numbers`` (numeric) and ``levels``
(categorical). Groups known to be small are fitted in a single task, and the rest use the
distributed ``LogisticModel``. Both paths apply the same preprocessing, converge to the same optimum
and return a table of terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    map_entries,
    struct,
    substring_index,
    transform,
    when,
)

from tabscore.cluster import ddl_to_arrow_schema, checkpoint
from tabscore.functions.scores import sigmoid
from tabscore.models.logistic import MAX_NEWTON_PASSES, LogisticModel
from tabscore.operators.features import Features
from tabscore.operators.groups import apply_by_size
from tabscore.operators.skew import broadcast_or_salted_join

MAX_TASK_ROWS = 50_000
INTERCEPT_COLUMN_NO = -1

# As in ``score_linear``, but features are keyed by column number and the intercept is numeric.
TERM_SCHEMA = (
    "column_no int, level string, is_fill boolean, fill_value double, center double, "
    "spread double, coefficient double"
)


def fit_groups(
    rows: DataFrame, group_col: str, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Fit one model per group of ``(group_col, id, label, numbers, levels)`` rows.

    Returns each group's terms in ``TERM_SCHEMA``. All-null features are omitted.
    """
    schema = ddl_to_arrow_schema(TERM_SCHEMA)

    def fit_in_task(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema.names, term)) for term in _fit_local(table)], schema
        )

    return checkpoint(
        apply_by_size(
            rows, [group_col], fit_in_task, _fit_distributed, TERM_SCHEMA, max_task_rows
        )
    )


def score_groups(
    rows: DataFrame, terms: DataFrame, group_col: str, *keys: str
) -> DataFrame:
    """Return ``group_col``, ``id``, ``keys`` and ``probability`` for rows with a group model."""
    level = col("level")
    null_level = lit(None).cast("string")
    # Each term joins on its level. The term for the imputed level also matches nulls.
    join_levels = when(col("is_fill"), array(level, null_level)).otherwise(array(level))
    term_lookup = terms.withColumn("answer", explode(join_levels)).withColumn(
        "level", array("answer")
    )

    def build_entry(column_no: Column, level: Column, value: Column) -> Column:
        fields = (
            column_no.alias("column_no"),
            array(level).alias("level"),
            value.alias("value"),
        )
        return struct(*fields)

    entries = concat(
        array(build_entry(lit(INTERCEPT_COLUMN_NO), null_level, lit(1.0))),
        transform(
            map_entries("numbers"),
            lambda kv: build_entry(kv["key"], null_level, kv["value"]),
        ),
        transform(
            map_entries("levels"),
            lambda kv: build_entry(kv["key"], kv["value"], lit(1.0)),
        ),
    )
    scaled_value = (coalesce("value", "fill_value") - col("center")) / col("spread")
    long_df = rows.select(group_col, "id", *keys, inline(entries))
    return (
        broadcast_or_salted_join(
            long_df, term_lookup, [group_col, "column_no", "level"], salt_by="id"
        )
        .groupBy(group_col, "id", *keys)
        .agg(sigmoid(F.sum(scaled_value * col("coefficient"))).alias("probability"))
    )


def _fit_distributed(rows: DataFrame) -> DataFrame:
    def get_populated_keys(map_col: str) -> list[int]:
        keys_df = rows.select(explode(map_col)).dropna().select("key").distinct()
        return sorted(row.key for row in keys_df.collect())

    feature_cols = [
        col(map_col)[column_no].alias(f"column_{column_no}")
        for map_col in ("numbers", "levels")
        for column_no in get_populated_keys(map_col)
    ]
    wide_df = rows.select("id", "label", *feature_cols)
    column_no = substring_index("feature", "_", -1).try_cast("int")
    return (
        LogisticModel.fit(wide_df, Features.of(wide_df))
        .terms()
        .select(
            coalesce(column_no, lit(INTERCEPT_COLUMN_NO)).alias("column_no"),
            when(col("kind") == "category", col("category")).alias("level"),
            *ddl_to_arrow_schema(TERM_SCHEMA).names[2:],
        )
    )


def _fit_local(rows: pa.Table) -> Iterator[tuple]:
    """Fit one group's terms in memory, using a sparse matrix with one entry per row and feature."""
    terms = [(INTERCEPT_COLUMN_NO, None, False, 0.0, 0.0, 1.0)]
    indices = [np.zeros(rows.num_rows, int)]
    values = [np.ones(rows.num_rows)]
    for column_no, raw_values in _iter_feature_values(rows["numbers"]):
        raw_values = np.array(raw_values, float)
        median = np.nanmedian(raw_values)
        deviations = np.nan_to_num(raw_values - median)
        scale = deviations.std() or 1.0
        indices.append(np.full(len(raw_values), len(terms)))
        values.append((deviations - deviations.mean()) / scale)
        terms.append(
            (column_no, None, False, median, median + deviations.mean(), scale)
        )
    for column_no, raw_values in _iter_feature_values(rows["levels"]):
        counts = Counter(level for level in raw_values if level is not None)
        mode = min(counts, key=lambda level: (-counts[level], level))
        level_to_index = {
            level: index for index, level in enumerate(sorted(counts)[1:], len(terms))
        }
        indices.append(
            np.array(
                [
                    level_to_index.get(mode if level is None else level, 0)
                    for level in raw_values
                ]
            )
        )
        values.append(indices[-1] > 0)
        terms += [
            (column_no, level, level == mode, 0.0, 0.0, 1.0) for level in level_to_index
        ]
    coefficients = _solve_newton_cg(
        np.array(indices), np.array(values), rows["label"].to_numpy(), len(terms)
    )
    return ((*term, coefficient) for term, coefficient in zip(terms, coefficients))


def _iter_feature_values(feature_maps: pa.ChunkedArray) -> Iterator[tuple[int, list]]:
    """Yield ``(column_no, values)`` for each feature that is not entirely null.

    All rows of a group must list the same features in the same order.
    """
    for entries in zip(*feature_maps.to_pylist()):
        if any(value is not None for _, value in entries):
            yield entries[0][0], [value for _, value in entries]


def _solve_newton_cg(
    indices: np.ndarray, values: np.ndarray, label: np.ndarray, n_terms: int
) -> np.ndarray:
    """Fit coefficients with damped Newton-CG, which avoids materializing the Hessian."""

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return (weights[indices] * values).sum(axis=0)

    def transpose_dot(per_row: np.ndarray) -> np.ndarray:
        return np.bincount(indices.ravel(), (values * per_row).ravel(), n_terms)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, compute_log_odds(weights) * (1 - 2 * label)).sum()
            + weights @ weights / 2
        )

    solution = np.zeros(n_terms)
    for _ in range(MAX_NEWTON_PASSES):
        probability = (1 + np.tanh(compute_log_odds(solution) / 2)) / 2
        direction = residual = transpose_dot(label - probability) - solution
        step = np.zeros(n_terms)
        tolerance = 1e-6 * (residual @ residual)
        while (residual_sq := residual @ residual) > tolerance:
            hessian_product = (
                transpose_dot(
                    probability * (1 - probability) * compute_log_odds(direction)
                )
                + direction
            )
            step_size = residual_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + direction * (residual @ residual) / residual_sq
        while compute_loss(solution + step) > compute_loss(solution) * (1 + 1e-12):
            step /= 2
        solution = solution + step
        if np.abs(step).max() < 1e-7:
            return solution
    raise RuntimeError(
        f"Logistic regression did not converge in {MAX_NEWTON_PASSES} steps."
    )
