"""Medians, means and standard deviations of numeric features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    percentile_approx,
    struct,
    when,
)

from tabscore.cluster import checkpoint
from tabscore.functions.literals import map_lookup
from tabscore.functions.numbers import finite_or_null
from tabscore.operators.ordering import filter_by_cumulative_size

# The bounds from ``median_bracket`` have a relative rank error of at most 1 / BRACKET_ACCURACY.
BRACKET_ACCURACY = 1000


class NumberSummary(NamedTuple):
    """Statistics for imputing and scaling a feature. Mean and deviation are post-imputation."""

    n_missing: int = 0
    median: float = 0.0
    mean: float = 0.0
    deviation: float = 1.0


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values in one pass as ``(feature, value, n_rows)``; missing values count as null."""
    values_df = df.select(
        [finite_or_null(col(c).cast("double")).alias(c) for c in columns]
    )
    return (
        values_df.unpivot([], list(columns), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("n_rows"))
    )


def exact_medians(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from ``(value, n_rows)``, averaging the middle two values.

    The built-in ``median`` collects a group's distinct values in one task. This sorts only the one
    or two value ranges that contain the median.
    """

    def contains_median(start: Column, end: Column, total: Column) -> Column:
        return (2 * start <= total) & (2 * end >= total)

    middle_df = filter_by_cumulative_size(
        counts_df, ["value"], groups, "n_rows", contains_median
    )
    return middle_df.groupBy(*groups).agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("median")
    )


def median_bracket(value: Column) -> Column:
    """Aggregate to lower and upper bounds, close in rank, around the middle one or two values."""
    # The sketch's error is a hard bound, which rounding to integer ranks can at most double.
    margin = 3 / BRACKET_ACCURACY
    return percentile_approx(
        _sortable(value), [0.5 - margin, 0.5 + margin], BRACKET_ACCURACY
    )


def clamp_to_bracket(value: Column, bracket: Column) -> Column:
    """Clamp ``value`` to its ``median_bracket``, which leaves the median unchanged."""
    sort_key = _sortable(value)
    low = bracket[0]
    high = bracket[1]
    return when(sort_key < low, low).when(sort_key > high, high).otherwise(value)


def _sortable(value: Column) -> Column:
    """Map null to -inf and NaN to +inf, matching Spark's sort order."""
    return coalesce(nanvl(value, lit(math.inf)), lit(-math.inf))


def summarise_numbers(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumberSummary]:
    """Compute exact summary statistics for the numeric ``columns``.

    A column with no values gets a median of 0, and a standard deviation of 0 is replaced with 1.
    """
    summaries = dict.fromkeys(columns, NumberSummary())
    if not columns:
        return summaries
    counts_df = checkpoint(value_counts(df, columns))
    medians = dict(
        exact_medians(counts_df.filter(col("value").isNotNull()), ["feature"]).collect()
    )

    # Centre on the median so imputed values add zero and variance avoids catastrophic cancellation.
    median_col = map_lookup(col("feature"), medians, "double")
    offset = coalesce(col("value") - median_col, lit(0.0))
    n_rows = col("n_rows")
    moments_df = counts_df.groupBy("feature").agg(
        F.sum(when(col("value").isNull(), n_rows).otherwise(0)),
        F.sum(offset * n_rows) / F.sum(n_rows),
        F.sum(offset * offset * n_rows) / F.sum(n_rows),
    )
    for name, n_missing, first_moment, second_moment in moments_df.collect():
        median = medians.get(name, 0.0)
        stddev = math.sqrt(max(second_moment - first_moment * first_moment, 0.0))
        summaries[name] = NumberSummary(
            n_missing, median, median + first_moment, stddev or 1.0
        )
    return summaries


def approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute each feature's exact counts and a ``median`` with rank error within ``1 / accuracy``.

    Uses one scan and does not shuffle values, for tables where exact medians are too expensive.
    """

    def build_stats(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        return struct(
            lit(name).alias("feature"),
            count(value).alias("n_present"),
            count_if(value.isNull()).alias("n_missing"),
            percentile_approx(value, 0.5, accuracy).alias("median"),
        )

    return df.agg(array(*map(build_stats, columns)).alias("all")).select(inline("all"))
