"""Vocabularies and value lookups for the levels of categorical features.

Levels are compared exactly and sorted by code point. A vocabulary is stored as a DataFrame, so it
supports features of any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from tabscore.cluster import checkpoint, create_local_df
from tabscore.functions.literals import map_lookup
from tabscore.operators.ordering import number_rows
from tabscore.operators.skew import broadcast_or_salted_join

MAX_INLINE_LEVELS = 256


class LevelLookup:
    """Maps levels to values using a ``(feature, level, value)`` lookup table.

    Features with at most ``inline_limit`` levels use a literal map to avoid a join. The rest are
    joined, and those too large to broadcast are salted by ``id``, as one level often dominates.
    """

    def __init__(self, df: DataFrame, inline_limit: int = MAX_INLINE_LEVELS):
        self._table = df
        self._inline_limit = inline_limit
        self._leading: dict[str, dict] = {}
        row_number = F.row_number().over(Window.partitionBy("feature").orderBy("level"))
        head_df = df.withColumn("position", row_number).filter(
            f"position <= {inline_limit + 1}"
        )
        for row in head_df.collect():
            self._leading.setdefault(row.feature, {})[row.level] = row.value

    @property
    def features(self) -> list[str]:
        """The sorted names of features with at least one level."""
        return sorted(self._leading)

    def attach(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Replace the levels in ``columns[feature]`` with their values, or null if unknown."""
        value_type = dict(self._table.dtypes)["value"]
        column_order, inline_cols = df.columns, {}
        for feature, name in columns.items():
            level_map = self._leading.get(feature, {})
            if len(level_map) <= self._inline_limit:
                inline_cols[name] = map_lookup(col(name), level_map, value_type)
            else:
                lookup_df = self._table.filter(col("feature") == feature).select(
                    col("level").alias(name), col("value").alias("_found")
                )
                joined_df = broadcast_or_salted_join(
                    df, lookup_df, [name], salt_by="id", how="left"
                )
                df = joined_df.withColumn(name, col("_found")).drop("_found")
        return df.withColumns(inline_cols).select(*column_order)


class LevelSummary(NamedTuple):
    """A categorical feature's null count, mode (the lowest level on ties) and cardinality."""

    n_missing: int = 0
    mode: str | None = None
    n_levels: int = 0


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count levels in one pass as ``(feature, level, n_rows)``; missing values count as null."""
    if not columns:
        return create_local_df(
            df.sparkSession, [], "feature string, level string, n_rows bigint"
        )
    return (
        df.select(*columns)
        .unpivot([], list(columns), "feature", "level")
        .groupBy("feature", "level")
        .agg(count("*").alias("n_rows"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted categorical levels. ``levels`` is ``(feature, level, level_no)``, indexed from 0."""

    summaries: Mapping[str, LevelSummary]
    levels: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Fit a vocabulary on the categorical ``columns`` of ``df``."""
        counts_df = checkpoint(level_counts(df, columns))
        has_level = col("level").isNotNull()
        stats_df = counts_df.groupBy("feature").agg(
            F.sum(when(has_level, 0).otherwise(col("n_rows"))),
            min_by("level", when(has_level, struct(-col("n_rows"), "level"))),
            count("level"),
        )
        summaries = {name: LevelSummary(*stats) for name, *stats in stats_df.collect()}

        levels_df = counts_df.filter(has_level).select("feature", "level")
        if all(summary.n_levels <= MAX_INLINE_LEVELS for summary in summaries.values()):
            row_number = F.row_number().over(
                Window.partitionBy("feature").orderBy("level")
            )
            levels_df = levels_df.withColumn("level_no", row_number - 1)
        else:
            ranked_df = number_rows(levels_df, ["level"], ["feature"], name="level_no")
            levels_df = checkpoint(
                ranked_df.withColumn("level_no", col("level_no").cast("int"))
            )
        return cls(
            {name: summaries.get(name, LevelSummary()) for name in columns}, levels_df
        )

    @property
    def modes(self) -> dict[str, str | None]:
        """Each feature's most frequent level."""
        return {name: summary.mode for name, summary in self.summaries.items()}

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls with each feature's mode."""
        imputed_cols = {
            name: coalesce(name, lit(mode)) for name, mode in self.modes.items()
        }
        return df.withColumns(imputed_cols)

    def index(self, df: DataFrame) -> DataFrame:
        """Replace each level with its ``level_no``, or null if it is missing or unseen."""
        return self._numbers.attach(df, {name: name for name in self.summaries})

    @cached_property
    def _numbers(self) -> LevelLookup:
        return LevelLookup(self.levels.withColumnRenamed("level_no", "value"))
