"""Feature preprocessing: impute missing values, standardise numerics, one-hot encode categoricals.

The state is fitted once on the training data and then applied to any DataFrame as projections, so
validation and template rows can neither leak into it nor change the column indices.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from tabscore.cluster import create_local_df, run_concurrently
from tabscore.functions.literals import map_lookup
from tabscore.functions.numbers import finite_or_null
from tabscore.operators.features import Features
from tabscore.operators.statistics import NumberSummary, summarise_numbers
from tabscore.operators.vocabulary import LevelSummary, Vocabulary

_SUMMARY_SCHEMA = (
    "feature_no int, feature string, kind string, n_missing bigint, "
    "median double, mean double, deviation double, mode string, n_levels bigint"
)


def term_name(feature: Column, level: Column) -> Column:
    """Build an encoded column's name: ``<feature>_<level>``, or ``<feature>`` for a null level."""
    return concat_ws("_", feature, level)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation values, scaling statistics and vocabulary for a set of features.

    The encoded matrix has the numeric features first, then one indicator per categorical level,
    dropping each feature's first level. Unseen levels encode as all zeros, like the dropped level.
    """

    features: Features
    numbers: Mapping[str, NumberSummary]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, features: Features) -> Preprocessor:
        """Fit the numeric summaries and categorical vocabulary on ``df``."""
        numeric_summaries, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: summarise_numbers(df, features.numeric),
            lambda: Vocabulary.fit(df, features.categorical),
        )
        return cls(features, numeric_summaries, vocabulary)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute numeric features (cast to double) with the median, categoricals with the mode."""
        imputed_cols = {
            name: coalesce(
                finite_or_null(col(name).cast("double")), lit(summary.median)
            )
            for name, summary in self.numbers.items()
        }
        return self.vocabulary.fill(df).withColumns(imputed_cols)

    def standardise(self, df: DataFrame) -> DataFrame:
        """Apply ``fill``, then scale numerics using the fitted mean and standard deviation."""
        scaled_cols = {
            name: (col(name) - summary.mean) / summary.deviation
            for name, summary in self.numbers.items()
        }
        return self.fill(df).withColumns(scaled_cols)

    @property
    def width(self) -> int:
        """The number of columns in the encoded matrix."""
        return len(self.numbers) + sum(self._indicator_counts().values())

    def _indicator_counts(self) -> dict[str, int]:
        summaries = self.vocabulary.summaries
        return {
            name: max(summary.n_levels - 1, 0) for name, summary in summaries.items()
        }

    def _column_offsets(self) -> dict[str, int]:
        """Return each categorical feature's offset from ``level_no`` to ``column_no``."""
        offsets = {}
        last_column_no = len(self.numbers) - 1
        for name, count in self._indicator_counts().items():
            offsets[name] = last_column_no
            last_column_no += count
        return offsets

    def locate_indicators(self, df: DataFrame) -> DataFrame:
        """Replace each level with the ``column_no`` of its indicator, or null if it has none."""
        index_cols = {
            name: when(col(name) > 0, col(name) + offset)
            for name, offset in self._column_offsets().items()
        }
        return self.vocabulary.index(df).withColumns(index_cols)

    def terms(self) -> DataFrame:
        """Return the encoded columns' lineage as ``(column_no, term, source_column, level)``."""
        numeric_df = create_local_df(
            self.vocabulary.levels.sparkSession,
            [(index, name, name, None) for index, name in enumerate(self.numbers)],
            "column_no int, term string, source_column string, level string",
        )
        offset = map_lookup(col("feature"), self._column_offsets(), "int")
        indicators_df = self.vocabulary.levels.filter(col("level_no") > 0).select(
            (offset + col("level_no")).alias("column_no"),
            term_name(col("feature"), col("level")).alias("term"),
            col("feature").alias("source_column"),
            "level",
        )
        return numeric_df.unionByName(indicators_df)

    def entries(self, df: DataFrame, *keys: str) -> DataFrame:
        """Encode ``df`` in long format, with one row per numeric value or non-zero indicator.

        Returns ``keys``, ``source_column``, ``column_no``, ``term`` and ``term_value``. Values are
        neither scaled nor imputed, so call ``standardise`` or ``fill`` first if needed.
        """

        def build_entry(
            name: str, column_no: Column, term: Column, value: Column
        ) -> Column:
            return struct(
                lit(name).alias("source_column"),
                column_no.alias("column_no"),
                term.alias("term"),
                value.cast("double").alias("term_value"),
            )

        categorical = self.features.categorical
        term_cols = {
            f"_term_{name}": term_name(lit(name), col(name)) for name in categorical
        }
        numerics = [
            build_entry(name, lit(index), lit(name), col(name))
            for index, name in enumerate(self.numbers)
        ]
        indicators = [
            build_entry(c, col(c), col(f"_term_{c}"), lit(1)) for c in categorical
        ]
        return (
            self.locate_indicators(df.withColumns(term_cols))
            .select(*keys, inline(array(*numerics, *indicators)))
            .filter(col("column_no").isNotNull())
        )

    def wide_table(self, df: DataFrame) -> DataFrame:
        """One-hot encode ``df``, replacing categorical columns with 0/1 indicator columns.

        Terms can be very long or differ only in case, which tables do not allow. Each column is
        therefore named with a sanitised term and its index, and stores ``term`` and ``column_no``
        in its metadata. For vocabularies too large for a wide schema, use ``entries``.
        """

        def build_indicator(term: Row) -> Column:
            name = re.sub(r"\W+", "_", f"{term.term[:60]}_{term.column_no}")
            is_set = col(term.source_column).eqNullSafe(term.column_no).cast("tinyint")
            return is_set.alias(
                name, metadata={"term": term.term, "column_no": term.column_no}
            )

        indexed_df = self.locate_indicators(df)
        other_cols = [
            name for name in df.columns if name not in self.features.categorical
        ]
        terms_df = self.terms().filter(col("level").isNotNull())
        return indexed_df.select(
            *other_cols, *map(build_indicator, sorted(terms_df.collect()))
        )

    def summary(self) -> DataFrame:
        """Return the fitted statistics, one row per feature."""
        rows = []
        for index, name in enumerate(self.features.names):
            if name in self.numbers:
                rows.append((index, name, "numeric", *self.numbers[name], None, None))
            else:
                n_missing, *level_stats = self.vocabulary.summaries[name]
                rows.append(
                    (
                        index,
                        name,
                        "categorical",
                        n_missing,
                        None,
                        None,
                        None,
                        *level_stats,
                    )
                )
        return create_local_df(
            self.vocabulary.levels.sparkSession, rows, _SUMMARY_SCHEMA
        )

    def save(self, path: str) -> None:
        """Write the fitted state as two Parquet tables under ``path``."""
        self.summary().coalesce(1).write.parquet(f"{path}/features")
        self.vocabulary.levels.write.parquet(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by ``save``."""
        rows = sorted(
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/features").collect()
        )
        numeric_summaries = {
            row.feature: NumberSummary(
                row.n_missing, row.median, row.mean, row.deviation
            )
            for row in rows
            if row.kind == "numeric"
        }
        level_summaries = {
            row.feature: LevelSummary(row.n_missing, row.mode, row.n_levels)
            for row in rows
            if row.kind == "categorical"
        }
        features = Features(
            tuple(row.feature for row in rows), tuple(numeric_summaries)
        )
        return cls(
            features,
            numeric_summaries,
            Vocabulary(level_summaries, spark.read.parquet(f"{path}/levels")),
        )
