"""Feature column selection and stateless feature transformations for each model family."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StringType, StructType

from tabscore.functions.amounts import log_amount, positive_flag
from tabscore.functions.numbers import finite_or_null

# The key, the raw label and the columns added by jobs. Readers rename features with these names.
RESERVED_COLUMNS = (
    "id",
    "y",
    "label",
    "subset",
    "fold",
    "dataset",
    "actual",
    "log_odds",
    "leaf_id",
    "probability",
    "sample_no",
)
NON_FEATURE_COLUMNS = (*RESERVED_COLUMNS, "district_id")

# Tree models exclude education (redundant with education_num) and the census sampling weight.
TREE_EXCLUDED_FEATURES = ("education", "fnlwgt")

# Amounts that are replaced by an indicator and a log transform for boosting.
SKEWED_AMOUNTS = ("capital_gain", "capital_loss")


@dataclass(frozen=True)
class Features:
    """Feature column names in schema order, and the subset that is numeric."""

    names: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
    ) -> Features:
        """Infer features from the numeric and string columns, skipping other types."""
        types = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in exclude
        }
        names = tuple(
            name for name in types if isinstance(types[name], NumericType | StringType)
        )
        return cls(
            names, tuple(name for name in names if isinstance(types[name], NumericType))
        )

    @property
    def categorical(self) -> tuple[str, ...]:
        """The names of the categorical (string) features."""
        return tuple(name for name in self.names if name not in self.numeric)

    def without(self, exclude: Collection[str]) -> Features:
        """Return a copy without the features in ``exclude``, ignoring unknown names."""
        return Features(
            tuple(name for name in self.names if name not in exclude),
            tuple(name for name in self.numeric if name not in exclude),
        )

    def cleaned(self) -> list[Column]:
        """Return the feature columns with non-finite numeric values replaced by null."""
        return [
            (finite_or_null(col(name)) if name in self.numeric else col(name)).alias(
                name
            )
            for name in self.names
        ]


def align_columns(df: DataFrame, schema: StructType, fill: object = None) -> DataFrame:
    """Conform ``df`` to ``schema``: cast, reorder, drop extras and add missing columns as ``fill``."""
    missing_cols = {name: lit(fill) for name in schema.names if name not in df.columns}
    cast_cols = [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return df.withColumns(missing_cols).select(cast_cols)


def derived_column_sources(
    amounts: Sequence[str] = SKEWED_AMOUNTS,
) -> Mapping[str, str]:
    """Map each column derived by ``with_boosting_features`` to its source amount column."""
    return {name: amount for amount in amounts for name in _derived_names(amount)}


def _derived_names(amount: str) -> tuple[str, str]:
    return f"has_{amount}", f"{amount}_log"


def with_boosting_features(
    df: DataFrame, amounts: Sequence[str] = SKEWED_AMOUNTS
) -> DataFrame:
    """Add an indicator and a log transform for each of the skewed ``amounts`` present in ``df``."""
    derived = {}
    for amount in (name for name in amounts if name in df.columns):
        flag_col, log_col = _derived_names(amount)
        derived |= {
            flag_col: positive_flag(col(amount)),
            log_col: log_amount(col(amount)),
        }
    return df.withColumns(derived)


def boosting_features(
    features: Features, amounts: Sequence[str] = SKEWED_AMOUNTS
) -> Features:
    """Map the raw features to those that boosting trains on after ``with_boosting_features``."""
    base = features.without([*TREE_EXCLUDED_FEATURES, *amounts])
    numeric = (
        *base.numeric,
        *derived_column_sources([name for name in amounts if name in features.names]),
    )
    return Features((*numeric, *base.categorical), numeric)
