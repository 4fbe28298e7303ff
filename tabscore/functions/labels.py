"""Parse raw yes/no strings into class labels and decode predictions back to strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from tabscore.functions.numbers import DECIMAL_PATTERN


def _allow_whitespace_padding(pattern: str) -> str:
    """Extend ``pattern`` to allow surrounding Unicode whitespace; ``trim`` only strips spaces."""
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def parse_label_strict(text: Column) -> Column:
    """Map ``yes`` to 1, ``no`` to 0 and anything else to null. Case-sensitive; ignores padding."""
    return (
        when(text == "no", 0)
        .when(text == "yes", 1)
        .when(text.rlike(_allow_whitespace_padding("no")), 0)
        .when(text.rlike(_allow_whitespace_padding("yes")), 1)
    )


def parse_label_lenient(text: Column) -> Column:
    """Parse like ``parse_label_strict``, but ignore case and accept numbers, truncated towards zero.

    The result can be any 32-bit integer; use ``is_binary`` to select labels valid for training.
    """
    numeric_text = regexp_extract(text, _allow_whitespace_padding(DECIMAL_PATTERN), 1)
    return (
        when(text == "no", 0)
        .when(text == "yes", 1)
        .when(text.rlike(_allow_whitespace_padding("(?i:no)")), 0)
        .when(text.rlike(_allow_whitespace_padding("(?i:yes)")), 1)
        .otherwise(numeric_text.try_cast("double").try_cast("int"))
    )


def is_binary(label: Column) -> Column:
    """Return whether a label is 0 or 1. Never null."""
    return coalesce(label.isin(0, 1), lit(False))


def decode_label(prediction: Column) -> Column:
    """Map 1 to ``yes``, 0 to ``no`` and anything else to null."""
    return when(prediction == 1, "yes").when(prediction == 0, "no")
