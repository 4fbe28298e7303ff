"""Column expressions shared by the text operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, preserving its name."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside an array function is re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def uniform_draw(key: Column | str, salt: str, seed: int) -> Column:
    """Hash the arguments to a deterministic uniform value in the open interval (0, 1).

    Values are stable across task retries, and different salts give independent values.
    """
    bits = shiftrightunsigned(xxhash64(lit(salt), lit(seed), key), 12)
    return (bits + 0.5) / float(2**52)


def in_fold(key_col: str, n_folds: int, fold: int) -> Column:
    """Check whether the key string's CRC-32 modulo ``n_folds`` is ``fold``; false for null keys."""
    return (crc32(col(key_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
