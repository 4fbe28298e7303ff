"""Column expressions for CSV headers and records stored as string arrays.

Positions are 1-based, as in Spark's array functions, and are null if the column is not found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    lit,
    nullif,
    replace,
    size,
    transform,
    try_element_at,
    when,
)

from tabscore.functions.numbers import parse_integer, parse_number

# Strings treated as missing values; matches pandas' defaults.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Header names of the label in labelled files and of the two placeholders in scoring templates,
# in priority order. "ВЩ" is mojibake: the full-width "ｙ" decoded with a Cyrillic code page.
LABEL_HEADERS = ("target", "ｙ", "y", "Y", "ВЩ")
TEMPLATE_LABEL_HEADERS = ("ｙ", "y", "ВЩ")
TEMPLATE_SCORE_HEADER = "probability of yes (or score)"

# Column types, ordered from narrowest to widest.
COLUMN_TYPES = ("bigint", "double", "string")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def get_field(fields: Column, position: Column) -> Column:
    """Return the field at ``position``, or null if it is missing or out of bounds."""
    return null_if_missing(try_element_at(fields, position))


def find_column(header: Column, name: Column | str) -> Column:
    """Return the position of the first column that matches ``name`` exactly."""
    return nullif(array_position(header, name), lit(0)).cast("int")


def find_column_by_names(header: Column, names: Sequence[str]) -> Column:
    """Try ``names`` in order and return the position of the first one found in the header."""
    return coalesce(*[find_column(header, name) for name in names])


def find_column_by_pattern(header: Column, pattern: str) -> Column:
    """Return the position of the first column whose name matches a regular expression."""
    return find_column(transform(header, lambda name: name.rlike(pattern)), lit(True))


def _find_first_with_same_name(header: Column, position: int) -> Column:
    return find_column(header, try_element_at(header, lit(position)))


def find_label_position(header: Column) -> Column:
    """Find the label position by known header names, defaulting to the last column."""
    return coalesce(find_column_by_names(header, LABEL_HEADERS), size(header))


def find_placeholder_positions(header: Column) -> tuple[Column, Column]:
    """Find a template's label and score positions by name, defaulting to the last two columns."""
    return (
        coalesce(
            find_column_by_names(header, TEMPLATE_LABEL_HEADERS),
            _find_first_with_same_name(header, -2),
        ),
        coalesce(
            find_column(header, TEMPLATE_SCORE_HEADER),
            _find_first_with_same_name(header, -1),
        ),
    )


def find_prediction_positions(header: Column) -> dict[str, Column]:
    """Return the positions of the id, true label and score columns in a prediction file."""
    return {
        "id": find_column(header, "id"),
        "actual": find_column_by_pattern(header, r"(?i)\Aactual\z"),
        "score": find_column_by_pattern(header, "(?i)prob|score"),
    }


def infer_column_type(field: Column) -> Column:
    """Return an aggregate that infers the narrowest of ``COLUMN_TYPES`` fitting all values.

    Integer columns with nulls widen to ``double``, and a column with no rows is ``string``.
    """
    type_index = (
        when(parse_integer(field).isNotNull(), 0)
        .when(field.isNull() | parse_number(field).isNotNull(), 1)
        .otherwise(2)
    )
    return lit(list(COLUMN_TYPES))[coalesce(F.max(type_index), lit(2))]


def to_csv_line(fields: Column) -> Column:
    """Serialize a record as a CSV line, quoting fields only when needed."""

    def quote_if_needed(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), escaped).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", null_replacement="")
