"""Strict conversion between text and Japanese legacy encodings.

Spark's CSV source rejects these encodings unless a session-wide legacy flag is enabled, and then
silently replaces characters it cannot convert. Files therefore pass through Spark as ISO-8859-1,
which preserves every byte, and fields are converted here. This is safe because no byte of a
two-byte character can be a comma, a quote or a line break.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tabscore.cluster import ship_package

UTF_8 = "utf-8"
SHIFT_JIS = "shift_jis"
RAW_BYTES = "iso-8859-1"

# Try Shift-JIS first; on any decode error, use CP932 (Microsoft's extension) for the entire file.
JAPANESE_ENCODINGS = (SHIFT_JIS, "cp932")


def decode_with_fallback(
    content: bytes, encodings: Sequence[str]
) -> tuple[str | None, str | None]:
    """Return ``(text, encoding)`` for the first encoding that succeeds, or ``(None, None)``."""
    for encoding in encodings:
        try:
            return content.decode(encoding), encoding
        except UnicodeDecodeError:
            continue
    return None, None


def decode_column(column: Column, encoding: str) -> Column:
    """Decode a column read as ``RAW_BYTES``; values invalid in ``encoding`` become null."""
    return _convert_non_ascii(
        column,
        lambda value: decode_with_fallback(value.encode(RAW_BYTES), [encoding])[0],
    )


def encode_column(column: Column, encoding: str) -> Column:
    """Encode a column for writing as ``RAW_BYTES``; values that do not round-trip become null."""

    def encode_value(value: str) -> str | None:
        encoded = value.encode(encoding, errors="replace")
        return encoded.decode(RAW_BYTES) if encoded.decode(encoding) == value else None

    return _convert_non_ascii(column, encode_value)


def _convert_non_ascii(column: Column, convert: Callable[[str], str | None]) -> Column:
    """Apply ``convert`` once per distinct non-ASCII value in each batch."""
    ship_package(SparkSession.active())

    @arrow_udf("string")
    def convert_text(values: pa.Array) -> pa.Array:
        dict_array = values.dictionary_encode()
        distinct_values = dict_array.dictionary.to_pylist()
        results = [
            value if value.isascii() else convert(value) for value in distinct_values
        ]
        return pa.array(results, values.type).take(dict_array.indices)

    return convert_text(column)
