"""Encode bounded-size lists and dictionaries as single literals rather than one per entry."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays, try_element_at


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal without ``lit``'s per-element JVM calls. Dicts become structs."""
    json_literal = lit(json.dumps(list(values)))
    return from_json(json_literal, f"array<{element_type}>", {"mode": "FAILFAST"})


def map_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Return ``mapping[key]``, or null if the key is not found."""
    map_col = map_from_arrays(
        array_literal(mapping, "string"), array_literal(mapping.values(), value_type)
    )
    return try_element_at(map_col, key)
