"""Features for zero-inflated, long-tailed amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import log1p, when

from tabscore.functions.numbers import finite_or_null


def positive_flag(amount: Column) -> Column:
    """Return 1 if the amount is finite and positive, otherwise 0 (including when missing)."""
    return when(finite_or_null(amount) > 0, 1).otherwise(0)


def log_amount(amount: Column) -> Column:
    """Return ``ln(1 + amount)``, or null if the amount is missing, non-finite or at most -1."""
    return log1p(finite_or_null(amount))
