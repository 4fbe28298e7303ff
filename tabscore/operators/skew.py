"""Salted joins and aggregations for skewed keys.

The salt is a hash of a column that varies within a group. Lookup rows are replicated only for the
salts that occur in their group, so small groups add no overhead and a hot key is spread across
many tasks. Salting scans the input twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tabscore.cluster import checkpoint, broadcast_if_small, get_shuffle_partitions


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = lit(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys``, salting to spread hot keys across tasks."""
    salted_keys = [*join_keys, "_salt"]
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(*salted_keys).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, salted_keys, how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join to avoid a shuffle if ``lookup_df`` is small, else ``salted_join``.

    Safe to chain: ``df`` is checkpointed before the salted join scans it twice.
    """
    broadcast_df = broadcast_if_small(lookup_df)
    if broadcast_df is None:
        return salted_join(checkpoint(df), lookup_df, join_keys, salt_by, how)
    return df.join(broadcast_df, list(join_keys), how)


def with_group_sums(
    df: DataFrame, groups: Sequence[str], salt_by: str, **sums: Column | str
) -> DataFrame:
    """Add one column per keyword argument, holding its expression summed over the row's group."""
    salted_keys = [*groups, "_salt"]
    salted_df = _with_salt(df, salt_by)
    totals_df = (
        salted_df.groupBy(*salted_keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
        .withColumns(
            {name: F.sum(name).over(Window.partitionBy(*groups)) for name in sums}
        )
    )
    return salted_df.join(totals_df, salted_keys).drop("_salt")
