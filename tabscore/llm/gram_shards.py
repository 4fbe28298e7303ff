"""Partition an n-gram table into shards that each have exact counts for all their contexts.

The few hot contexts, shared by a large fraction of the n-grams, are counted globally and broadcast
to every task. Each n-gram is partitioned by its shortest non-hot context. This co-locates all
n-grams that share that context or a longer one, so those contexts can be counted within the shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tabscore.cluster import (
    broadcast,
    checkpoint,
    get_shuffle_partitions,
    get_task_slots,
)
from tabscore.llm.arrays import hash_to_buckets, find_sorted_indices
from tabscore.llm.context_mixing import ContextConfig, ContextCounts
from tabscore.operators.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    sum_arrays,
    column_to_numpy,
)

GRAMS_PER_SHARD = 250_000
MIN_SHARDS = 4
MAX_HOT_CONTEXTS_PER_ORDER = 4096

_GRAM_SAMPLE_SIZE = 64 * MAX_HOT_CONTEXTS_PER_ORDER


def get_gram_array(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``gram`` column as a uint64 array."""
    return column_to_numpy(batch, "gram").view(np.uint64)


def map_shards(
    df: DataFrame,
    config: ContextConfig,
    shard_fn: Callable[[pa.Table, ContextCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard of ``(gram, times, draw)`` and checkpoint the result.

    ``draw`` is a row hash. ``shard_fn`` receives the shard sorted by it, plus its context counts.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_shards = max(MIN_SHARDS, math.ceil(n_rows / GRAMS_PER_SHARD))
    hot_keys = _find_hot_contexts(df, n_rows, config)

    def assign_shards(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            shard_keys = column_to_numpy(batch, "draw").view(np.uint64)
            for keys in reversed(config.keys(get_gram_array(batch))):
                shard_keys = np.where(
                    find_sorted_indices(hot_keys, keys) < 0, keys, shard_keys
                )
            yield batch.append_column(
                "shard", pa.array(hash_to_buckets(shard_keys, 48) % n_shards)
            )

    def process_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        frequencies = column_to_numpy(shard, "times")
        return shard_fn(
            shard,
            config.count(
                get_gram_array(shard), frequencies, hot_keys, broadcast_counts.value
            ),
        )

    with broadcast(spark, _count_next_bytes(df, hot_keys, config)) as broadcast_counts:
        sharded_df = map_batches(df, assign_shards, f"{df.schema.toDDL()}, shard long")
        shards = sharded_df.repartition(get_shuffle_partitions(spark), "shard").groupBy(
            "shard"
        )
        return checkpoint(shards.applyInArrow(process_shard, schema))


def _find_hot_contexts(df: DataFrame, n_rows: int, config: ContextConfig) -> np.ndarray:
    """Return the sorted keys of contexts frequent enough to skew a shard.

    They are estimated from a uniform sample. This affects only where a context is counted, not the
    counts themselves.
    """
    stride = max(1, math.ceil(n_rows / _GRAM_SAMPLE_SIZE))
    sample = get_gram_array(
        df.filter(pmod("draw", lit(stride)) == 0).select("gram").toArrow()
    )
    keys, counts = np.unique(config.keys(sample), return_counts=True)
    return keys[counts > max(1, len(sample) / MAX_HOT_CONTEXTS_PER_ORDER)]


def _count_next_bytes(
    df: DataFrame, hot_keys: np.ndarray, config: ContextConfig
) -> np.ndarray:
    """Count how often each byte follows each hot context across the whole table."""
    shape = (len(hot_keys), 256)

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in coalesce_batches(batches):
            grams = get_gram_array(batch)
            frequencies = column_to_numpy(batch, "times").astype(float)
            next_bytes = config.last_bytes(grams)
            for keys in config.keys(grams):
                flat_indices = find_sorted_indices(hot_keys, keys) * 256 + next_bytes
                np.add.at(
                    counts.ravel(),
                    flat_indices[flat_indices >= 0],
                    frequencies[flat_indices >= 0],
                )
        return counts

    gram_counts = df.select("gram", "times").coalesce(get_task_slots(df.sparkSession))
    return sum_arrays(gram_counts, count_partition, shape)
