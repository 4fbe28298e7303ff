"""Apply a function to each group when group sizes may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from tabscore.cluster import (
    checkpoint,
    new_scratch_path,
    ship_package,
    get_shuffle_partitions,
    run_concurrently,
)
from tabscore.operators.skew import broadcast_or_salted_join


def apply_by_size(
    df: DataFrame,
    group_cols: Sequence[str],
    local_fn: Callable[[pa.Table], pa.Table],
    distributed_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    max_task_rows: int,
) -> DataFrame:
    """Apply one of two equivalent functions per group, returning its keys and ``schema`` columns.

    A group of at most ``max_task_rows`` rows is passed to ``local_fn`` in a single task. Each larger
    group is written to its own partition and passed to ``distributed_fn`` as a DataFrame, so it can
    be processed in parallel. ``df`` is read more than once.
    """
    spark = df.sparkSession
    key_fields = [df.schema[name] for name in group_cols]
    large_groups = checkpoint(
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > max_task_rows)
        .select(*group_cols, monotonically_increasing_id().alias("large_group"))
    )
    tagged_df = broadcast_or_salted_join(
        df, large_groups, group_cols, salt_by="id", how="left"
    )
    is_small = col("large_group").isNull()

    def process_small_group(table: pa.Table) -> pa.Table:
        result = local_fn(table)
        key_cols = {
            name: pa.repeat(table[name][0], result.num_rows) for name in group_cols
        }
        return pa.table(key_cols | dict(zip(result.column_names, result.columns)))

    def process_large_group(scratch_path: str, group: Row) -> DataFrame:
        result = distributed_fn(
            spark.read.parquet(f"{scratch_path}/large_group={group.large_group}")
        )
        key_cols = [
            lit(group[key.name]).cast(key.dataType).alias(key.name)
            for key in key_fields
        ]
        return result.select(*key_cols, "*")

    ship_package(spark)
    result = (
        tagged_df.filter(is_small)
        .repartition(get_shuffle_partitions(spark), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(
            process_small_group, StructType([*key_fields, *StructType.fromDDL(schema)])
        )
    )
    if large_groups.isEmpty():
        return result
    scratch_path = new_scratch_path(spark, "large-groups")
    tagged_df.filter(~is_small).write.partitionBy("large_group").parquet(scratch_path)
    jobs = [
        partial(process_large_group, scratch_path, group)
        for group in large_groups.toLocalIterator()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs), result)
