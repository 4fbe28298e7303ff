"""Running totals and row numbers over groups of any size.

A plain window processes each group in a single task. These operators instead range-partition the
rows by sort key, run the window within each range, and add offsets from a small table of per-range
totals. A skewed group that holds most of the rows simply spans most of the ranges.

These operators read their input more than once, so pass a table scan or a checkpointed DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tabscore.cluster import checkpoint, get_shuffle_partitions
from tabscore.functions.literals import array_literal
from tabscore.operators.skew import broadcast_or_salted_join

RANGE_COLUMN = "_range"
RANGES_PER_PARTITION = 8
MAX_RANGES = 65_536

SortKeys = Sequence[Column | str]


def with_range_ids(
    rows: DataFrame, order: SortKeys, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``RANGE_COLUMN``, a range id that is non-decreasing by ``groups`` and then ``order``.

    Fewer than ``MAX_RANGES`` boundary keys are sampled by hash. They are embedded as literals, so
    range assignment is deterministic across task retries.
    """
    keys = {
        f"_key_{index}": col(key) if isinstance(key, str) else key
        for index, key in enumerate([*groups, *order])
    }
    keyed_df = rows.withColumns(keys)
    n_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), MAX_RANGES
    )
    sampled_keys = _sample_boundary_keys(keyed_df.select(*keys), n_ranges - 1)
    if not sampled_keys:
        return rows.withColumn(RANGE_COLUMN, lit(0))
    strides = [2**bit for bit in reversed(range(len(sampled_keys).bit_length()))]
    sampled_keys += sampled_keys[-1:] * (sum(strides) - len(sampled_keys))
    types = dict(keyed_df.dtypes)
    boundaries = [
        (col(name), array_literal(values, types[name]))
        for name, values in zip(keys, zip(*sampled_keys))
    ]

    def search_step(lower_index: Column, stride: Column) -> Column:
        probe_index = lower_index + stride
        reaches_boundary = None
        for key, values in reversed(boundaries):
            is_at_or_above = key >= values[probe_index]
            reaches_boundary = (
                is_at_or_above
                if reaches_boundary is None
                else when(key == values[probe_index], reaches_boundary).otherwise(
                    is_at_or_above
                )
            )
        return when(reaches_boundary, probe_index).otherwise(lower_index)

    binary_search = aggregate(array_literal(strides, "int"), lit(-1), search_step) + 1
    # Keep the range id non-nullable, or a join on it would duplicate the search in a null filter.
    return keyed_df.withColumn(RANGE_COLUMN, coalesce(binary_search, lit(0))).drop(
        *keys
    )


def _sample_boundary_keys(keys: DataFrame, count: int) -> list[tuple]:
    """Return a sorted, uniform sample of at most ``count`` distinct keys."""
    hashed = keys.dropna().select(struct("*").alias("key"), xxhash64("*").alias("draw"))
    sampled = hashed.groupBy(pmod("draw", lit(count))).agg(min_by("key", "draw"))
    return sorted(tuple(key) for _, key in sampled.collect())


def whole(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with an unbounded frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the running sum over ``window``, excluding the current row; 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))


def _range_offsets(
    ranged: DataFrame,
    order: SortKeys,
    groups: Sequence[str],
    sums: Sequence[str],
    following: Sequence[str] = (),
) -> DataFrame:
    """Compute subtotals, offsets, group totals and the next range's first values per group and range."""
    group_window = Window.partitionBy(*groups).orderBy(RANGE_COLUMN)
    return (
        ranged.groupBy(*groups, RANGE_COLUMN)
        .agg(
            *[F.sum(name).alias(f"{name}_in_range") for name in sums],
            *[min_by(name, struct(*order)).alias(f"{name}_next") for name in following],
        )
        .withColumns(
            {
                f"{name}_before": sum_before(f"{name}_in_range", group_window)
                for name in sums
            }
            | {
                f"{name}_total": F.sum(f"{name}_in_range").over(whole(group_window))
                for name in sums
            }
            | {
                f"{name}_next": lead(f"{name}_next").over(group_window)
                for name in following
            }
        )
    )


def scan_ranges(
    ranged: DataFrame,
    order: SortKeys,
    groups: Sequence[str] = (),
    sums: Sequence[str] = (),
    following: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Prefix-scan each group in ``order``. Requires ``RANGE_COLUMN`` and shuffles the rows once.

    For each column ``x`` in ``sums``, adds ``x_before``, its sum over the group's preceding rows,
    and ``x_total``. For each in ``following``, adds ``x_next``, its value in the group's next row.

    ``derived`` defines keys of ``order`` that are cheaper to compute after the shuffle than to
    shuffle. It cannot be combined with ``following``, which needs the sort keys beforehand.
    """
    scan_input = ranged
    if derived:
        # Fix the partition count, or Spark would coalesce by partition sizes that exclude these keys.
        n_partitions = get_shuffle_partitions(ranged.sparkSession)
        scan_input = ranged.repartition(
            n_partitions, *groups, RANGE_COLUMN
        ).withColumns(dict(derived))
    range_window = Window.partitionBy(*groups, RANGE_COLUMN).orderBy(*order)
    local_cols = {f"_{name}_before": sum_before(name, range_window) for name in sums}
    local_cols |= {f"_{name}_next": lead(name).over(range_window) for name in following}
    global_cols = {
        f"{name}_before": col(f"_{name}_before") + col(f"{name}_before")
        for name in sums
    }
    global_cols |= {
        f"{name}_next": coalesce(f"_{name}_next", f"{name}_next") for name in following
    }
    offsets = _range_offsets(ranged, order, groups, sums, following)
    # The window output is already partitioned and sorted for a sort-merge join.
    return (
        scan_input.withColumns(local_cols)
        .join(offsets.hint("merge"), [*groups, RANGE_COLUMN])
        .withColumns(global_cols)
        .select(*ranged.columns, *offsets.columns[len(groups) + 1 :])
        .drop(RANGE_COLUMN, *[f"{name}_in_range" for name in sums])
    )


def prefix_scan(
    rows: DataFrame,
    order: SortKeys,
    groups: Sequence[str] = (),
    sums: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Run ``scan_ranges`` with range boundaries sampled from ``rows``.

    ``order`` is ascending and must be unique within each group. No key may be null or NaN.
    """
    return scan_ranges(
        with_range_ids(rows, order, groups), order, groups, sums, following
    )


def number_rows(
    rows: DataFrame, order: SortKeys, groups: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Add consecutive, 0-based row numbers within each group."""
    numbered = prefix_scan(
        rows.withColumn("_one", lit(1)), order, groups, sums=["_one"]
    )
    return numbered.withColumnRenamed("_one_before", name).drop("_one", "_one_total")


def assign_blocks(
    rows: DataFrame,
    key: str,
    groups: Sequence[str],
    block_fn: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    """Add column ``name`` as ``block_fn(position)`` for each group's rows in ``key`` order.

    ``block_fn`` must be non-decreasing. Only ranges spanning multiple blocks are shuffled and sorted.
    """
    ranged = with_range_ids(rows, [key], groups).withColumn("_one", lit(1))
    offset = col("_one_before")
    start = col("_start")
    spans_blocks = block_fn(offset) != block_fn(offset + col("_one_in_range") - 1)
    ranges = _range_offsets(ranged, [key], groups, ["_one"]).select(
        *groups, RANGE_COLUMN, offset.alias("_start"), spans_blocks.alias("_is_cut")
    )
    joined = broadcast_or_salted_join(
        ranged, ranges, [*groups, RANGE_COLUMN], salt_by=key
    ).drop(RANGE_COLUMN)
    single_block_df = joined.filter(~col("_is_cut")).select(
        *rows.columns, block_fn(start).alias(name)
    )
    multi_block_df = prefix_scan(
        checkpoint(joined.filter("_is_cut")), [key], [*groups, "_start"], sums=["_one"]
    )
    return single_block_df.union(
        multi_block_df.select(*rows.columns, block_fn(start + offset))
    )


def filter_by_cumulative_size(
    rows: DataFrame,
    order: SortKeys,
    groups: Sequence[str],
    size: str,
    predicate: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Keep the rows whose cumulative ``size`` interval satisfies ``predicate(start, end, total)``.

    The predicate is applied to entire ranges first, so pruned ranges are never shuffled or sorted.
    """
    ranged = with_range_ids(rows, order, groups)
    join_keys = [*groups, RANGE_COLUMN]
    start = col(f"{size}_before")
    total = col(f"{size}_total")
    offsets = _range_offsets(ranged, order, groups, [size])
    matching_ranges = offsets.filter(
        predicate(start, start + col(f"{size}_in_range"), total)
    )
    range_window = Window.partitionBy(*join_keys).orderBy(*order)
    return (
        broadcast_or_salted_join(ranged, matching_ranges, join_keys, salt_by=size)
        .withColumn(f"{size}_before", start + sum_before(size, range_window))
        .filter(predicate(start, start + col(size), total))
        .select(*rows.columns)
    )
