"""Deterministic holdout splits, folds, samples and class weights.

Rows are shuffled by a hash of their ``id`` instead of a random number generator, so assignments do
not depend on partitioning, input order or task retries. ``label`` must be 0 or 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    lit,
    md5,
    min_by,
    struct,
    substring,
    when,
)

from tabscore.cluster import get_shuffle_partitions
from tabscore.functions.numbers import wide
from tabscore.operators.ordering import (
    RANGE_COLUMN,
    RANGES_PER_PARTITION,
    assign_blocks,
    scan_ranges,
    sum_before,
)
from tabscore.operators.skew import salted_join

SEED = 42
VALIDATION_FRACTION = Fraction(1, 5)
N_FOLDS = 5
NO_FOLD = -1
SAMPLE_SIZE = 1000


def shuffle_key(seed: int = SEED) -> Column:
    """Build a pseudorandom sort key: the MD5 of ``<seed>:<id>``, with ``id`` as the tiebreaker."""
    digest = md5(concat(lit(f"{seed}:"), col("id").cast("string")))
    return struct(digest.alias("digest"), col("id"))


def _with_shuffled_ranges(df: DataFrame, seed: int) -> DataFrame:
    """Add the shuffle key and a range ID from its hash prefix. Uniform hashes keep ranges even."""
    n_digits = len(
        f"{RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession):x}"
    )
    hash_prefix = conv(substring("_place.digest", 1, n_digits), 16, 10).cast("int")
    return df.withColumn("_place", shuffle_key(seed)).withColumn(
        RANGE_COLUMN, coalesce(hash_prefix, lit(0))
    )


def stratified_split(
    df: DataFrame,
    fraction: Fraction = VALIDATION_FRACTION,
    names: tuple[str, str] = ("train", "valid"),
    label_col: str = "label",
    groups: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``, assigning exactly ``ceil(fraction * n)`` rows per group to ``names[1]``.

    The holdout is stratified by ``label_col``, and the remaining rows get ``names[0]``. Only each
    class's cutoff key is needed, so the full DataFrame is never sorted.
    """
    strata = [*groups, label_col]
    cutoffs_df = _holdout_boundaries(
        df.select(*strata, "id"), fraction, label_col, groups, seed
    )
    if groups:
        with_cutoff_df = salted_join(df, cutoffs_df, strata, salt_by="id", how="left")
    else:
        cutoff = lit(None).cast(cutoffs_df.schema["_cut"].dataType)
        for label, (digest, last_id) in cutoffs_df.collect():
            class_cutoff = struct(lit(digest).alias("digest"), lit(last_id).alias("id"))
            cutoff = when(col(label_col) == label, class_cutoff).otherwise(cutoff)
        with_cutoff_df = df.withColumn("_cut", cutoff)
    subset = when(shuffle_key(seed) <= col("_cut"), names[1]).otherwise(names[0])
    return with_cutoff_df.select(*df.columns, subset.alias("subset"))


def _holdout_boundaries(
    df: DataFrame, frac: Fraction, label_col: str, groups: Sequence[str], seed: int
) -> DataFrame:
    """Return the shuffle key of the last holdout row in each stratum with a non-zero quota."""
    keys = [*groups, label_col, RANGE_COLUMN]
    bucketed_df = _with_shuffled_ranges(df, seed)
    class_window = Window.partitionBy(*groups, label_col)
    total, size = col("total"), col("size")
    n_holdout = _floor_divide(
        total * frac.numerator + frac.denominator - 1, frac.denominator
    )
    # With two classes, the largest remainder method is rounding to nearest; ties go to class 0.
    quota = _floor_divide(
        2 * wide(n_holdout) * wide(size) + total - col(label_col), 2 * total
    )
    cutoff_ranges_df = (
        bucketed_df.groupBy(*keys)
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy(*groups)))
        .withColumn("size", F.sum("count").over(class_window))
        .withColumn(
            "needed", quota - sum_before("count", class_window.orderBy(RANGE_COLUMN))
        )
        .filter(col("needed").between(1, col("count")))
        .select(*keys, "needed")
    )
    return (
        bucketed_df.join(
            cutoff_ranges_df if groups else broadcast(cutoff_ranges_df), keys
        )
        .withColumn(
            "position", F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .filter(col("position") == col("needed"))
        .select(*groups, label_col, col("_place").alias("_cut"))
    )


def _floor_divide(numerator: Column, denominator: Column | int) -> Column:
    return call_function("div", numerator, lit(denominator))


def with_shuffled_folds(
    df: DataFrame, n_folds: int = N_FOLDS, name: str = "fold", seed: int = SEED
) -> DataFrame:
    """Assign stratified folds round-robin within each class, in shuffle key order."""
    bucketed_df = (
        _with_shuffled_ranges(df, seed).drop("_place").withColumn("_one", lit(1))
    )
    # Recompute the digest after the shuffle: it is four times as long as the id and barely compresses.
    digest = {"_digest": shuffle_key(seed)["digest"]}
    ranked_df = scan_ranges(
        bucketed_df, ["_digest", "id"], ["label"], sums=["_one"], derived=digest
    )
    return ranked_df.select(
        *df.columns, (col("_one_before") % n_folds).cast("int").alias(name)
    )


def with_ordered_folds(
    df: DataFrame, n_folds: int = N_FOLDS, name: str = "fold"
) -> DataFrame:
    """Assign stratified folds by splitting each class into contiguous blocks in ``id`` order.

    Block sizes match a round-robin allocation of all labels, starting with the class of the first
    row. This keeps both class proportions and fold sizes as balanced as possible.
    """
    label = col("label")
    counts = [count_if(label == value) for value in (0, 1)]
    first_class, n_rows, *class_sizes = df.agg(
        min_by(label, "id"), count("*"), *counts
    ).first()

    def get_fold_ends(class_label: int) -> Iterator[int]:
        class_offset = (
            0 if class_label == first_class else n_rows - class_sizes[class_label]
        )
        base_size, remainder = divmod(class_sizes[class_label], n_folds)
        fold_offsets = [(fold - class_offset) % n_folds for fold in range(n_folds - 1)]
        return accumulate(base_size + (offset < remainder) for offset in fold_offsets)

    def assign_fold(position: Column) -> Column:
        fold = lit(0)
        for negative_end, positive_end in zip(get_fold_ends(0), get_fold_ends(1)):
            fold_end = when(label == 1, positive_end).otherwise(negative_end)
            fold = fold + (position >= fold_end).cast("int")
        return fold

    return assign_blocks(df, "id", ["label"], assign_fold, name)


def sample_rows(df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Return the first ``size`` rows in shuffle key order, with a 1-based ``sample_no``."""
    sample_df = df.withColumn("_place", shuffle_key(seed)).orderBy("_place").limit(size)
    row_number = F.row_number().over(Window.orderBy("_place"))
    return sample_df.select(*df.columns, row_number.alias("sample_no"))


def class_weights(n_negative: int, n_positive: int) -> tuple[float, float]:
    """Return weights for classes 0 and 1 that scale each to the size of the majority class."""
    if not n_negative or not n_positive:
        return 1.0, 1.0
    n_majority = max(n_negative, n_positive)
    return n_majority / n_negative, n_majority / n_positive


def with_balance_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column so that both classes contribute equally to training."""
    is_positive = col("label") == 1
    weights = class_weights(
        *df.agg(count_if(~is_positive), count_if(is_positive)).first()
    )
    return df.withColumn("weight", when(is_positive, weights[1]).otherwise(weights[0]))
