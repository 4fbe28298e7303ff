"""ROC curves and AUC for any number of groups of any size.

Inputs must have the true label in ``actual`` (0 or 1) and a score that is neither null nor NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from tabscore.cluster import checkpoint
from tabscore.functions.literals import array_literal
from tabscore.functions.numbers import wide
from tabscore.operators.ordering import (
    RANGE_COLUMN,
    number_rows,
    prefix_scan,
    sum_before,
    whole,
    with_range_ids,
)

# Each class is summarised by this many quantiles, each with relative rank error of at most
# 1 / SKETCH_ACCURACY. This bounds the error in a class's CDF by 0.00035, and in AUC by twice that.
SKETCH_QUANTILES = 2000
SKETCH_ACCURACY = 10_000


def score_counts(df: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct ``score`` in each group."""
    return df.groupBy(*groups, col(score).alias("score")).agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
    )


def roc_auc(
    df: DataFrame, groups: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` for each group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, counting
    ties as half. It is null for a group with only one class.
    """
    return auc_of_counts(score_counts(df, groups, score), groups)


def auc_of_counts(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``roc_auc`` from pre-aggregated counts in the ``score_counts`` format."""
    bucketed_df = with_range_ids(checkpoint(counts_df), ["score"], groups)
    n_lower = sum_before(
        "negatives", Window.partitionBy(*groups, RANGE_COLUMN).orderBy("score")
    )
    ranges_df = (
        bucketed_df.withColumn("half_pairs", _half_pairs(n_lower))
        .groupBy(*groups, RANGE_COLUMN)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "half_pairs")
            ]
        )
    )
    return auc_of_ranges(ranges_df, groups)


def _half_pairs(lower_negatives: Column) -> Column:
    """Return 2 * concordant pairs + tied pairs for the positives at one score."""
    return wide(col("positives")) * wide(2 * lower_negatives + col("negatives"))


def auc_of_ranges(ranges_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Combine partial aggregates over score ranges into one AUC per group.

    Each range provides its own ``positives``, ``negatives`` and ``half_pairs`` (2 * concordant
    pairs + tied pairs). Counting uses integer arithmetic, so equal rankings give equal AUCs.
    """
    n_lower = sum_before("negatives", Window.partitionBy(*groups).orderBy(RANGE_COLUMN))
    cross_range_half_pairs = wide(col("positives")) * wide(2 * n_lower)
    totals_df = (
        ranges_df.withColumn("half_pairs", col("half_pairs") + cross_range_half_pairs)
        .groupBy(*groups)
        .agg(
            coalesce(F.sum("positives"), lit(0)).alias("n_positive"),
            coalesce(F.sum("negatives"), lit(0)).alias("n_negative"),
            F.sum("half_pairs").cast("double").alias("half_pairs"),
        )
    )
    auc = try_divide(col("half_pairs"), 2.0 * col("n_positive") * col("n_negative"))
    return totals_df.select(*groups, "n_positive", "n_negative", auc.alias("auc"))


def mean_auc(fold_aucs: Sequence[float | None]) -> float | None:
    """Return the unweighted mean of the fold AUCs, or ``None`` if any of them is ``None``."""
    return None if None in fold_aucs else fmean(fold_aucs)


def argmax_mean_auc(candidates: Sequence[Sequence[float | None]]) -> int:
    """Return the index of the first candidate with the highest ``mean_auc``."""
    return max(
        range(len(candidates)), key=lambda index: mean_auc(candidates[index]) or 0.0
    )


def roc_points(
    df: DataFrame, groups: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute each group's ROC curve points: ``threshold``, ``fp``, ``tp``, ``fpr`` and ``tpr``.

    Returns one point per distinct score, dropping intermediate points between two identical steps,
    plus a starting point at the origin with a null threshold.
    """
    counts_df = checkpoint(score_counts(df, groups, score))
    classes = ["negatives", "positives"]
    steps_df = prefix_scan(
        counts_df, [-col("score")], groups, sums=classes, following=classes
    )
    is_first = col("negatives_before") + col("positives_before") == 0
    is_intermediate = array(*classes) == array(*[f"{c}_next" for c in classes])

    def build_point(threshold: Column, fp: Column, tp: Column) -> Column:
        return struct(
            threshold.cast("double").alias("threshold"),
            fp.cast("bigint").alias("fp"),
            tp.cast("bigint").alias("tp"),
        )

    origin = build_point(lit(None), lit(0), lit(0))
    point = build_point(col("score"), *[col(f"{c}_before") + col(c) for c in classes])
    points = when(is_first, array(origin, point)).otherwise(array(point))
    return (
        steps_df.filter(is_first | ~is_intermediate)
        .select(*groups, "negatives_total", "positives_total", inline(points))
        .withColumn("fpr", try_divide("fp", "negatives_total"))
        .withColumn("tpr", try_divide("tp", "positives_total"))
        .drop("negatives_total", "positives_total")
    )


def roc_curve(
    df: DataFrame, groups: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Return ``roc_points`` with each point's index along the curve in ``point_no``."""
    points_df = checkpoint(roc_points(df, groups, score))
    numbered_df = number_rows(points_df, ["fp", "tp"], groups, name="point_no")
    return numbered_df.select(
        *groups, "point_no", "threshold", "fp", "tp", "fpr", "tpr"
    )


def trapezoid_area(
    points_df: DataFrame, x: str, y: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``area`` under each group's non-decreasing curve using the trapezoidal rule.

    The area is null unless at least two points have non-null coordinates.
    """
    valid_df = checkpoint(points_df.select(*groups, x, y).dropna(subset=[x, y]))
    segments_df = prefix_scan(valid_df, [x, y], groups, following=[x, y])
    segment_area = (col(f"{x}_next") - col(x)) * (col(f"{y}_next") + col(y)) / 2
    return segments_df.groupBy(*groups).agg(F.sum(segment_area).alias("area"))


def _sketched_counts(df: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    """Compute ``score_counts`` over ``SKETCH_QUANTILES`` approximate quantiles of each class.

    Runs in one pass without a sort. ``n_positive`` and ``n_negative`` hold the true class sizes.
    """
    percentiles = [
        (index + 0.5) / SKETCH_QUANTILES for index in range(SKETCH_QUANTILES)
    ]
    quantiles = percentile_approx(
        score, array_literal(percentiles, "double"), SKETCH_ACCURACY
    )
    is_positive = col("actual") == 1
    return (
        df.groupBy(*groups, "actual")
        .agg(count("*").alias("size"), quantiles.alias("quantiles"))
        .select(*groups, "actual", "size", explode("quantiles").alias("score"))
        .groupBy(*groups, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("size")).otherwise(0)).alias("n_positive"),
            F.max(when(~is_positive, col("size")).otherwise(0)).alias("n_negative"),
        )
    )


def approx_roc_auc(
    df: DataFrame, groups: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Estimate ``roc_auc`` to within 0.001 without ranking rows, regardless of ties or skew."""
    n_lower = sum_before("negatives", Window.partitionBy(*groups).orderBy("score"))
    max_half_pairs = 2.0 * F.sum("positives") * F.sum("negatives")
    return (
        _sketched_counts(df, groups, score)
        .withColumn("half_pairs", _half_pairs(n_lower).cast("double"))
        .groupBy(*groups)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            try_divide(F.sum("half_pairs"), max_half_pairs).alias("auc"),
        )
    )


def approx_roc_curve(
    df: DataFrame, groups: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Estimate ``tpr`` at each ``fpr_percent`` from 0 to 100, for plotting.

    Every point lies within 0.001 of the exact curve. Single-class groups are omitted.
    """
    window = Window.partitionBy(*groups).orderBy(desc("score"))
    fp_per_pct = SKETCH_QUANTILES // 100
    fp = col("fp")
    tp = col("tp")
    fpr_pct = col("fpr_percent")
    first_pct = ceil(fp / fp_per_pct).cast("int")
    last_pct = floor((fp + col("negatives")) / fp_per_pct).cast("int")
    fraction = coalesce(
        try_divide(fpr_pct * fp_per_pct - fp, col("negatives")), lit(1.0)
    )
    return (
        _sketched_counts(df, groups, score)
        .withColumns(
            {
                "fp": sum_before("negatives", window),
                "tp": sum_before("positives", window),
                "sketched": F.sum(col("positives") + col("negatives")).over(
                    whole(window)
                ),
            }
        )
        .filter((col("sketched") == 2 * SKETCH_QUANTILES) & (first_pct <= last_pct))
        .withColumn("fpr_percent", explode(sequence(first_pct, last_pct)))
        .groupBy(*groups, "fpr_percent")
        .agg((F.max(tp + fraction * col("positives")) / SKETCH_QUANTILES).alias("tpr"))
    )
