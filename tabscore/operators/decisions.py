"""Binary classification metrics and decision threshold tuning.

Each group is first aggregated to a fixed number of counts, so skewed group sizes do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    when,
)

from tabscore.functions.scores import accuracy, f1, precision, recall
from tabscore.operators.ordering import whole

# Candidate thresholds, in hundredths, and the fallback when none yields a true positive.
MODEL_CUTOFFS = range(10, 90)
BLEND_CUTOFFS = range(20, 81)
DEFAULT_THRESHOLD = 0.5

# The cells of a confusion matrix, as (actual, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group from ``actual`` and ``prediction``."""
    return df.groupBy(*group_cols).agg(
        *[
            count_if(
                (col("actual") == actual) & (col("prediction") == predicted)
            ).alias(name)
            for name, (actual, predicted) in CONFUSION_CELLS.items()
        ]
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows of ``actual``, ``prediction`` and ``n_rows``."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("prediction"),
            col(name).alias("n_rows"),
        )
        for name, (actual, predicted) in sorted(
            CONFUSION_CELLS.items(), key=lambda cell: cell[1]
        )
    ]
    return counts.select(*group_cols, inline(array(*cells)))


def classification_report(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support for each class present in ``confusion_counts``.

    Two extra rows hold the macro and support-weighted averages. Accuracy is repeated on every row.
    """

    def class_counts(label: str, *cells: str) -> Column:
        renamed = [col(cell).alias(name) for cell, name in zip(cells, CONFUSION_CELLS)]
        return struct(lit(label).alias("line"), *renamed)

    def average(label: str, weight: Column) -> Column:
        means = [
            (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
            for name in metric_cols
        ]
        return struct(
            lit(label).alias("line"), *means, F.sum("support").alias("support")
        )

    metric_cols = ("precision", "recall", "f1")
    per_class = array(
        class_counts("no", "tn", "fn", "fp", "tp"),
        class_counts("yes", *CONFUSION_CELLS),
    )
    support = (col("tp") + col("fn")).alias("support")
    class_metrics = (
        counts.select(*group_cols, inline(per_class))
        .filter(col("tp") + col("fp") + col("fn") > 0)
        .select(*group_cols, "line", precision(), recall(), f1(), support, accuracy())
    )
    report_rows = concat(
        sort_array(collect_list(struct("line", *metric_cols, "support"))),
        array(average("macro avg", lit(1)), average("weighted avg", col("support"))),
    )
    report = class_metrics.groupBy(*group_cols, "accuracy").agg(
        report_rows.alias("lines")
    )
    return report.select(*group_cols, inline("lines"), "accuracy")


def cutoff_counts(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per bucket ``cell``, the score floored to hundredths."""
    # Flooring score * 100 would put 0.29 into bucket 28, so compare with the threshold itself.
    nearest = rint(col(score) * 100)
    bucket = nearest.cast("int") - (col(score) < nearest / 100).cast("int")
    return df.groupBy(*group_cols, bucket.alias("cell")).agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
    )


def _confusion_by_cell(
    counts: DataFrame, group_cols: Sequence[str], cutoffs: range
) -> DataFrame:
    """Compute the confusion counts shared by all thresholds from ``first_k`` up to each ``cell``."""
    desc_window = Window.partitionBy(*group_cols).orderBy(desc("cell"))
    tp = F.sum("positives").over(desc_window)
    fp = F.sum("negatives").over(desc_window)
    return counts.select(
        *group_cols,
        "cell",
        greatest(lead("cell").over(desc_window) + 1, lit(cutoffs[0])).alias("first_k"),
        lag("cell").over(desc_window).isNull().alias("is_highest"),
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("positives").over(whole(desc_window)) - tp).alias("fn"),
        (F.sum("negatives").over(whole(desc_window)) - fp).alias("tn"),
    )


def threshold_sweep(
    counts: DataFrame, group_cols: Sequence[str] = (), cutoffs: range = MODEL_CUTOFFS
) -> DataFrame:
    """Compute confusion counts and metrics at each threshold ``k / 100`` from ``cutoff_counts``."""
    last_k = least(when(~col("is_highest"), col("cell")), lit(cutoffs[-1]))
    # Above a group's highest score, nothing is predicted positive.
    meets_threshold = (col("k") <= col("cell")).cast("int")
    return (
        _confusion_by_cell(counts, group_cols, cutoffs)
        .filter(col("first_k") <= last_k)
        .withColumn("k", explode(sequence("first_k", last_k)))
        .select(
            *group_cols,
            "k",
            (col("tp") * meets_threshold).alias("tp"),
            (col("fp") * meets_threshold).alias("fp"),
            (col("fn") + col("tp") * (1 - meets_threshold)).alias("fn"),
            (col("tn") + col("fp") * (1 - meets_threshold)).alias("tn"),
        )
        .select("*", precision(), recall(), f1(), accuracy())
    )


def best_threshold(
    counts: DataFrame, group_cols: Sequence[str] = (), cutoffs: range = MODEL_CUTOFFS
) -> DataFrame:
    """Return each group's ``n_rows``, best ``f1`` and the lowest ``threshold`` that achieves it.

    Takes the output of ``cutoff_counts``. Uses the default threshold if F1 is 0 for all candidates.
    """
    in_range = col("first_k") <= least(col("cell"), lit(cutoffs[-1]))
    candidate = when(
        in_range & (col("tp") > 0), struct(f1(), (-col("first_k")).alias("k"))
    )
    n_rows = F.max(col("tp") + col("fp"))
    return (
        _confusion_by_cell(counts, group_cols, cutoffs)
        .groupBy(*group_cols)
        .agg(coalesce(n_rows, lit(0)).alias("n_rows"), F.max(candidate).alias("best"))
        .select(
            *group_cols,
            "n_rows",
            coalesce(-col("best.k") / 100, lit(DEFAULT_THRESHOLD)).alias("threshold"),
            coalesce(col("best.f1"), lit(0.0)).alias("f1"),
        )
    )


def tune_threshold(
    df: DataFrame, score: str = "probability", cutoffs: range = MODEL_CUTOFFS
) -> float:
    """Return the threshold that maximises F1 over the whole DataFrame."""
    return (
        best_threshold(cutoff_counts(df, score=score), cutoffs=cutoffs)
        .first()
        .threshold
    )
