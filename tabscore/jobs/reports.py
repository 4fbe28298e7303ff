"""Human-readable reports, written under ``report/`` in each job's output directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabscore.cluster import checkpoint, run_concurrently
from tabscore.functions.scores import accuracy, decide, f1
from tabscore.operators.decisions import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from tabscore.operators.roc import roc_auc, roc_points
from tabscore.sources.csv_io import write_csv

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
MAX_LOGGED_ROWS = 20


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a DataFrame of bounded size as a single CSV file and log its first rows."""
    write_csv(df.coalesce(1), f"{output_dir}/report/{name}")
    if log.isEnabledFor(logging.INFO):
        lines = df.sparkSession.read.text(f"{output_dir}/report/{name}").take(
            MAX_LOGGED_ROWS + 1
        )
        log.info("%s\n%s", name, "\n".join(line.value for line in lines))


def first_rows(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by id."""
    return df.orderBy("id").limit(num_rows)


def write_evaluation_report(
    scored_df: DataFrame, threshold: float, output_dir: str
) -> None:
    """Write AUC, the ROC curve and metrics at ``threshold`` for ``(actual, probability)`` rows."""
    predictions_df = scored_df.withColumn(
        "prediction", decide(col("probability"), threshold)
    )
    counts_df = checkpoint(confusion_counts(predictions_df))

    def write_summary() -> None:
        auc = lit(roc_auc(scored_df).first().auc).cast("double").alias("auc")
        summary_df = counts_df.select(
            auc, lit(threshold).alias("threshold"), accuracy(), f1()
        )
        write_report(summary_df, output_dir, "summary")

    def write_roc_curve() -> None:
        write_csv(
            roc_points(scored_df).orderBy("fp", "tp"), f"{output_dir}/report/roc_curve"
        )

    run_concurrently(
        scored_df.sparkSession,
        write_summary,
        write_roc_curve,
        lambda: write_report(
            confusion_matrix(counts_df), output_dir, "confusion_matrix"
        ),
        lambda: write_report(
            classification_report(counts_df), output_dir, "classification_report"
        ),
    )
