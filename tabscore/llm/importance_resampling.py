"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models, bags of hashed unigrams and bigrams, are fitted: one on target text and one
on all raw text. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and keeping the top k samples k documents without
replacement, in proportion to their weights.

Models over all buckets detect document-wide differences, but a few toxic words in otherwise good
text are lost in sampling noise. ``select_by_quality_and_toxicity`` therefore runs a second pass
with models restricted to the discriminative buckets.

Joins never shuffle document text. Model size is bounded, and the k-th key is found from cumulative
counts without a global sort.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from tabscore.cluster import broadcast, checkpoint, spread
from tabscore.llm.arrays import rebatch_by_text_size
from tabscore.llm.expressions import null_to_empty, uniform_draw
from tabscore.llm.ngram_counts import (
    BLOCK_BYTES,
    BucketMapping,
    count_ngrams,
    find_discriminative_buckets,
)
from tabscore.operators.batches import Batches, map_batches
from tabscore.operators.ordering import filter_by_cumulative_size, prefix_scan

BUCKET_BITS = 16
FINE_BUCKET_BITS = 20
MAX_LABELS = 500_000
# Cost of rejecting a positive document in the second pass, relative to keeping a negative one.
FALSE_REJECTION_COST = 3


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability per bucket; all 0 without target text.

    The target model is smoothed towards the raw model with a total pseudocount equal to the number
    of buckets.
    """
    n_buckets = len(raw_counts)
    raw_probs = (raw_counts + 1 / n_buckets) / (raw_counts.sum() + 1)
    return np.log(
        (target_counts / raw_probs + n_buckets) / (target_counts.sum() + n_buckets)
    )


def compute_importance_weights(
    raw_df: DataFrame,
    target_df: DataFrame,
    bits: int = BUCKET_BITS,
    selected_buckets: np.ndarray | None = None,
) -> DataFrame:
    """Compute and checkpoint ``(doc_id, n_features, log_weight)`` for each row of ``raw_df``.

    If ``selected_buckets`` is given, all other buckets are merged into one.
    """
    mapping = BucketMapping(bits, selected_buckets)
    raw_df = spread(raw_df.select(col("doc_id").cast("long"), null_to_empty("text")))
    log_ratios = compute_log_ratios(
        count_ngrams(target_df, mapping), count_ngrams(raw_df, mapping)
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            buckets, row_indices = mapping.of(batch["text"])
            weights = np.bincount(
                row_indices, broadcast_ratios.value[buckets], batch.num_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_features": np.bincount(row_indices, minlength=batch.num_rows),
                    "log_weight": weights.astype(float),
                }
            )

    with broadcast(raw_df.sparkSession, log_ratios) as broadcast_ratios:
        return checkpoint(
            map_batches(
                raw_df, score_batches, "doc_id long, n_features long, log_weight double"
            )
        )


def resample(
    raw_df: DataFrame, target_df: DataFrame, fraction: float, seed: int = 42
) -> DataFrame:
    """Return importance weights with a ``sampling_key``, marking the top ``fraction`` as ``kept``.

    Null and empty texts get a log weight of 0, as do all documents if the target is empty. Texts
    are never truncated. Ties are broken by id. Duplicate rows are preserved and share one ``kept``
    value, so duplicates at the cutoff may push the number kept above k. Rows with a null id share
    the same noise. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to keep must lie between 0 and 1, not {fraction}.")
    weights = compute_importance_weights(raw_df, target_df)
    keyed_df = _add_sampling_keys(weights, "resampling", seed)
    return keyed_df.withColumn(
        "kept", _is_in_top_k(keyed_df, round(fraction * weights.count()))
    )


def _add_sampling_keys(weights: DataFrame, salt: str, seed: int) -> DataFrame:
    gumbel_noise = -log(-log(uniform_draw("doc_id", salt, seed)))
    return weights.withColumn("sampling_key", col("log_weight") + gumbel_noise)


def _is_in_top_k(keyed_df: DataFrame, k: int) -> Column:
    if k == 0:
        return lit(False)
    rank = -col("sampling_key")
    tiebreaker = coalesce("doc_id", lit(2**63 - 1))
    rank_counts = keyed_df.groupBy(rank.alias("rank"), tiebreaker.alias("tie")).count()
    cutoff = filter_by_cumulative_size(
        checkpoint(rank_counts),
        ["rank", "tie"],
        [],
        "count",
        lambda start, end, _: (start < k) & (end >= k),
    ).collect()[0]
    return (rank < cutoff["rank"]) | (
        (rank == cutoff["rank"]) & (tiebreaker <= cutoff["tie"])
    )


def resample_by_quality_labels(
    documents: DataFrame,
    labels: DataFrame,
    seed: int = 42,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Run ``resample`` with the documents labelled ``quality`` 1 as the target.

    The fraction kept is the positive rate among labelled documents, so an already clean corpus
    loses almost nothing. The target model is fitted on at most ``max_labels`` positives; the raw
    model and the positive rate use all the data. Null labels and labels with no matching document
    are ignored, and a document with several labels takes the worst. Without labels, all are kept.
    """
    binary_labels = _build_binary_labels(documents, labels, col("quality") == 1)
    positive_rate = _compute_positive_rate(binary_labels)
    target_df = _join_texts(
        _sample_labels(binary_labels.filter("is_wanted"), max_labels, seed), documents
    )
    return resample(
        documents, target_df, 1.0 if positive_rate is None else positive_rate, seed
    )


def select_by_quality_and_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed: int = 42,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Resample in two passes towards the documents labelled high-quality and non-toxic.

    Returns the output of ``resample_by_quality_labels`` with its flag renamed to ``in_first_draw``.
    The second pass samples from the documents selected by the first. Its weights use the buckets
    that ``find_discriminative_buckets`` finds in at most ``max_labels`` labelled documents, and its
    threshold is tuned on the labels of all selected documents. ``kept`` marks the documents
    selected by both passes.

    A null ``toxic`` is treated as 0. The second pass rejects nothing if no n-gram distinguishes the
    negatives, and never rejects rows with a null id. If it rejects a row, it rejects every row with
    that id.
    """
    first_pass = resample_by_quality_labels(documents, labels, seed, max_labels)
    first_pass = first_pass.withColumnRenamed("kept", "in_first_draw")
    is_positive = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    binary_labels = _build_binary_labels(
        first_pass.filter("in_first_draw"), labels, is_positive
    )
    examples = _deduplicate_by_text(
        _sample_labels(binary_labels, max_labels, seed), documents
    )
    labelled_df = _join_texts(examples, documents)
    positive_rate = _compute_positive_rate(examples)
    buckets = (
        ()
        if positive_rate in (None, 0, 1)
        else find_discriminative_buckets(labelled_df, positive_rate, FINE_BUCKET_BITS)
    )
    if not len(buckets):
        return first_pass.withColumn("kept", col("in_first_draw"))

    weights = compute_importance_weights(
        documents, labelled_df.filter("is_wanted"), FINE_BUCKET_BITS, buckets
    )
    keyed_df = _add_sampling_keys(weights, "second draw", seed)
    rejected_df = keyed_df.filter(
        col("sampling_key") < _find_best_threshold(keyed_df, binary_labels)
    )
    rejection_flags = rejected_df.select("doc_id", lit(False).alias("kept")).distinct()
    return first_pass.join(rejection_flags, "doc_id", "left").withColumn(
        "kept", coalesce("kept", "in_first_draw")
    )


def _build_binary_labels(
    documents: DataFrame, labels: DataFrame, is_positive: Column
) -> DataFrame:
    """Build and checkpoint one ``(doc_id, is_wanted)`` row per labelled document."""
    return checkpoint(
        labels.filter(is_positive.isNotNull())
        .groupBy("doc_id")
        .agg(bool_and(is_positive).alias("is_wanted"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )


def _compute_positive_rate(binary_labels: DataFrame) -> float | None:
    return binary_labels.agg(avg(col("is_wanted").cast("double"))).first()[0]


def _sample_labels(binary_labels: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` labels by lowest random key, prefiltering to slightly more first."""
    n_labels = binary_labels.count()
    if n_labels <= size:
        return binary_labels
    random_key = uniform_draw("doc_id", "fitted labels", seed)
    candidates = binary_labels.filter(
        random_key < (size + 10 * math.sqrt(size)) / n_labels
    )
    return checkpoint(candidates.orderBy(random_key, "doc_id").limit(size))


def _join_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def _deduplicate_by_text(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Deduplicate by text and label so n-grams of a repeated text do not look discriminative."""
    grouped = _join_texts(sample, documents).groupBy(xxhash64("text"), "is_wanted")
    return checkpoint(
        grouped.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "is_wanted")
    )


def _find_best_threshold(keyed_df: DataFrame, binary_labels: DataFrame) -> float:
    """Find the rejection threshold that maximizes gain on the labels.

    Returns the midpoint of two adjacent labelled keys, or ``-inf`` if none has a positive gain.
    """
    gain = F.sum(when(col("is_wanted"), -FALSE_REJECTION_COST).otherwise(1)).alias(
        "gain"
    )
    gains = (
        keyed_df.join(binary_labels, "doc_id")
        .groupBy(col("sampling_key").alias("key"))
        .agg(gain)
    )
    thresholds = prefix_scan(
        checkpoint(gains), ["key"], sums=["gain"], following=["key"]
    ).select(
        (col("gain_before") + col("gain")).alias("gain"),
        ((col("key") + col("key_next")) / 2).alias("cut"),
    )
    best = thresholds.dropna().filter("gain > 0").orderBy(desc("gain"), "cut").first()
    return -np.inf if best is None else best["cut"]
