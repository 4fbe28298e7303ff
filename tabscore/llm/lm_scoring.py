"""Text scoring in bits per byte with a context-mixing language model.

Spark computes exact counts of every byte n-gram in the training texts. Training needs only that
table: its shards compute exact context counts and train mixers online in random order, and the
mixers are then averaged (McDonald, Hall and Mann, 2010). The model grows with the corpus and stays
in a DataFrame. Each distinct n-gram's cost is computed once; the most frequent n-grams use a
broadcast lookup, and the rest use a join. Texts are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tabscore.cluster import broadcast, checkpoint, spread
from tabscore.functions.runs import sizes_to_offsets, find_runs
from tabscore.llm.arrays import (
    hash_to_buckets,
    get_utf8_buffers,
    find_sorted_indices,
    split_words,
    rebatch_by_text_size,
)
from tabscore.llm.context_mixing import ContextConfig, ContextCounts, Mixer
from tabscore.llm.expressions import null_to_empty
from tabscore.llm.gram_shards import get_gram_array, map_shards
from tabscore.llm.unigrams import (
    MAX_FREQUENT_BYTES,
    PARTIAL_SCORE_SCHEMA,
    finalize_scores,
    fit_unigrams,
    score_frequent_words,
)
from tabscore.operators.batches import Batches, map_batches, column_to_numpy

# Left-padding and end-of-text markers. Neither can occur inside a word.
_BEFORE, _END = "\t", "\n"
_BLOCK_BYTES = 6 << 20
_GRAM_BATCH_SIZE = 1 << 15


class ByteGrams:
    """One n-gram per byte of a batch of texts, each as space-joined words plus an end marker."""

    def __init__(
        self,
        words: pa.Array,
        row_indices: np.ndarray,
        n_texts: int,
        config: ContextConfig,
    ):
        word_offsets = sizes_to_offsets(
            np.bincount(row_indices, minlength=n_texts)
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(word_offsets, words), " ")
        content, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(_BEFORE * 7, joined, _END, "")
        )
        self.n_bytes = np.diff(offsets) - 7
        self._starts = offsets[:-1]
        self._contexts = config
        self._eights = np.ndarray(len(content) - 7, "<u8", content, strides=1)
        self._unused_bits = np.uint64(8 * (7 - config.max_order))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts."""
        grams, counts = self._distinct()
        is_text = self._is_text(grams)
        return grams[is_text], counts[is_text]

    def sums(
        self, frequent_grams: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total cost over the sorted ``frequent_grams``, and its other n-grams.

        Lookups are batched to save memory. They use a hash table, with binary search on collisions.
        """
        distinct, _ = self._distinct()
        cost_indices = find_sorted_indices(frequent_grams, distinct)
        hash_bits = len(distinct).bit_length() + 2
        distinct_costs = np.where(self._is_text(distinct), np.nan, 0.0)
        distinct_costs[cost_indices >= 0] = costs[cost_indices[cost_indices >= 0]]
        hash_table = np.zeros(1 << hash_bits, np.int32)
        hash_table[hash_to_buckets(distinct, hash_bits)] = np.arange(len(distinct))
        byte_costs = np.empty(len(self._eights))
        for start in range(0, len(byte_costs), _GRAM_BATCH_SIZE):
            grams = self._eights[start : start + _GRAM_BATCH_SIZE] >> self._unused_bits
            indices = hash_table.take(hash_to_buckets(grams, hash_bits))
            collisions = np.flatnonzero(distinct.take(indices) != grams)
            indices[collisions] = np.searchsorted(distinct, grams[collisions])
            byte_costs[start : start + _GRAM_BATCH_SIZE] = distinct_costs.take(indices)
        rare_indices = np.flatnonzero(np.isnan(byte_costs))
        byte_costs[rare_indices] = 0
        offsets = np.append(
            np.searchsorted(rare_indices, self._starts), len(rare_indices)
        ).astype(np.int32)
        rare_grams = (self._eights[rare_indices] >> self._unused_bits).view(np.int64)
        return np.add.reduceat(byte_costs, self._starts), pa.ListArray.from_arrays(
            offsets, rare_grams
        )

    def _distinct(self) -> tuple[np.ndarray, np.ndarray]:
        grams = self._eights >> self._unused_bits
        grams.sort()
        run_starts, counts = find_runs(grams)
        return grams[run_starts], counts

    def _is_text(self, grams: np.ndarray) -> np.ndarray:
        return self._contexts.last_bytes(grams) != ord(_BEFORE)


@dataclass(frozen=True)
class MixingModel:
    """Training n-gram counts as ``(gram, times)``, and the mixer that weights their contexts."""

    grams: DataFrame
    mixer: Mixer

    def prices(self, held_out_grams: DataFrame) -> DataFrame:
        """Return checkpointed ``(gram, uses, cost)`` rows for the training and held-out n-grams.

        The ``times`` in ``held_out_grams`` add to ``uses`` but not to the training counts.
        """
        mixer = self.mixer

        def compute_costs(shard: pa.Table, context_counts: ContextCounts) -> pa.Table:
            costs = pa.array(mixer.costs(context_counts).astype(np.float32))
            return shard.select(["gram", "uses"]).append_column("cost", costs)

        uses = col("times").alias("uses")
        gram_counts = checkpoint(
            self.grams.select("gram", "times", uses)
            .unionByName(held_out_grams.select("gram", lit(0).alias("times"), uses))
            .groupBy("gram")
            .agg(F.sum("times").alias("times"), F.sum("uses").alias("uses"))
        ).withColumn("draw", xxhash64("gram"))
        return map_shards(
            gram_counts,
            mixer.contexts,
            compute_costs,
            "gram long, uses long, cost float",
        )


def count_grams(documents: DataFrame, config: ContextConfig) -> DataFrame:
    """Count the byte n-grams in the ``text`` column, returning ``(gram, times)``."""

    def count_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            tokenized = split_words(pc.ascii_lower(batch["text"]))
            grams, counts = ByteGrams(*tokenized, batch.num_rows, config).counts()
            yield pa.record_batch({"gram": grams.view(np.int64), "times": counts})

    partial_counts = map_batches(
        documents.select(null_to_empty("text")),
        count_partition,
        "gram long, times long",
    )
    return partial_counts.groupBy("gram").agg(F.sum("times").alias("times"))


def fit_mixing_model(
    documents: DataFrame, config: ContextConfig = ContextConfig()
) -> MixingModel:
    """Fit a model on the ``text`` column. With no training data, every bit has probability 0.5."""
    grams = checkpoint(count_grams(documents, config))
    return MixingModel(grams, _fit_mixer(grams, config))


def _fit_mixer(grams: DataFrame, config: ContextConfig) -> Mixer:
    n_grams, n_bytes = grams.agg(count("*"), F.sum("times")).first()
    if not n_grams:
        return Mixer(config)
    # Split frequent n-grams into many low-weight examples so that none dominates an update step.
    n_splits = ceil(col("times") / (4 * n_bytes / n_grams))
    examples = grams.select(
        "gram",
        (col("times") / n_splits).alias("times"),
        explode(sequence(lit(1), n_splits)).alias("turn"),
    ).select("gram", "times", xxhash64("gram", "turn").alias("draw"))

    def fit_shard(shard: pa.Table, context_counts: ContextCounts) -> pa.Table:
        mixer = Mixer(config)
        mixer.learn(context_counts, column_to_numpy(shard, "times"))
        return pa.table(
            {"number": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    shard_weights = map_shards(examples, config, fit_shard, "number long, value float")
    mean_weights = (
        shard_weights.groupBy("number").agg(avg("value").alias("value")).toArrow()
    )
    return Mixer(config, column_to_numpy(mean_weights.sort_by("number"), "value"))


def _find_rare_count_threshold(gram_costs: DataFrame, max_frequent: int) -> int:
    """Return the smallest ``uses`` threshold that at most ``max_frequent`` n-grams exceed."""
    # Safe to collect: ``uses`` has fewer than sqrt(2 * total bytes) distinct values.
    histogram = (
        gram_costs.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    is_rare = np.cumsum(column_to_numpy(histogram, "count")) > max_frequent
    return int(column_to_numpy(histogram, "uses")[is_rare].max(initial=0))


def _collect_sorted_costs(gram_costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    collected = gram_costs.select("gram", "cost").toArrow()
    order = np.argsort(grams := get_gram_array(collected))
    return grams[order], column_to_numpy(collected, "cost")[order]


def _sum_rare_gram_costs(
    partial_scores: DataFrame, key: str, gram_costs: DataFrame
) -> DataFrame:
    """Sum the costs of ``rare_grams`` by ``key``. Since they are rare, the join has no hot keys."""
    return (
        partial_scores.select(key, explode("rare_grams").alias("gram"))
        .join(gram_costs, "gram")
        .groupBy(key)
        .agg(F.sum("cost").alias("rare_bits"))
    )


def score_texts(
    documents: DataFrame,
    is_training: Column,
    config: ContextConfig = ContextConfig(),
    max_frequent_bytes: int = MAX_FREQUENT_BYTES,
) -> DataFrame:
    """Score every ``(doc_id, text)`` row, training on the rows where ``is_training`` is true.

    Each text is split into words, with A-Z lowercased, followed by one end token. ``score`` is its
    log10 probability under the mixing model, and ``bits_per_byte`` is the same cost in bits divided
    by ``n_bytes``. ``base_score`` is the log10 probability under a unigram model with add-one
    smoothing. ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and
    ``train_tokens`` all training tokens. Scoring does not update the model.

    Null or empty text is scored as just the end token, and texts are never truncated. Duplicate
    rows and rows with a null id are preserved, and each one marked for training is counted. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = spread(
        documents.select(
            col("doc_id").cast("long"),
            null_to_empty("text"),
            is_training.eqNullSafe(True).alias("is_training"),
        )
    )
    unigrams = fit_unigrams(texts, max_frequent_bytes)
    model = fit_mixing_model(texts.filter("is_training"), config)
    gram_costs = model.prices(count_grams(texts.filter(~col("is_training")), config))
    is_rare = col("uses") <= _find_rare_count_threshold(
        gram_costs, 1 << config.table_bits
    )
    lookups = _collect_sorted_costs(gram_costs.filter(~is_rare)), unigrams.frequent

    def score_partition(batches: Batches) -> Batches:
        frequent_grams, frequent_words = lookups_broadcast.value
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            tokenized = *split_words(pc.ascii_lower(batch["text"])), batch.num_rows
            grams = ByteGrams(*tokenized, config)
            columns = {"doc_id": batch["doc_id"], "n_bytes": grams.n_bytes}
            columns["bits"], columns["rare_grams"] = grams.sums(*frequent_grams)
            yield pa.record_batch(
                columns | score_frequent_words(*tokenized, frequent_words)
            )

    with broadcast(documents.sparkSession, lookups) as lookups_broadcast:
        schema = f"doc_id long, n_bytes long, bits double, rare_grams array<long>, {PARTIAL_SCORE_SCHEMA}"
        scored = map_batches(texts, score_partition, schema)
        partial_scores = checkpoint(
            scored.withColumn("row", monotonically_increasing_id())
        )
    rare_costs = _sum_rare_gram_costs(partial_scores, "row", gram_costs.filter(is_rare))
    scores = finalize_scores(partial_scores.drop("rare_grams"), "row", unigrams).join(
        rare_costs, "row", "left"
    )
    total_bits = col("bits") + coalesce("rare_bits", lit(0))
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (total_bits * -math.log10(2)).alias("score"),
        "n_bytes",
        (total_bits / col("n_bytes")).alias("bits_per_byte"),
    )
