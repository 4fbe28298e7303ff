"""An exact unigram model with add-one smoothing, used as a baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded set of frequent
words is looked up in memory within each task. The remaining words are joined, and because they are
rare, that join has no hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    octet_length,
    split,
    when,
)

from tabscore.cluster import checkpoint
from tabscore.functions.runs import sizes_to_offsets
from tabscore.llm.arrays import split_words, rebatch_by_text_size
from tabscore.operators.batches import Batches, map_batches, column_to_numpy

MAX_FREQUENT_BYTES = 64 << 20

PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words string"
)

_ENTRY_BYTES = 12
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Training word counts, a frequent-word lookup, and totals that include end-of-text tokens."""

    vocabulary: DataFrame
    frequent: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_unigrams(
    texts: DataFrame, max_frequent_bytes: int = MAX_FREQUENT_BYTES
) -> UnigramModel:
    """Fit a unigram model by counting words in the training rows of ``(text, is_training)``."""

    def count_words(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            words, text_indices = split_words(pc.ascii_lower(batch["text"]))
            encoded = words.dictionary_encode()
            is_training = column_to_numpy(batch, "is_training")
            codes = encoded.indices.to_numpy()
            vocab_size = len(encoded.dictionary)
            counts = np.bincount(codes[is_training[text_indices]], minlength=vocab_size)
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "count": counts,
                    "uses": np.bincount(codes),
                }
            )
            # The empty string represents the end-of-text token.
            yield pa.record_batch(
                {
                    "word": [""],
                    "count": [int(is_training.sum())],
                    "uses": [batch.num_rows],
                }
            )

    vocabulary = checkpoint(
        map_batches(
            texts.select("text", "is_training"),
            count_words,
            "word string, count long, uses long",
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )
    totals = vocabulary.agg(
        F.sum(when(col("word") == "", col("count"))),
        F.sum("count"),
        count_if(col("count") > 0),
        F.sum("uses"),
    )
    n_texts, n_tokens, n_distinct, n_occurrences = (
        total or 0 for total in totals.first()
    )
    # Bound the lookup size: a word's relative frequency must be at least its share of the budget.
    entry_bytes = octet_length("word") + _ENTRY_BYTES
    is_frequent = (col("uses") > 1) & (
        col("uses") >= entry_bytes * (n_occurrences / max_frequent_bytes)
    )
    return UnigramModel(
        vocabulary.filter(col("count") > 0).select("word", "count"),
        vocabulary.filter(is_frequent)
        .select("word", "count")
        .toArrow()
        .combine_chunks(),
        n_texts,
        n_tokens,
        n_distinct,
    )


def score_frequent_words(
    words: pa.Array, text_indices: np.ndarray, n_texts: int, frequent_words: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Return ``PARTIAL_SCORE_SCHEMA`` columns: each text's frequent-word sums and rare words."""
    lookup_indices = pc.index_in(words, frequent_words["word"]).fill_null(-1).to_numpy()
    counts = np.append(column_to_numpy(frequent_words, "count"), 0)
    is_rare = lookup_indices < 0
    rare_offsets = sizes_to_offsets(
        np.bincount(text_indices[is_rare], minlength=n_texts)
    )
    rare_words = pa.ListArray.from_arrays(
        rare_offsets.astype(np.int32), words.filter(is_rare)
    )
    return {
        "n_tokens": np.bincount(text_indices, minlength=n_texts) + 1,
        "n_known": np.bincount(
            text_indices[(counts > 0)[lookup_indices]], minlength=n_texts
        ),
        "log_counts": np.bincount(
            text_indices, np.log10(counts + 1)[lookup_indices], n_texts
        ).astype(float),
        "rare_words": pc.binary_join(rare_words, " "),
    }


def finalize_scores(
    partial_scores: DataFrame, key: str, model: UnigramModel
) -> DataFrame:
    """Add the rare-word and end-of-text contributions to the partial scores.

    ``partial_scores`` must be materialized, with ``PARTIAL_SCORE_SCHEMA`` and a unique ``key``.
    """
    rare_scores = (
        partial_scores.filter(col("rare_words") != "")
        .select(key, explode(split("rare_words", " ")).alias("word"))
        .join(model.vocabulary, "word")
        .groupBy(key)
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = (
        col("log_counts") + coalesce("log_rare", lit(0)) + math.log10(model.n_texts + 1)
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        partial_scores.drop("rare_words")
        .join(rare_scores, key, "left")
        .withColumns(
            {
                "n_known": col("n_known")
                + coalesce("n_rare", lit(0))
                + min(model.n_texts, 1),
                "train_tokens": lit(model.n_tokens).cast("long"),
                "base_score": log_counts - col("n_tokens") * log_total,
            }
        )
        .drop("log_counts", "n_rare", "log_rare")
    )
