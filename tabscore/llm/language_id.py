"""Word- and document-level language identification with a conditional random field (CRF).

Spark computes lexicon counts over all training documents. The weights are fitted on a bounded
sample: each document has a single language label, so word spans are spliced into synthetic
code-switched chains. Each task trains on a shard of the sampled text, and the weights are averaged.
Inference is a single scan with no shuffle, and model size depends only on the number of languages.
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
    array,
    array_join,
    col,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from tabscore.cluster import (
    broadcast,
    checkpoint,
    get_shuffle_partitions,
    spread,
    run_concurrently,
)
from tabscore.functions.literals import array_literal, map_lookup
from tabscore.functions.runs import sizes_to_offsets, concat_ranges
from tabscore.llm import crf
from tabscore.llm.arrays import split_words, rebatch_by_text_size
from tabscore.llm.expressions import WORD_PATTERN, let, null_to_empty, uniform_draw
from tabscore.operators.batches import Batches, map_batches, sum_arrays, column_to_numpy

UNDETERMINED = "und"
MAX_LANGUAGES = 200
WORDS_PER_LEARNER = 300_000
CHAIN_WORDS = 32
MEAN_RUN_WORDS = 24

SPANS_TYPE = "array<struct<first_word: long, n_words: long, lang: string>>"

_BLOCK_BYTES = 4 << 20
_MIN_TRAINING_WORDS = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, a lexicon feature matrix (entries by languages), and CRF weights."""

    languages: tuple[str, ...]
    lexicon: np.ndarray | None = None
    weights: crf.Weights | None = None


def fit_language_model(
    labelled: DataFrame, max_training_rows: int = 8_000, seed: int = 42
) -> LanguageModel:
    """Fit a model on ``(text, lang)``, skipping rows with a null language or no letters.

    The lexicon covers every word of every row. The weights are trained on the full text of at most
    ``max_training_rows`` rows, balanced across languages.
    """
    labelled = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    row_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not row_counts:
        return LanguageModel(())
    lang_ids = {language: index for index, language in enumerate(row_counts)}
    encoded = labelled.select(
        map_lookup(col("lang"), lang_ids, "int").alias("language"), "text"
    )
    counts, chunks = run_concurrently(
        labelled.sparkSession,
        lambda: _count_lexicon(encoded, len(row_counts)),
        lambda: _pieces(
            _sample_per_language(
                encoded, list(row_counts.values()), max_training_rows, seed
            )
        ),
    )
    priors = (counts.sum(axis=0) + 1) / (counts.sum() + len(row_counts))
    weights = _fit_weights(chunks, counts, priors, seed)
    return LanguageModel(
        tuple(row_counts),
        crf.compute_lexicon_features(counts, priors).astype("f4"),
        weights,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove non-letter characters."""
    words = pc.utf8_lower(pc.ascii_rtrim(words, ".,"))
    needs_cleaning = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(words.filter(needs_cleaning), r"\PL+", "")
    return pc.replace_with_mask(words, needs_cleaning, cleaned)


def _count_lexicon(encoded: DataFrame, n_languages: int) -> np.ndarray:
    shape = (1 << crf.LEXICON_BITS, n_languages)

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            words, row_indices = split_words(batch["text"])
            words = words.dictionary_encode()
            entries = crf.get_lexicon_indices(_normalize_words(words.dictionary))[
                words.indices.to_numpy()
            ]
            flat_indices = (
                entries * n_languages + column_to_numpy(batch, "language")[row_indices]
            )
            np.add.at(counts.ravel(), flat_indices, 1.0)
        return counts

    return sum_arrays(encoded, count_partition, shape)


def _sample_per_language(
    encoded: DataFrame, row_counts: list[int], max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` deduplicated rows, roughly balanced across languages."""
    row_count = array_literal(row_counts, "long")[col("language")]
    rank = uniform_draw("text", "language sample", seed) * row_count
    candidates = checkpoint(
        encoded.filter(rank <= max_rows / len(row_counts))
        .withColumn("rank", rank)
        .distinct()
    )
    keys = ["rank", "language"]
    return candidates.join(
        F.broadcast(candidates.select(keys).orderBy(keys).limit(max_rows)), keys, "semi"
    )


def _pieces(sample: DataFrame) -> DataFrame:
    """Split texts into checkpointed ``(language, text, draw)`` chunks of up to ``CHAIN_WORDS`` words."""

    def chunk_words(words: Column) -> Column:
        starts = sequence(lit(1), size(words), lit(CHAIN_WORDS))
        return transform(
            starts, lambda pos: array_join(F.slice(words, pos, CHAIN_WORDS), " ")
        )

    chunks = posexplode(
        let(regexp_extract_all("text", lit(WORD_PATTERN), 0), chunk_words)
    )
    return checkpoint(
        sample.select("rank", "language", chunks.alias("place", "text")).select(
            "language", "text", xxhash64("rank", "language", "place").alias("draw")
        )
    )


def _fit_weights(
    chunks: DataFrame, counts: np.ndarray, priors: np.ndarray, seed: int
) -> crf.Weights:
    """Fit a CRF on each random shard of the chunks and average the weights."""
    spark = chunks.sparkSession
    n_languages = len(priors)
    n_shards = max(1, math.ceil(chunks.count() * CHAIN_WORDS / WORDS_PER_LEARNER))

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        words, row_indices = split_words(shard["text"].combine_chunks())
        features = crf.WordFeatures.of(_normalize_words(words))
        labels = column_to_numpy(shard, "language")[row_indices]
        # Use leave-one-out counts to match inference, where a word's own occurrence is not counted.
        loo_counts = np.maximum(
            counts_broadcast.value[features.entries] - np.eye(n_languages)[labels], 0
        )
        chains = _build_spliced_chains(len(words), np.random.default_rng(seed))
        weights = crf.fit_weights(
            features, crf.compute_lexicon_features(loo_counts, priors), labels, chains
        )
        values = np.hstack(
            [weights.spelling, weights.lexicon, weights.transitions]
        ).ravel()
        return pa.table(
            {"number": np.flatnonzero(values), "value": values[values != 0]}
        )

    assigned_chunks = chunks.withColumn("learner", pmod("draw", lit(n_shards)))
    with broadcast(spark, counts) as counts_broadcast:
        shards = assigned_chunks.repartition(
            get_shuffle_partitions(spark), "learner"
        ).groupBy("learner")
        shard_weights = shards.applyInArrow(fit_shard, "number long, value double")
        sums = (
            shard_weights.groupBy("number").agg(F.sum("value").alias("value")).toArrow()
        )
    means = np.zeros((n_languages, (1 << crf.SPELLING_BITS) + 2 * n_languages))
    means.ravel()[column_to_numpy(sums, "number")] = (
        column_to_numpy(sums, "value") / n_shards
    )
    return crf.Weights(*np.hsplit(means, [-2 * n_languages, -n_languages]))


def _build_spliced_chains(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Build chains of word indices from shuffled spans, covering every word at least twice."""
    epochs = []
    for _ in range(max(2, math.ceil(_MIN_TRAINING_WORDS / n_words))):
        starts = np.flatnonzero(
            np.append(True, rng.random(n_words - 1) < 1 / MEAN_RUN_WORDS)
        )
        order = rng.permutation(len(starts))
        epochs.append(
            concat_ranges(starts[order], np.diff(starts, append=n_words)[order])
        )
    word_indices = np.concatenate(epochs)
    return np.resize(
        word_indices, (math.ceil(len(word_indices) / CHAIN_WORDS), CHAIN_WORDS)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, spans)`` for each ``(doc_id, text)`` row.

    ``spans`` groups consecutive words with the same most likely language. ``lang_pred`` is the
    language with the largest expected fraction of the words that contain a letter, and ``score`` is
    that fraction; ties go to the first language in sorted order. Null text or text without letters
    yields ``und``, 0 and no spans, as does every text if the model has no languages. Each text is
    decoded as a single chain, regardless of length. Duplicate rows and rows with a null id are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), null_to_empty("text"))
    if not model.languages:
        return texts.select(
            "doc_id",
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            array().cast(SPANS_TYPE).alias("spans"),
        )
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model)
    batch_bytes = _BLOCK_BYTES * 4 // max(len(model.languages), 4)

    def tag_partition(batches: Batches) -> Batches:
        return (
            _tag_batch(batch, model_broadcast.value)
            for batch in rebatch_by_text_size(batches, batch_bytes)
        )

    schema = f"doc_id long, lang_pred string, score double, spans {SPANS_TYPE}"
    return map_batches(spread(texts), tag_partition, schema)


def _tag_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    words, row_indices = split_words(batch["text"])
    encoded = words.dictionary_encode()
    normalized = _normalize_words(encoded.dictionary).dictionary_encode()
    words = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
    has_letter = pc.binary_length(normalized.dictionary).to_numpy() > 0
    features = crf.WordFeatures.of(normalized.dictionary)
    scores = model.weights.word_scores(features, model.lexicon[features.entries])
    word_counts = np.bincount(row_indices, minlength=batch.num_rows)
    marginals, _ = crf.forward_backward(
        crf.compute_potentials(scores * has_letter[:, None]),
        words,
        word_counts,
        model.weights.transitions,
    )

    word_mask = has_letter[words]
    expected_counts = np.array(
        [
            np.bincount(row_indices, probs * word_mask, batch.num_rows)
            for probs in marginals.T
        ]
    )
    totals = expected_counts.sum(axis=0)
    names = pa.array([*model.languages, UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": names.take(
                np.where(
                    totals > 0, expected_counts.argmax(axis=0), len(expected_counts)
                )
            ),
            "score": expected_counts.max(axis=0) / np.where(totals > 0, totals, 1.0),
            "spans": _build_language_spans(
                marginals.argmax(axis=1), row_indices, totals > 0, names
            ),
        }
    )


def _build_language_spans(
    tags: np.ndarray, row_indices: np.ndarray, has_letter: np.ndarray, names: pa.Array
) -> pa.Array:
    """Group consecutive equal tags into spans for each text that contains a letter."""
    starts = np.flatnonzero(
        np.diff(tags, prepend=-1) | np.diff(row_indices, prepend=-1)
    )
    lengths = np.diff(starts, append=len(tags))
    span_mask = has_letter[row_indices[starts]]
    starts = starts[span_mask]
    lengths = lengths[span_mask]
    spans = pa.StructArray.from_arrays(
        [
            starts - np.searchsorted(row_indices, row_indices[starts]),
            lengths,
            names.take(tags[starts]),
        ],
        ["first_word", "n_words", "lang"],
    )
    offsets = sizes_to_offsets(
        np.bincount(row_indices[starts], minlength=len(has_letter))
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
