"""Tests that unigram scores match a reference and the mixing model is a probability distribution."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, median

from tabscore.cluster import create_local_df
from tabscore.llm import queries
from tabscore.llm.context_mixing import ContextConfig, Mixer
from tabscore.llm.lm_scoring import count_grams, fit_mixing_model, score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, read_records, collect_rows

SMALL_CONTEXTS = ContextConfig(max_order=3, table_bits=18)
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*split_words(lower_ascii(text)), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )
        for doc_id, tokens in tokenized_docs
        for score in [
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        ]
    ]


def encode_ngram(text: bytes) -> int:
    return int.from_bytes(text, "little")


def collect_ngram_costs(model, ngram_counts_df) -> dict:
    return dict(model.prices(ngram_counts_df).select("gram", "cost").collect())


def test_counts_every_byte_with_its_context(spark):
    ngram_counts_df = count_grams(
        documents(spark, [" Ab\n\nab ", None, "ab"]), ContextConfig(max_order=2)
    )
    expected = {
        b"\t\ta": 2,
        b"\tab": 2,
        b"ab ": 1,
        b"b a": 1,
        b" ab": 1,
        b"ab\n": 2,
        b"\t\t\n": 1,
    }
    assert_same_rows(
        ngram_counts_df,
        [(encode_ngram(ngram), count) for ngram, count in expected.items()],
    )


def test_probabilities_sum_to_one_and_training_reduces_loss(spark):
    model = fit_mixing_model(
        documents(spark, [generate_text(seed, 30) for seed in range(40)]),
        SMALL_CONTEXTS,
    )
    contexts = (b"the", b"\t\t\t", b"\xff\x00q")
    ngrams_per_context = [
        [encode_ngram(context + bytes([byte])) for byte in range(256)]
        for context in contexts
    ]
    query_rows = [(ngram, 1) for ngrams in ngrams_per_context for ngram in ngrams]
    costs = collect_ngram_costs(
        model, create_local_df(spark, query_rows, "gram long, times long")
    )
    for ngrams in ngrams_per_context:
        assert sum(0.5 ** costs[ngram] for ngram in ngrams) == pytest.approx(
            1, abs=1e-4
        )

    ngram_counts_df = count_grams(
        documents(spark, [generate_text(77, 99)]), SMALL_CONTEXTS
    )
    ngrams, counts = np.array(collect_rows(ngram_counts_df)).T
    trained_loss, untrained_loss = (
        np.average(
            list(map(collect_ngram_costs(candidate, ngram_counts_df).get, ngrams)),
            weights=counts,
        )
        for candidate in (model, replace(model, mixer=Mixer(SMALL_CONTEXTS)))
    )
    # The synthetic language has an entropy of 1.61 bits per byte.
    assert 1.61 < trained_loss < untrained_loss - 0.02


@pytest.mark.parametrize("max_order", [5, 7])
def test_context_counts_do_not_collide(spark, max_order):
    def iter_bit_contexts(ngram):
        *history, byte = (ngram % 2**64).to_bytes(max_order + 1, "little")
        bits = f"{byte:08b}"
        for position, bit in enumerate(bits):
            yield [
                (*history[start:], bits[:position]) for start in range(max_order + 1)
            ], bit

    def compute_reference_cost(ngram):
        cost = 0
        for keys, bit in iter_bit_contexts(ngram):
            log_odds = sum(
                math.log((bit_counts[key, "1"] + 0.3) / (bit_counts[key, "0"] + 0.3))
                for key in keys
            )
            cost += math.log2(1 + math.exp(log_odds / len(keys) * (1 - 2 * int(bit))))
        return cost

    config = ContextConfig(max_order, table_bits=8)
    bit_counts = Counter()
    model = fit_mixing_model(
        documents(spark, [generate_text(1, 90, "de"), generate_text(2, 30)]), config
    )
    for ngram, count in collect_rows(model.grams):
        bit_counts.update(
            {
                (key, bit): count
                for keys, bit in iter_bit_contexts(ngram)
                for key in keys
            }
        )
    held_out_counts_df = count_grams(
        documents(spark, [generate_text(3), generate_text(4, lang="es")]), config
    )
    costs = collect_ngram_costs(replace(model, mixer=Mixer(config)), held_out_counts_df)
    assert costs == pytest.approx(
        {ngram: compute_reference_cost(ngram) for ngram in costs}, rel=1e-4
    )


def test_scores_are_independent_of_table_bits(spark):
    documents_df = documents(
        spark,
        [*map(generate_text, range(40)), None, junk(41), generate_text(42, lang="es")],
    )
    small_table_scores_df, large_table_scores_df = (
        score_texts(documents_df, col("doc_id") < 35, ContextConfig(table_bits=bits))
        for bits in (8, 22)
    )
    assert_same_rows(small_table_scores_df, large_table_scores_df, tolerance=1e-9)


def test_out_of_distribution_text_has_higher_loss_and_held_out_text_does_not_leak(
    spark,
):
    training_texts = [generate_text(seed) for seed in range(100)]
    held_out_texts = [generate_text(500), junk(501), generate_text(502, lang="es")]

    def compute_bits_per_byte(texts):
        scores_df = score_texts(
            documents(spark, texts), col("doc_id") < 100, SMALL_CONTEXTS
        )
        return [
            row.bits_per_byte for row in scores_df.orderBy("doc_id").collect()[100:103]
        ]

    in_distribution, *out_of_distribution = baseline = compute_bits_per_byte(
        [*training_texts, *held_out_texts]
    )
    assert min(out_of_distribution) > 2 * in_distribution
    assert compute_bits_per_byte(
        [*training_texts, *held_out_texts * 30]
    ) == pytest.approx(baseline, rel=1e-6)


def test_query_matches_reference_unigram_scores(spark, tiny_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = [(row["doc_id"], row["text"]) for row in read_records(tiny_dir, "documents")]
    scores_df = queries.lm_scoring(spark, tiny_dir).checkpoint()
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS), reference_unigram_scores(rows, is_training)
    )
    for row in scores_df.collect():
        assert row.held_out != is_training(row.doc_id)
        assert row.score == pytest.approx(
            -row.bits_per_byte * row.n_bytes * math.log10(2)
        )
    assert scores_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 2.6


@pytest.mark.parametrize("max_frequent_bytes", [1, 5000])
def test_handles_edge_case_rows_regardless_of_max_frequent_bytes(
    spark, max_frequent_bytes
):
    scored_rows = score_texts(
        make_edge_case_documents(spark),
        col("doc_id") > 4,
        SMALL_CONTEXTS,
        max_frequent_bytes,
    ).collect()
    expected = reference_unigram_scores(
        EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) > 4
    )
    assert_same_rows([row[: len(BASE_COLUMNS)] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(documents(spark, ["a b"]), lit(False), SMALL_CONTEXTS)
    assert_same_rows(
        scores_df.drop("score"), [(0, 3, 0, 0, 0.0, 4, 8.0)], tolerance=1e-6
    )
    assert score_texts(documents(spark, []), lit(True), SMALL_CONTEXTS).isEmpty()
