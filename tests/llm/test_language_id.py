"""Tests for forward-backward inference and language tagging of held-out and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, when

from tabscore.llm import language_id, queries
from tabscore.llm.crf import WordFeatures, forward_backward
from tabscore.llm.language_id import fit_language_model, identify_languages
from tabscore.llm.tables import read_corpus_table
from tabscore.sources.tables import table_path
from tests.llm.support import (
    LANGUAGES,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 6, lang), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 40)
    ]
    return fit_language_model(
        documents(spark, [*rows, (500, "123", "xx"), (501, "abc", None)]), 90
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 1, 5, 3, 0])
    emissions = rng.random((7, 3))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(7, size=lengths.sum())
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in filter(len, np.split(word_ids, lengths.cumsum())):
        path_weights = {
            path: emissions[sequence, path].prod()
            * np.exp(sum(transitions[step] for step in pairwise(path)))
            for path in product(range(3), repeat=len(sequence))
        }
        total_weight = sum(path_weights.values())
        marginals.append(
            sum(np.eye(3)[list(path)] * weight for path, weight in path_weights.items())
            / total_weight
        )
        for path, weight in path_weights.items():
            for step in pairwise(path):
                transition_counts[step] += weight / total_weight
    actual = forward_backward(emissions, word_ids, lengths, transitions)
    assert np.allclose(actual[0], np.vstack(marginals)) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_at_exact_word_offsets(spark, model):
    rng = random.Random(5)
    expected_spans = [("de", 12), ("en", 30), ("es", 7), ("de", 11)]
    text = " ".join(
        word for lang, count in expected_spans for word in words(rng, count, lang)
    )
    (result,) = identify_languages(documents(spark, [text]), model).collect()
    assert [(span.lang, span.n_words) for span in result.spans] == expected_spans
    assert [span.first_word for span in result.spans] == [0, 12, 42, 49]
    assert (result.lang_pred, result.score) == ("en", pytest.approx(0.5, abs=0.02))
    self_transitions = np.diag(model.weights.transitions)
    assert (
        self_transitions == model.weights.transitions.max(axis=1)
    ).all() and self_transitions.min() > 0


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 400, 'en')} {generate_text(2, 600, 'es')}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "es"


@pytest.mark.parametrize("words_per_learner", [1_000, 300_000])
def test_training_uses_every_word(spark, monkeypatch, words_per_learner):
    monkeypatch.setattr(language_id, "WORDS_PER_LEARNER", words_per_learner)
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES)
    ]
    fitted_model = fit_language_model(documents(spark, rows))
    training_words = [
        word.strip(".").lower() for _, text, _ in rows for word in text.split()
    ]
    assert (
        fitted_model.weights.spelling[
            :, WordFeatures.of(pa.array(training_words)).spelling
        ]
        .any(axis=0)
        .all()
    )
    unseen_df = documents(spark, [generate_text(9, 2, lang) for lang in LANGUAGES])
    predictions_df = identify_languages(unseen_df, fitted_model).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(predictions_df, list(enumerate(LANGUAGES)))


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("de", "en", "es")
    predictions_df = identify_languages(
        make_edge_case_documents(spark).filter("doc_id IS DISTINCT FROM -9"), model
    )
    expected = [
        *[(doc_id, "und", 0) for doc_id in (1, 2, 3)],
        *[(doc_id, "en", 1) for doc_id in (4, 5, 6, 7, 7, None)],
    ]
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", F.round("score").cast("int")),
        expected,
    )
    for text, has_letters in {
        "12 + 3 = 15 😀": False,
        "": False,
        "1 語!": True,
    }.items():
        (row,) = identify_languages(documents(spark, [text]), model).collect()
        assert (row.lang_pred != "und") == bool(
            row.spans
        ) == has_letters and 0 <= row.score <= 1


def test_language_is_undetermined_without_training_data(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    assert collect_rows(
        identify_languages(documents(spark, ["a"]), fit_language_model(empty_df))
    ) == [(0, "und", 0.0, [])]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tiny_dir, tmp_path
):
    documents_df = read_corpus_table(spark, tiny_dir, "documents")
    predictions_df = queries.language_id(spark, tiny_dir).checkpoint()
    held_out_df = predictions_df.filter("held_out").join(documents_df, "doc_id")
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )

    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled_df = documents_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    assert_same_rows(
        queries.language_id(spark, str(tmp_path)), predictions_df, tolerance=1e-5
    )
