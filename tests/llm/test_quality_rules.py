"""Tests for text statistics against Python and SQL, and the label model against known accuracies."""

import random
from collections import Counter

import duckdb
import pytest

from tabscore.cluster import create_local_df
from tabscore.llm import queries
from tabscore.llm.quality_rules import fit_label_model, score_quality
from tabscore.llm.text_statistics_sql import BASIC_COUNTS_SQL
from tabscore.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b ",
        "A ",
        "ab",
        "\n",
        "\r\n",
        "\t",
        " ",
        "😀",
        "#",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "a a a a a",
        "a a a a a a",
        "a b c d e a x c y e",
        "x\nx\n x\n\n\n \n \nx\r",
    ]
    counts_df = score_quality(documents(spark, texts)).select(*COUNT_COLUMNS)
    assert_same_rows(
        counts_df, [reference_quality_counts(*row) for row in enumerate(texts)]
    )


def test_quality_rules_query_matches_sql_reference(spark, tiny_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(tiny_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(BASIC_COUNTS_SQL).to_arrow_table()
    assert_same_rows(
        queries.quality_rules(spark, tiny_dir).select(expected.column_names), expected
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.8, "c": 0.7, "d": 0.9, "e": 0.55}
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    rows = [
        [
            (rng.random() < 0.6) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies.values()
        ]
        for label in true_labels
    ]
    model = fit_label_model(
        create_local_df(spark, rows, "a int, b int, c int, d int, e int")
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


@pytest.mark.parametrize("n_junk", [0, 30, 300])
def test_rejects_junk_but_keeps_document_failing_one_rule(spark, n_junk):
    duplicate_line_text = "\nYes.\n".join(generate_text(seed, 2) for seed in range(8))
    texts = [
        duplicate_line_text,
        *map(generate_text, range(99)),
        *map(junk, range(n_junk)),
    ]
    scored_rows = score_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept for row in scored_rows] == [True] * 100 + [False] * n_junk
    assert scored_rows[0].votes.duplicate_lines == -1


def test_scores_edge_case_rows_without_python_udfs_or_shuffles(
    spark, checkpointed_plans
):
    scored_df = score_quality(make_edge_case_documents(spark))
    expected = [
        (*reference_quality_counts(*row), len(split_words(row[1])) >= 10)
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(scored_df.select(*COUNT_COLUMNS, "kept"), expected)
    assert not any(
        keyword in checkpointed_plans(scored_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).isEmpty()
