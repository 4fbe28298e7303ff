"""Queries that run each operator with production settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lower, lpad, size

from tabscore.llm.embedding_dedup import find_embedding_duplicates
from tabscore.llm.expressions import in_fold
from tabscore.llm.html_extraction import extract_main_text
from tabscore.llm.importance_resampling import select_by_quality_and_toxicity
from tabscore.llm.language_id import fit_language_model, identify_languages
from tabscore.llm.lm_scoring import score_texts
from tabscore.llm.packing import pack_pieces
from tabscore.llm.quality_rules import score_quality
from tabscore.llm.simhash import find_simhash_duplicates
from tabscore.llm.stages import SEQUENCE_TOKENS, tokenize_with_checksums, sample_mixture
from tabscore.llm.tables import read_corpus_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and rule-based quality filter result."""
    return score_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of three folds held out from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 3, 1)
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, without ``ids``."""
    return pack_pieces(
        tokenize_with_checksums(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and group (Hamming distance <= 4)."""
    groups = find_simhash_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at cosine similarity >= 0.9."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and selection flag."""
    return sample_mixture(_read_documents(spark, data_dir)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models, with one of seven folds held out from training."""
    held_out = in_fold("doc_id", 7, 2)
    scores = score_texts(_read_documents(spark, data_dir), is_training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and selection flags, targeting the documents labelled as good."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return select_by_quality_and_toxicity(_read_documents(spark, data_dir), labels)
