"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last return exactly the ``documents``
schema. Filter stages drop every row with a rejected id, as well as rows with a null id, which
cannot be joined to a filter result. Nulls in other columns pass through, and empty input produces
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    regexp_count,
    struct,
)

from tabscore.cluster import checkpoint
from tabscore.llm.expressions import WORD_PATTERN
from tabscore.llm.importance_resampling import select_by_quality_and_toxicity
from tabscore.llm.mixing import Margin, classify_topic, sample_to_margins
from tabscore.llm.packing import pack_pieces
from tabscore.llm.quality_rules import score_quality
from tabscore.llm.selection import filter_by_ids
from tabscore.llm.simhash import find_simhash_duplicates
from tabscore.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tabscore.llm.tokens import tokenize_into_pieces

SEQUENCE_TOKENS = 2048

# Keep half of the tokens, split evenly across sources. Slightly upweight rare languages and topics.
KEEP_FRACTION = 0.5
MARGINS = (
    Margin("source"),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.9),
)


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the weighted quality rules or have null, empty or very short text."""
    return _drop_rejected(docs, score_quality(docs).filter(~col("kept")))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample towards documents labelled good and non-toxic; keep all if none are labelled."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return _drop_rejected(
        docs, select_by_quality_and_toxicity(docs, labels).filter(~col("kept"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate, keeping the smallest id per SimHash group and the smallest row per id."""
    duplicates = checkpoint(
        find_simhash_duplicates(docs)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1))
    )
    unique_docs = _drop_rejected(docs, duplicates)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_ids(docs.select(*DOCUMENT_COLUMNS), repeated_ids, "semi")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents selected by ``sample_mixture``."""
    return sample_mixture(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, adding a CRC32 of each piece's ``ids``."""
    return tokenize_into_pieces(docs, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Sample to ``MARGINS``, using a keyword-based ``topic`` and the word count as ``n_tokens``."""
    annotated = docs.select(
        *DOCUMENT_COLUMNS,
        classify_topic(col("text")).alias("topic"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("n_tokens"),
    )
    return sample_to_margins(annotated, MARGINS, KEEP_FRACTION)


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    with_ids = docs.select(*DOCUMENT_COLUMNS).filter(col("doc_id").isNotNull())
    return filter_by_ids(with_ids, rejected, "anti")
