"""Corpus tables and their columns. Each is stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

TABLE_COLUMNS = {
    "documents": DOCUMENT_COLUMNS,
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns listed in ``TABLE_COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])
