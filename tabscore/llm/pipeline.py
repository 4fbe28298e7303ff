"""Sequential pipeline execution that materializes each stage's output before the next reads it."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabscore import storage
from tabscore.llm.tables import read_corpus_table
from tabscore.sources.tables import table_path
from tabscore.sources.versions import VersionedFolder, resolve_resumable_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage is written as Parquet under ``output_dir``, by default a new path in shared storage.
    On a rerun with the same ``output_dir``, a stage is skipped if it already completed with the same
    input files and upstream stages. Nothing is overwritten or deleted.
    """
    output_dir = resolve_resumable_path(spark, output_dir, "corpus")
    input_paths = [table_path(data_dir, name) for name in ("documents", "labels")]
    lineage = [
        storage.compute_path_fingerprint(spark, path)
        for path in input_paths
        if storage.exists(spark, path)
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        lineage.append(name)
        digest = hashlib.sha256("\n".join(lineage).encode()).hexdigest()[:12]
        folder = VersionedFolder(spark, f"{output_dir}/{name}-{digest}")
        if folder.newest() is None:
            with folder.publish() as version_path:
                stage(spark, docs, data_dir).write.parquet(f"{version_path}/rows")
        docs = spark.read.parquet(f"{folder.current()}/rows")
    return docs
