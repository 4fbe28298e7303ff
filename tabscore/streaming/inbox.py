"""Streaming file sources over Parquet landing directories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tabscore import storage
from tabscore.sources.tables import SCHEMAS, read_table, table_path
from tabscore.sources.versions import VersionedFolder

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``path`` with the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first repartitioned into
    ``staging_dir``. A resumed job reuses that copy, and raises ``ValueError`` if the source changed.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    staged_versions = VersionedFolder(spark, staging_dir)
    if n_files < n_batches and staged_versions.newest() is None:
        n_files = n_batches * max(1, df.rdd.getNumPartitions())
        with staged_versions.publish(
            source=storage.compute_path_fingerprint(spark, path), n_files=n_files
        ) as version_dir:
            df.repartition(n_files).write.parquet(f"{version_dir}/rows")
    if staged_copy := staged_versions.newest():
        if staged_copy.note["source"] != storage.compute_path_fingerprint(spark, path):
            raise ValueError(
                f"{path} has changed since it was copied to {staging_dir}."
            )
        path = f"{staged_copy.path}/rows"
        n_files = staged_copy.note["n_files"]
    return read_file_stream(spark, path, table_name, math.ceil(n_files / n_batches))
