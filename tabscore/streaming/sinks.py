"""Output table and checkpoint management for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabscore.cluster import create_local_df
from tabscore.sources.versions import VersionedFolder


class StreamOutput:
    """A directory holding a job's output (``table``) and its restart checkpoint (``progress``).

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the job runs until stopped.
    Otherwise it processes the available data and returns.
    """

    def __init__(self, spark: SparkSession, root: str, every: str | None = None):
        self.spark = spark
        self.table_path = f"{root}/table"
        self.versions = VersionedFolder(spark, self.table_path)
        self._progress_path = f"{root}/progress"
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query, resuming from any existing checkpoint, and await termination."""
        writer = writer.option("checkpointLocation", self._progress_path).trigger(
            **self._trigger
        )
        writer.start().awaitTermination()

    def keep_summary(
        self, aggregated_df: DataFrame, summary_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Publish a summary of a small streaming aggregate after each batch, and return the latest.

        Each version is a full snapshot, so reprocessing a batch is idempotent.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.versions.publish(batch=batch_id) as path:
                summary_fn(batch_df).write.parquet(f"{path}/rows")

        self.run(
            aggregated_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
        )
        if self.versions.newest() is None:
            return summary_fn(
                create_local_df(self.spark, [], aggregated_df.schema.toDDL())
            )
        return self.spark.read.parquet(f"{self.versions.current()}/rows")
