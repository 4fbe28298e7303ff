"""A merge-on-read table that keeps the latest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, max_by
from pyspark.sql.types import StructType

from tabscore.cluster import create_local_df
from tabscore.sources.versions import VersionedFolder


class KeyedTable:
    """Merge-on-read upserts on plain Parquet.

    Each merge writes only its own batch, and reads deduplicate to the latest row per key. Merges
    are idempotent and order-independent, so late or duplicate batches are safe. Every
    ``compact_every``-th merge compacts the table into a full snapshot to bound read amplification.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        schema: str,
        keys: Sequence[str],
        recency: str,
        compact_every: int = 16,
    ):
        self._folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._recency = recency
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._newest(self._stored(self._live_paths()))

    def merged_batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {version.note["batch"] for version in self._folder.history()}

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert a batch. Readers see the previous version until the merge commits."""
        live_paths = self._live_paths()
        should_compact = len(live_paths) >= self._compact_every
        df = batch_df.select(*self._columns)
        if should_compact:
            df = df.unionByName(self._stored(live_paths))
        with self._folder.publish(batch=batch_name, whole=should_compact) as path:
            self._newest(df).write.parquet(f"{path}/rows")

    def merge_in_batches(
        self, df: DataFrame, batch_prefix: str, n_batches: int
    ) -> None:
        """Upsert a large input in equal-width recency ranges, skipping committed batches."""
        recency = col(self._recency).cast("double")
        min_recency, max_recency = df.agg(F.min(recency), F.max(recency)).first()
        if min_recency is None:
            return
        bucket = least(
            floor(
                (recency - min_recency) / (max_recency - min_recency or 1) * n_batches
            ),
            lit(n_batches - 1),
        )
        committed_batches = self.merged_batches()
        for batch_index in range(n_batches):
            batch_name = f"{batch_prefix}:{batch_index + 1}/{n_batches}"
            if batch_name not in committed_batches:
                self.merge(df.filter(bucket == batch_index), batch_name)

    def _live_paths(self) -> list[str]:
        paths = []
        for version in self._folder.history():
            paths.append(f"{version.path}/rows")
            if version.note["whole"]:
                break
        return paths

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        spark = self._folder.spark
        if not paths:
            return create_local_df(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._keys]
        latest_values = [
            max_by(name, self._recency).alias(name) for name in value_columns
        ]
        return df.groupBy(*self._keys).agg(*latest_values).select(*self._columns)
