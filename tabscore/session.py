"""SparkSession builder with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts and scores are small but CPU-intensive, so spread even small shuffles over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Training checkpoints often to truncate lineage; clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs many short Python stages, and loopback TCP adds about 40 ms to each.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each aggregation or sort task first zeroes a few memory pages, up to 64 MB each by default.
    "spark.buffer.pageSize": "4m",
    # Iterative jobs reuse the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state is never evicted, so it outgrows the heap-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tabscore")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
