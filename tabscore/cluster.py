"""Cluster utilities for shared storage, parallelism and Python worker setup."""

from __future__ import annotations

import base64
import gc
import io
import pickle
import tempfile
import threading
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscore import storage

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="tabscore-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tabscore/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_with_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with accurate size statistics, for use in iterative self-joins.

    A plain checkpoint inherits its plan's size estimate, which for a join is the product of both
    sides. The number of digits in that estimate multiplies with each iteration until the driver
    runs out of memory. A cached DataFrame reports its actual size instead.
    """
    with cached(checkpoint(rows)) as cached_df:
        cached_df.count()
        return checkpoint(cached_df.select("*"))


@contextmanager
def broadcast(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def task_local_property(spark: SparkSession, name: str, value: Any) -> Iterator[None]:
    """Pass a small value as a local property to tasks this thread submits in a ``with`` block.

    Unlike a closure or a broadcast variable, the property is not part of the query plan, so the
    same query can be rerun with a different value.
    """
    serialized = base64.b64encode(zlib.compress(pickle.dumps(value), 1)).decode()
    spark.sparkContext.setLocalProperty(name, serialized)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(name, None)


def get_task_local_property(name: str) -> Any:
    """Return the value set by ``task_local_property``. Must be called inside a task."""
    serialized = TaskContext.get().getLocalProperty(name)
    return pickle.loads(zlib.decompress(base64.b64decode(serialized)))


@cache
def freeze_worker_gc() -> None:
    """Exclude all existing objects from garbage collection, once per Python worker.

    Workers run GC after every task, and scanning all loaded modules can take longer than the task.
    """
    gc.collect()
    gc.freeze()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local model or report rows, with a size known to the optimizer."""
    arrow_schema = ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return a local copy with a broadcast hint, or ``None`` if over the row or byte limit."""
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for large shuffles, at least one per task slot."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint across all cores before expensive per-row work.

    Streams and inputs that already have enough partitions are not shuffled.
    """
    num_slots = get_task_slots(rows.sparkSession)
    if rows.isStreaming or rows.rdd.getNumPartitions() >= num_slots:
        return rows
    return rows.repartition(num_slots)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for source_file in sorted(package_dir.rglob("*.py")):
                    name = source_file.relative_to(package_dir.parent).as_posix()
                    archive.writestr(name, source_file.read_bytes())
            path = f"{new_scratch_path(spark, 'package')}.zip"
            storage.write_bytes(spark, path, zip_buffer.getvalue())
            sc.addPyFile(storage.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
