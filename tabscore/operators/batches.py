"""Utilities for running NumPy code on Arrow batches and aggregating per-partition results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tabscore.cluster import ship_package

Batches = Iterator[pa.RecordBatch]

CELLS_PER_CHUNK = 16


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def coalesce_batches(
    batches: Batches, rows: int = 250_000, size: int = 32 << 20
) -> Batches:
    """Merge consecutive batches until ``rows`` rows or ``size`` bytes, to amortize overhead."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.get_total_buffer_size()
        if n_rows >= rows or n_bytes >= size:
            yield _concat_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. Numeric nulls become NaN."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def column_to_matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """Convert a column of fixed-length numeric arrays to a ``(num_rows, width)`` matrix."""
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack(values: np.ndarray) -> bytes:
    """Serialize 64-bit values with LZ4, byte-shuffling them first to improve compression."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, 8).T.ravel()
    return len(byte_planes).to_bytes(8) + pa.compress(
        byte_planes, "lz4_raw", asbytes=True
    )


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Deserialize the output of ``pack`` into a flat array."""
    byte_planes = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "lz4_raw")
    return (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def sum_arrays(
    rows: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_partition`` to each partition and sum the resulting arrays of ``shape``.

    Each array is split into small contiguous chunks. All-zero chunks are dropped and the rest are
    summed with a regular aggregation. Counts below 2 ** 53 are exact.
    """
    size = math.prod(shape)
    n_chunks = math.ceil(size / CELLS_PER_CHUNK)

    def emit_chunks(batches: Batches) -> Batches:
        values = np.asarray(aggregate_partition(batches), np.float64).reshape(size)
        batch_size = CELLS_PER_CHUNK << 12
        for start in range(0, size, batch_size):
            segment = values[start : start + batch_size]
            chunks = np.pad(segment, (0, -len(segment) % CELLS_PER_CHUNK)).reshape(
                -1, CELLS_PER_CHUNK
            )
            nonzero = np.flatnonzero(chunks.any(axis=1))
            chunk_ids = nonzero + start // CELLS_PER_CHUNK
            yield pa.record_batch(
                {"strip": chunk_ids, "cells": matrix_to_list_array(chunks[nonzero])}
            )

    sum_exprs = ", ".join(f"sum(cells[{i}])" for i in range(CELLS_PER_CHUNK))
    totals_df = (
        map_batches(rows, emit_chunks, "strip long, cells array<double>")
        .groupBy("strip")
        .agg(expr(f"array({sum_exprs})").alias("cells"))
    )
    result = np.zeros((n_chunks, CELLS_PER_CHUNK))
    for batch in totals_df.toArrow().to_batches():
        result[column_to_numpy(batch, "strip")] = column_to_matrix(
            batch, "cells", CELLS_PER_CHUNK
        )
    return result.ravel()[:size].reshape(shape)
