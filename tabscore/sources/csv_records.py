"""Parallel reader that parses CSV files with headers, of any size or schema, into field arrays.

Spark's CSV source does not expose a record's actual field count, alters line endings inside quotes,
and reads each file in a single task in multiline mode. This reader instead scans files as
splittable text and groups the lines into chunks. Each chunk tracks whether it would end inside a
quoted field, and only chunks spanned by such a field are merged before parsing.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    collect_list,
    getbit,
    lag,
    last,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabscore.cluster import ddl_to_arrow_schema, checkpoint
from tabscore.functions.runs import find_runs
from tabscore.operators.batches import Batches, map_batches, column_to_numpy
from tabscore.operators.ordering import prefix_scan
from tabscore.operators.skew import broadcast_or_salted_join
from tabscore.sources.encodings import decode_with_fallback

# Matches fields and delimiters up to an unclosed quote. Only a leading quote opens a quoted field.
_CLOSED_FIELDS = re.compile(rb'(?:"(?:[^"]++|"")*+"|[^"]++(?:(?<![,\r\n])"[^"]*+)*+)*+')

_CHUNK_KEY_COLUMNS = ["file", "split", "part"]
_CHUNK_KEY_SCHEMA = "file string, split bigint, part bigint"
_CHUNK_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, content binary, opens int, stays_open int, fits int"
)


def split_records(text: str) -> Iterator[list[str]]:
    """Parse CSV text into field lists, unquoted but otherwise unchanged. Skip empty lines."""
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def read_records(
    spark: SparkSession, path: str, encodings: Sequence[str]
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the common header and ``(id, fields)`` rows, numbered from 0 in file name order.

    Each file is read with the first of ``encodings`` that decodes the entire file.
    """
    parsed_df = checkpoint(
        _parse_chunks(
            _align_to_record_boundaries(_chunks(spark, path, encodings), encodings)
        )
    )
    ordered_window = Window.partitionBy("file").orderBy("split", "part")
    n_headers = (row_number().over(ordered_window) == 1).cast("int")
    sizes_df = checkpoint(
        parsed_df.select(*_CHUNK_KEY_COLUMNS, F.size("records").alias("size"))
        .withColumn("n_headers", n_headers)
        .withColumn("size", col("size") - col("n_headers"))
    )
    indexed_df = broadcast_or_salted_join(
        parsed_df,
        prefix_scan(sizes_df, _CHUNK_KEY_COLUMNS, sums=["size"]),
        _CHUNK_KEY_COLUMNS,
        salt_by="part",
    )
    headers = (
        indexed_df.filter("n_headers = 1").select(col("records")[0]).distinct().take(2)
    )
    if len(headers) != 1:
        raise ValueError(f"The files at {path} must have one header, the same in all.")
    position = col("position") - col("n_headers")
    return tuple(headers[0][0]), (
        indexed_df.select(
            "size_before",
            "n_headers",
            posexplode("records").alias("position", "fields"),
        )
        .filter(position >= 0)
        .select((col("size_before") + position).alias("id"), "fields")
    )


def _chunks(spark: SparkSession, path: str, encodings: Sequence[str]) -> DataFrame:
    """Read files into checkpointed chunks of consecutive lines.

    ``fits`` is a bitmask of the encodings that decode the chunk. ``opens`` is 1 if the chunk ends
    inside quotes when it starts outside them; ``stays_open`` is 1 if it does when it starts inside.
    """
    schema = ddl_to_arrow_schema(_CHUNK_SCHEMA)

    def build_chunk(lines: pa.RecordBatch, part: int) -> pa.RecordBatch:
        content = b"\n".join([*lines["line"].to_pylist(), b""])
        opens, stays_open = (
            int(_CLOSED_FIELDS.match(text).end() < len(text))
            for text in (content, b'"' + content)
        )
        encoding_mask = sum(
            1 << bit
            for bit, name in enumerate(encodings)
            if decode_with_fallback(content, [name])[1]
        )
        chunk_key = lines["file"][0].as_py(), lines["split"][0].as_py(), part
        return pa.record_batch(
            [
                [value]
                for value in (*chunk_key, content, opens, stays_open, encoding_mask)
            ],
            schema,
        )

    def chunk_batches(batches: Batches) -> Batches:
        part_ids = count()
        for batch in batches:
            for start, size in zip(*find_runs(column_to_numpy(batch, "origin"))):
                yield build_chunk(batch.slice(start, size), next(part_ids))

    file_path = col("_metadata.file_path")
    split_start = col("_metadata.file_block_start")
    lines_df = spark.read.text(path, lineSep="\n").select(
        file_path.alias("file"),
        split_start.alias("split"),
        xxhash64(file_path, split_start).alias("origin"),
        col("value").cast("binary").alias("line"),
    )
    return checkpoint(map_batches(lines_df, chunk_batches, _CHUNK_SCHEMA))


def _align_to_record_boundaries(
    chunks_df: DataFrame, encodings: Sequence[str]
) -> DataFrame:
    """Merge chunks so each starts and ends on a record boundary, and add the file ``encoding``."""
    ordered_window = Window.partitionBy("file").orderBy("split", "part")
    file_window = Window.partitionBy("file")
    # Each chunk either resets the quote state to a known value, preserves it, or toggles it.
    toggle_count = F.sum((col("opens") > col("stays_open")).cast("int")).over(
        ordered_window
    )
    reset_state = when(col("opens") == col("stays_open"), col("opens") - col("flips"))
    ends_open = (
        coalesce(last(reset_state, True).over(ordered_window), lit(0)) + col("flips")
    ) % 2
    encoding_mask = bit_and("fits").over(file_window)
    valid_encodings = [
        when(getbit(encoding_mask, lit(bit)) == 1, name)
        for bit, name in enumerate(encodings)
    ]
    merge_plan_df = checkpoint(
        chunks_df.drop("content")
        .withColumns({"flips": toggle_count, "encoding": coalesce(*valid_encodings)})
        .withColumn("ends_open", ends_open)
        .withColumn("starts_open", lag("ends_open", default=0).over(ordered_window))
        .select(
            *_CHUNK_KEY_COLUMNS,
            "encoding",
            F.sum(1 - col("starts_open")).over(ordered_window).alias("run"),
            (col("starts_open") + col("ends_open") == 0).alias("is_whole"),
        )
    )
    if undecodable_file := merge_plan_df.agg(
        F.min(when(col("encoding").isNull(), col("file")))
    ).first()[0]:
        raise ValueError(f"{undecodable_file} is in none of {', '.join(encodings)}.")

    annotated_df = broadcast_or_salted_join(
        chunks_df, merge_plan_df, _CHUNK_KEY_COLUMNS, salt_by="part"
    )
    sorted_parts = sort_array(collect_list(struct("split", "part", "content")))
    merged_df = (
        annotated_df.filter(~col("is_whole"))
        .groupBy("file", "run", "encoding")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "file", "parts[0].split", "parts[0].part", "encoding", "parts.content"
        )
    )
    aligned_df = annotated_df.filter("is_whole").select(
        *_CHUNK_KEY_COLUMNS, "encoding", array("content").alias("parts")
    )
    return aligned_df.union(merged_df)


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Decode and parse each chunk into ``records``, dropping chunks with no records."""
    schema = f"{_CHUNK_KEY_SCHEMA}, records array<array<string>>"
    arrow_schema = ddl_to_arrow_schema(schema)

    def parse_batches(batches: Batches) -> Batches:
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            text = b"".join(chunk["parts"]).decode(chunk["encoding"])
            if records := list(split_records(text)):
                yield pa.RecordBatch.from_pylist(
                    [{**chunk, "records": records}], arrow_schema
                )

    return map_batches(chunks_df, parse_batches, schema)
