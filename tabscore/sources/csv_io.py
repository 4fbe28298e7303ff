"""Spark's native CSV reader and writer, configured for headers and lossless text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from tabscore.cluster import checkpoint
from tabscore.operators.ordering import prefix_scan
from tabscore.operators.skew import broadcast_or_salted_join
from tabscore.sources.encodings import RAW_BYTES, UTF_8, decode_column

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a Unicode noncharacter as the null marker so that empty strings are not read as null.
_SENTINEL_CHAR = "\uffff"


def write_csv(rows: DataFrame, path: str, encoding: str = UTF_8) -> None:
    """Write CSV part files with headers. For sorted input, file name order matches row order."""
    rows.write.csv(path, header=True, lineSep="\n", encoding=encoding, **_DIALECT)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, encoding: str = UTF_8
) -> DataFrame:
    """Read ``write_csv`` output, matching columns by position. Part files are not split."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        lineSep="\n",
        nullValue=_SENTINEL_CHAR,
        encoding=encoding,
        mode="FAILFAST",
        **_DIALECT,
    )


def read_csv_in_order(
    spark: SparkSession, path: str, schema: StructType, encoding: str = UTF_8
) -> DataFrame:
    """Read with ``read_csv`` and add ``row_no``, for files whose records are keyed by position."""
    if encoding == UTF_8:
        return number_records(with_file_positions(read_csv(spark, path, schema)))
    raw_df = number_records(
        with_file_positions(read_csv(spark, path, schema, RAW_BYTES))
    )
    string_columns = [
        name for name, data_type in raw_df.dtypes if data_type == "string"
    ]
    return raw_df.withColumns(
        {name: decode_column(col(name), encoding) for name in string_columns}
    )


def with_file_positions(rows: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_position`` to a scan of unsplit files; checkpoint to keep them stable.

    Positions are consecutive within a file, starting at an arbitrary offset.
    """
    position = monotonically_increasing_id().alias("_position")
    return checkpoint(
        rows.select("*", col("_metadata.file_path").alias("_file"), position)
    )


def number_records(df: DataFrame, output_column: str = "row_no") -> DataFrame:
    """Convert ``with_file_positions`` output to a global zero-based index in file name order."""
    file_stats_df = df.groupBy("_file").agg(
        count("*").alias("size"), F.min("_position").alias("start")
    )
    offsets_df = prefix_scan(
        checkpoint(file_stats_df), ["_file"], sums=["size"]
    ).select("_file", (col("size_before") - col("start")).alias("_shift"))
    data_columns = [
        column for column in df.columns if column not in ("_file", "_position")
    ]
    return broadcast_or_salted_join(
        df, offsets_df, ["_file"], salt_by="_position"
    ).select((col("_position") + col("_shift")).alias(output_column), *data_columns)
