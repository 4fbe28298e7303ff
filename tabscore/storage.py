"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or ``None`` if it is not on a local or mounted disk."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def replace_part_file_suffixes(
    spark: SparkSession, folder: str, old: str, new: str
) -> None:
    """Change part file suffixes from ``old`` to ``new`` after a partitioned write to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(path_cls(hadoop_path, f"*/part-*{old}")) or []:
        part_path = status.getPath()
        if not fs.rename(
            part_path, path_cls(part_path.toString().removesuffix(old) + new)
        ):
            raise OSError(f"{part_path.toString()} could not be renamed.")


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the paths, sizes and modification times of the files under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return str(files_df.selectExpr(hash_expr).first()[0])


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
