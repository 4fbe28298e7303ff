"""Versioned output directories with atomic publishing.

Overwriting in place deletes the old outputs before the new ones exist. Instead, each run writes a
new subdirectory and adds a completion marker last; readers use the latest complete version. Partial
output from a failed run is never visible to readers, and no run deletes another run's files.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tabscore import storage
from tabscore.cluster import get_shared_dir

OUTPUT_DIR_CONFIG_KEY = "spark.tabscore.output.dir"

_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_NOTE = "_NOTE.json"
_COMPLETE = "_COMPLETE"


class Version(NamedTuple):
    """A complete output version, with the writer's metadata in ``note``."""

    number: int
    path: str
    note: dict[str, Any]


class VersionedFolder:
    """A directory of output versions. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._last_published = 0

    def _names(self) -> list[re.Match]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            storage.list_child_names(self.spark, self.root),
        )
        return [match for match in matches if match]

    def history(self) -> Iterator[Version]:
        """Yield the complete versions, newest first."""
        for match in reversed(self._names()):
            path = f"{self.root}/{match[0]}"
            if storage.exists(self.spark, f"{path}/{_COMPLETE}"):
                metadata = json.loads(storage.read_bytes(self.spark, f"{path}/{_NOTE}"))
                yield Version(int(match[1]), path, metadata)

    def newest(self) -> Version | None:
        """Return the latest complete version, or ``None`` if there is none."""
        return next(self.history(), None)

    def current(self) -> str:
        """Return the path of the latest complete version."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"{self.root} holds no complete output.")
        return version.path

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without error."""
        last_number = self._last_published or max(
            (int(match[1]) for match in self._names()), default=0
        )
        self._last_published = next_number = last_number + 1
        path = f"{self.root}/v{next_number:08d}-{uuid.uuid4().hex[:8]}"
        storage.write_bytes(
            self.spark, f"{path}/{_NOTE}", json.dumps(metadata).encode()
        )
        yield path
        storage.write_bytes(self.spark, f"{path}/{_COMPLETE}", b"")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, default_name: str
) -> VersionedFolder:
    """Return the versioned folder at ``output_dir`` or a fixed default. Each run supersedes the last."""
    return VersionedFolder(
        spark, output_dir or f"{_get_output_root(spark)}/{default_name}"
    )


def resolve_resumable_path(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` or a new unique path, so a job resumes only from an explicit path."""
    return str(output_dir or f"{_get_output_root(spark)}/{prefix}-{uuid.uuid4().hex}")


def _get_output_root(spark: SparkSession) -> str:
    """Return the ``OUTPUT_DIR_CONFIG_KEY`` value, or ``outputs`` in the shared directory if unset."""
    return (
        spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None)
        or f"{get_shared_dir(spark)}/outputs"
    )
