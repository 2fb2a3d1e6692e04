"""Versioned output folders with atomic publishing, on any file system that Spark can write to.

Each run writes a new numbered subfolder and commits it by writing a marker file last. Readers use the latest committed
version, so they never see partial output, and a failed rerun leaves the previous version current. Superseded versions
are never deleted here; that is left to the storage retention policy. Assumes a single writer per folder at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_COMPLETE_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v(\d{8})")

# By default Parquet buffers 100 rows before checking their size, and readers load a whole row group into memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 1 << 24,
    "parquet.enable.dictionary": False,
}


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def name(self) -> str:
        """Return the final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def matches_descending(self) -> Iterator[str]:
        """Return the names matching this glob in descending order. Hadoop sorts them; they are fetched lazily."""
        return (
            status.getPath().getName()
            for status in reversed(self._files.globStatus(self._path) or [])
        )

    def remove_at_exit(self) -> None:
        """Mark this path for deletion on application exit. Use only for scratch data written by this run."""
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only for scratch data written by this run."""
        self._files.delete(self._path, True)

    def write_json(self, content: Any) -> None:
        """Write a small JSON file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read a small JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new version of ``folder``, and commit that version if the block succeeds."""
    version_dir = _version_path(
        folder, next(_list_version_numbers(spark, folder), 0) + 1
    )
    yield version_dir
    HadoopPath(spark, f"{version_dir}/{_COMPLETE_MARKER}").write_json({})


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    version_dirs = (
        _version_path(folder, version)
        for version in _list_version_numbers(spark, folder)
    )
    return next(
        (
            path
            for path in version_dirs
            if HadoopPath(spark, f"{path}/{_COMPLETE_MARKER}").exists()
        ),
        None,
    )


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a committed version."""
    return find_latest_version(spark, folder) is not None


def require_latest_version(
    spark: SparkSession, folder: str, description: str = "published result"
) -> str:
    """Return the path of the latest committed version, or raise ``FileNotFoundError`` mentioning ``description``."""
    version_dir = find_latest_version(spark, folder)
    if version_dir is None:
        raise FileNotFoundError(f"{folder} holds no {description}")
    return version_dir


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as a new Parquet version of the folder, and return a DataFrame that reads it."""
    with publishing(df.sparkSession, folder) as version_dir:
        return write_table(df, version_dir)


def read_published_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table version written to the folder by :func:`publish_table`."""
    return spark.read.parquet(require_latest_version(spark, folder, "table"))


def write_table(df: DataFrame, path: str, bulky: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back. Set ``bulky`` if rows can be megabytes in size."""
    df.write.options(**_LARGE_ROW_PARQUET_OPTIONS if bulky else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _list_version_numbers(spark: SparkSession, folder: str) -> Iterator[int]:
    """Return all version numbers in descending order, including uncommitted versions."""
    matches = map(
        _VERSION_NAME.fullmatch, HadoopPath(spark, f"{folder}/v*").matches_descending()
    )
    return (int(match[1]) for match in matches if match)


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:08d}"
