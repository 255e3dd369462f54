"""File and folder utilities for any Spark-supported file system, using Hadoop's FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Metadata, staging and backup files created by Hadoop, Spark, file browsers and this library.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|\.DS_Store|_(draft|replaced)-[0-9a-f]{16}.*"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Return a unique name made of ``prefix`` and a random suffix."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def escape_glob(name: str) -> str:
    """Escape wildcards in ``name``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def absolute(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the hidden paths that Spark readers skip, excluding known marker files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hidden = []
    queue = [fs.getFileStatus(hadoop_path)]
    for status in queue:
        name = status.getPath().getName()
        is_root_folder = status is queue[0] and status.isDirectory()
        if name.startswith(("_", ".")) and not is_root_folder:
            hidden += (
                []
                if MARKER_FILE_PATTERN.fullmatch(name)
                else [status.getPath().toString()]
            )
        elif status.isDirectory():
            queue += fs.listStatus(status.getPath())
    return sorted(hidden)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to ``target``, which must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(fs, source_path, fs, target_path, False, False, fs.getConf())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file to ``path``, which must not exist."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=2).encode()))
        finally:
            stream.close()


def check_overwrite_allowed(spark: SparkSession, path: str, replace: bool) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and ``replace`` is false."""
    if not replace and exists(spark, path):
        raise FileExistsError(f"{path} exists already; ask for it to be replaced")


def publish(
    spark: SparkSession, staging_path: str, path: str, replace: bool = False
) -> None:
    """Move staged output to ``path``, backing up any replaced data to a hidden sibling path."""
    if replace and exists(spark, path):
        parent, name = _split_path(path)
        move(spark, path, f"{parent}{generate_unique_name('_replaced')}.{name}")
    move(spark, staging_path, path)


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path that is moved to ``path`` on success and deleted on error."""
    check_overwrite_allowed(spark, path, replace)
    staging_folder = ManagedFolder(spark, _split_path(path)[0], "_draft")
    try:
        yield staging_folder.path
    except Exception:
        staging_folder.delete()
        raise
    publish(spark, staging_folder.path, path, replace)


def _split_path(path: str) -> tuple[str, str]:
    """Split ``path`` into its parent folder (with a trailing slash) and base name."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}" or "./", name


class ManagedFolder:
    """A folder with a unique random name. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = generate_unique_name(prefix)
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def delete(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def delete_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
