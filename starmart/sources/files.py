"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def child_path(folder: str, name: str) -> str:
    """Return the path of a direct child of ``folder``, guarding against path traversal."""
    if not folder:
        raise ValueError("the folder must not be empty")
    if not re.fullmatch(r"\w[\w.=-]*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot name a file or folder")
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Check whether the path is on the local file system, including mounted volumes."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves without Hadoop's defaults."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of a folder's direct children that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = child_path(parent, f"starmart-{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"could not make a new folder at {folder}")
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the ``with`` block exits."""
    folder = make_temporary_folder(spark, parent, "step")
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read JSON metadata. Return ``{}`` if it is missing or truncated by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
