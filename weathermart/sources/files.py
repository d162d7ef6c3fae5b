"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    overwrite = False
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def publish_folder(spark: SparkSession, source_dir: str, target_dir: str) -> bool:
    """Atomically rename a fully written directory to ``target_dir``. Return False if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source_dir)
    _, target_path = _resolve_hadoop_path(spark, target_dir)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        return False
    # If a concurrent writer has just created the target, Hadoop moves the source into it instead of failing.
    _, nested_path = _resolve_hadoop_path(
        spark, f"{target_dir}/{posixpath.basename(source_dir)}"
    )
    lost_race = fs.exists(nested_path)
    if lost_race:
        fs.rename(nested_path, source_path)
    return not lost_race


def create_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a directory that is deleted when the application exits, and return its path."""
    temp_dir = f"{parent_dir}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(temp_dir)
    return temp_dir


@contextmanager
def staging_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Yield a staging directory hidden from readers of ``parent_dir``. It is deleted on exit unless published."""
    staging_dir = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        recursive = True
        fs.delete(hadoop_path, recursive)


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete an entry in one of this application's temporary directories. Raise ``ValueError`` for any other path."""
    parent_dir, name = posixpath.split(path)
    if parent_dir not in _temporary_folders or not name.isalnum():
        raise ValueError(f"{path} was not made by this application")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    recursive = True
    fs.delete(hadoop_path, recursive)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
