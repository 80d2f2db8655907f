"""Hadoop FileSystem helpers for directory listings and small text files. None delete data."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from cohortlab.errors import InputError


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(file), f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"Another job has written {file} in the meantime.")


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash the paths, sizes and modification times of all files under a path or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(path)
    if not matches:
        raise InputError(f"There is no input at {pattern}.")
    return hashlib.sha256(
        "\n".join(sorted(_iter_file_metadata(fs, matches))).encode()
    ).hexdigest()


def _iter_file_metadata(fs: Any, statuses: Any) -> Iterator[str]:
    for status in statuses:
        if status.isDirectory():
            yield from _iter_file_metadata(fs, fs.listStatus(status.getPath()))
        else:
            yield f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
