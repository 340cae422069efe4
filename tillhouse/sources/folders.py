"""Folder utilities for the session's configured Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

# Non-data files created by writers: staging output, commit markers, summaries and checksums.
_WRITER_METADATA_RE = re.compile(
    r"_temporary|_spark_metadata|\.spark-staging-.*|.*\._COPYING_"
    r"|_SUCCESS|_(started|committed)_\d+|_(common_)?metadata|\..*\.crc"
)

_temporary_folders: list[str] = []


class StoredFile(NamedTuple):
    """A file's path, size in bytes and modification time.

    ``location`` is the path that Spark readers accept; ``uri`` is the form they report.
    """

    location: str
    uri: str
    size: int
    modified_at: datetime


def _resolve(spark: SparkSession, folder: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of ``folder`` with its scheme, as Spark reports it in listings."""
    file_system, path = _resolve(spark, folder)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a file or folder exists at the given path."""
    file_system, path = _resolve(spark, folder)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_data_files(spark: SparkSession, folder: str) -> Iterator[StoredFile]:
    """Recursively list files, including hidden and empty ones, but skip writer metadata."""
    file_system, root = _resolve(spark, folder)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    pending_folders = [root] if file_system.exists(root) else []
    while pending_folders:
        for status in file_system.listStatus(pending_folders.pop()):
            location = status.getPath().toString()
            if _WRITER_METADATA_RE.fullmatch(location.rpartition("/")[2]):
                continue
            if status.isDirectory():
                pending_folders.append(status.getPath())
            else:
                uri = path_class(location).toUri().toString()
                modified_at = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                )
                yield StoredFile(location, uri, status.getLen(), modified_at)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder in ``parent``. Only that folder is deleted on Spark exit."""
    folder = f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _temporary_folders.append(f"{qualify_path(spark, folder)}/")
    return folder


def remove_temporary(spark: SparkSession, folder: str) -> None:
    """Delete a path inside a temporary folder created by this process; reject any other path."""
    if not qualify_path(spark, folder).startswith(tuple(_temporary_folders)):
        raise ValueError(f"{folder} was not made by this process.")
    file_system, path = _resolve(spark, folder)
    file_system.delete(path, True)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
