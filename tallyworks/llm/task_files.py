"""Streaming file I/O for Spark tasks on shared storage: a mounted folder, HDFS, S3 or GCS."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyworks.sources import storage

_BUFFER_BYTES = 4 * 1024 * 1024


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path to a fully qualified URI that every executor can use."""
    return quote(storage.qualify_path(spark, folder), safe="/:@")


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raises ``FileExistsError`` if it is not empty."""
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    return resolve_folder_uri(spark, folder)


def task_file_name(extension: str) -> str:
    """Return this task's file name, which sorts by partition id and is stable across retries."""
    return f"part-{TaskContext.get().partitionId():07d}{extension}"


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str, read_ahead: bool = True) -> BinaryIO:
    """Open a file for reading. ``read_ahead`` buffers it to reduce requests on sequential reads."""
    file_system, path = _locate(uri)
    file = file_system.open_input_file(path)
    return io.BufferedReader(file, _BUFFER_BYTES) if read_ahead else file


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    file_system, path = _locate(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)
