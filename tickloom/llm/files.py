"""Streaming binary file I/O for tasks, on any file system supported by Arrow."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from tickloom.sources.filesystem import exists, qualify_path
from tickloom.sources.folders import resolve_arrow_path


def resolve_new_output_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output path, raising if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    return qualify_path(spark, path)


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_seekable(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task leaves no visible partial file, and a retried task overwrites its own output.
    """
    fs, fs_path = resolve_arrow_path(path)
    directory, name = posixpath.split(fs_path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
