"""Direct file I/O from Spark tasks, on a shared mount or any filesystem supported by PyArrow."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from homeward.errors import InputError
from homeward.sources.filesystem import FileSystem

_SUCCESS_MARKER = "_SUCCESS"
_BUFFER_BYTES = 2**20


def new_folder(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of an output folder. Raise if it exists, to avoid mixing files from different runs."""
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise InputError(f"the output folder exists already: {folder}")
    return filesystem.absolute(folder)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    FileSystem(spark, folder).create_text(f"{folder}/{_SUCCESS_MARKER}", "")


def resolve_completed_folder(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of a completed output folder. Raise if its success marker is missing."""
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(f"{folder}/{_SUCCESS_MARKER}"):
        raise InputError(f"no finished output in {folder}")
    return filesystem.absolute(folder)


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its previous output."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Local or mounted files are memory-mapped, so only accessed pages are read."""
    filesystem, fs_path = _resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
