"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

from martkit.sources import files

_BUFFER_BYTES = 1024**2


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its qualified URI for tasks. Raise if it is not empty."""
    if files.exists(spark, folder) and files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.qualified_uri(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    A failed task never leaves a partial file at ``uri``, and a retry overwrites a complete one.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
