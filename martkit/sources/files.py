"""Helpers for folder listings and small metadata files on any Hadoop-compatible file system."""

import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from martkit.session import is_local


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's ``Path`` class and configuration, cached to avoid JVM round trips."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Like ``qualified_uri``, but without percent-encoding, as Spark SQL's ``LOCATION`` expects."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly inside ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fail if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small UTF-8 file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system would delete the old file first, which is not atomic.
        target = Path(hadoop_path.toUri().getPath())
        local_temp_path = target.with_name(Path(temp_path).name)
        local_temp_path.write_text(text, encoding="utf-8")
        local_temp_path.replace(target)
        return
    write_text(spark, temp_path, text)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(_resolve_path(spark, temp_path)[1], hadoop_path, options)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``; fail if ``target`` exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then uses the temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/martkit-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
