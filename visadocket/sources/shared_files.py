"""Utilities for reading and writing files in shared storage from Python tasks."""

import posixpath
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_BUFFER_BYTES = 2**20


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """List each matching file's ``uri`` and ``file_name`` without reading it, partitioned by size."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"), "_metadata.file_name"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def published_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that failed or retried tasks never expose partial output.

    The hidden temporary file is deleted on error, but is left behind if the process is killed.
    """
    filesystem, path = _resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(
            temp_path, None, _WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow, escaping non-ASCII characters and mapping s3a to s3."""
    return fs.FileSystem.from_uri(
        quote(uri, string.punctuation).replace("s3a://", "s3://", 1)
    )
