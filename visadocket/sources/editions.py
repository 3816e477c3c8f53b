"""Atomically publish multiple tables as a single versioned snapshot, called an edition."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from visadocket.sources.filesystem import FileSystem


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new edition's path and commit it as current only if the ``with`` block succeeds."""
    relative_path = f"editions/{uuid.uuid4().hex}"
    yield f"{folder}/{relative_path}"
    fs = FileSystem(spark, folder)
    next_version = max(map(int, fs.names(f"{folder}/published")), default=0) + 1
    fs.publish_text(f"{folder}/published/{next_version}", relative_path)


def resolve_current_edition(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published edition, or ``folder`` if there is none."""
    fs = FileSystem(spark, folder)
    if not (versions := fs.names(f"{folder}/published")):
        return folder
    return f"{folder}/{fs.read_text(f'{folder}/published/{max(versions, key=int)}')}"
