"""Shared helpers for Python tasks: size-bounded text batches and per-worker model caching."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions.text import null_to_empty

SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap. The setting is not restored, because Spark
    only reads it when the caller runs an action on an operator's result.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def release_free_memory() -> None:
    """Release unused allocator memory to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD.

    Spark strings can hold arbitrary bytes, but Python and Arrow fail to decode invalid UTF-8.
    """
    return F.make_valid_utf8(null_to_empty(col_name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of at most ``max_bytes``, not counting each one's last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_by_bytes` to its ``text`` column."""
    release_free_memory()
    yield from (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    )
    release_free_memory()


def map_texts(
    docs: DataFrame,
    transform: Callable[[pa.Array, pa.Array], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``transform(doc_ids, texts)``, which returns a dict of columns, to batches of ``docs``.

    Batches are size-bounded, so task memory scales with the longest text, not the partition size.
    """

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(transform(batch["doc_id"], batch["text"]))

    limit_arrow_batch_size(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(transform_batches, schema)


class WorkerSingleton:
    """Calls ``factory(source)`` once per Python worker and caches the result across tasks.

    ``source`` is broadcast, so its size must be independent of the corpus (e.g. a vocabulary).
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], source: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            # Garbage-collect any model from an earlier job so that both are not in memory at once.
            gc.collect()
            cache["built"] = self._build(cache["source"])
            release_free_memory()
        return cache["built"]
