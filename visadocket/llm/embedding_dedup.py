"""Find near-duplicate vectors by joining on cap filters and verifying cosine similarity."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.llm.cap_filters import ProductCodes
from visadocket.llm.ragged import Ragged
from visadocket.llm.tasks import WorkerSingleton
from visadocket.llm.tiles import (
    LINKS_SCHEMA,
    TILE_KEYS,
    DeduplicatedItems,
    seat_in_tiles,
    summarize_links,
    split_tile,
)
from visadocket.workspace import materialize

THRESHOLD = 0.95
MISS_RATE = 1e-4
VECTORS_PER_BLOCK = 1024

# XOR the vector length into filter ids at this bit offset to bucket different lengths separately.
_LENGTH_SHIFT = 48
_VECTORS_PER_TASK = 2**16
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    block_vectors: int = VECTORS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors into connected components and keep one per component.

    A link is a pair whose double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the component, and that vector is kept. A vector has no
    links if it is null, empty or zero, contains a null or non-finite value, or has a null id.
    Vectors of different lengths are never linked. Rows that share an id count as one vector.

    Args:
        embeddings: DataFrame with ``vec_id`` and ``embedding``. Other columns are ignored.
        threshold: Minimum cosine similarity for a link.
        miss_rate: False negative rate for pairs exactly at the threshold; lower for closer pairs.
        block_vectors: Approximate maximum number of vectors per block; a task holds two blocks.
        seed: Random seed for generating the filters.

    Returns:
        One row per distinct ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.
    """
    items = DeduplicatedItems(_with_digests(embeddings))
    num_vectors = items.distinct.count()
    codes_by_length = WorkerSingleton(embeddings.sparkSession, dict, ())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = codes_by_length.get()
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in pc.unique(lengths).to_pylist():
                if length not in cache:
                    codes = ProductCodes.design(
                        length, num_vectors, threshold, miss_rate, seed
                    )
                    cache[length] = codes, codes.codebooks()
                yield _with_filters(
                    batch.filter(pc.equal(lengths, length)), *cache[length]
                )

    def join_vectors(assignments: DataFrame) -> DataFrame:
        vectors = items.distinct.select("node", "copies", "vector")
        return assignments.drop("copies").join(vectors.hint("merge"), "node")

    # Decoding is CPU-heavy relative to the input size, so repartition to use every core.
    distinct_vectors = items.distinct.select("node", "copies", "vector")
    num_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    repartitioned = distinct_vectors.repartition(
        max(num_cores, num_vectors // _VECTORS_PER_TASK), "node"
    )
    decoded = repartitioned.mapInArrow(
        decode_batches, "node long, copies long, buckets array<long>"
    )
    weighted = materialize(decoded, "filters").withColumn(
        "load", F.lit(1 / block_vectors)
    )
    assignments, core_links = seat_in_tiles(
        weighted, join_vectors, partial(_is_in_core, threshold)
    )
    tiles = join_vectors(assignments).groupBy(TILE_KEYS)
    links = tiles.applyInArrow(lambda tile: _verify(threshold, tile), LINKS_SCHEMA)
    return items.linked(links.union(core_links)).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and a 128-bit ``digest``, which is null for invalid vectors.

    Single-precision vectors are not widened to double.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("low", "high"))
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    ).withColumn(
        "digest", F.when(is_finite & F.exists("vector", lambda x: x != 0), digest)
    )


def _with_filters(
    batch: pa.RecordBatch, codes: ProductCodes, codebooks: np.ndarray
) -> pa.RecordBatch:
    vectors, norms, _ = _to_padded_matrix(batch["vector"])
    filter_ids, offsets = codes.list_decode(vectors / norms[:, None], codebooks)
    buckets = Ragged(
        filter_ids ^ np.left_shift(vectors.shape[1], _LENGTH_SHIFT), offsets
    )
    return batch.select(["node", "copies"]).append_column("buckets", buckets.to_list())


def _is_in_core(
    threshold: float, block: pa.Table, is_witness: np.ndarray
) -> np.ndarray:
    """Return a mask of the vectors within half the threshold angle of the centroid.

    The centroid is the mean direction of the lowest-dimensional vectors flagged by ``is_witness``.
    """
    vectors, norms, lengths = _to_padded_matrix(block["vector"].combine_chunks())
    length = lengths[is_witness].min()
    unit_vectors = vectors[:, :length] / norms[:, None]
    centroid = np.sort(unit_vectors[is_witness & (lengths == length)], axis=0).sum(
        axis=0
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    return (lengths == length) & (
        unit_vectors @ centroid > min_cosine * np.linalg.norm(centroid)
    )


def _verify(threshold: float, tile: pa.Table) -> pa.Table:
    vectors, norms, lengths = _to_padded_matrix(tile["vector"].combine_chunks())
    left, right, is_candidate = split_tile(tile)
    is_candidate &= lengths[left, None] == lengths[right]
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    rows, columns = np.nonzero(is_candidate & (cosines >= threshold))
    return summarize_links(tile, left[rows], right[columns])


def _to_padded_matrix(
    column: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded float64 matrix, along with their norms and lengths.

    Each vector is scaled by a power of two, which is exact, to avoid overflow when squaring.
    """
    lengths = pc.list_value_length(column).to_numpy()
    vectors = np.zeros((len(column), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = column.flatten().to_numpy()
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1), lengths
