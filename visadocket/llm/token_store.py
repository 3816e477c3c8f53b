"""Compressed on-disk storage for token ids, with random access by document.

Short documents compress poorly on their own, so a shared Zstandard dictionary is trained on
serialized id arrays and used to compress each document as a separate frame. A store contains:

- ``dictionary.bin``: the shared dictionary.
- ``shards/NNNNNN.zst``: the frames in ascending ``doc_id`` order, within and across shards. A shard
  starts with a skippable frame that holds the dictionary's SHA-256, so ``zstd -d -D`` can read it.
- ``index.parquet``: each document's shard, byte offset, byte length and token count.
- ``manifest.json``: the dictionary's hash, the id dtype and each shard's starting token offset. It
  is written last, so a store without a manifest is incomplete.

Documents are compressed map-side, so only compressed frames are shuffled into ``doc_id`` order.
"""

import hashlib
import itertools
import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visadocket.llm.ragged import Ragged, lengths_to_offsets
from visadocket.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    select_id_and_text,
    map_texts,
    slice_by_bytes,
)
from visadocket.llm.tokenization import ID_TYPE, broadcast_encoder
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.shared_files import open_file, published_file

DICTIONARY_BYTES = 112 * 2**10
DOCS_PER_SHARD = 2**16
SAMPLE_DOCS = 4000
SHORT_TEXT_BYTES = 8 * 2**10

_FRAME_SCHEMA = "doc_id long, checksum long, shard int, n_tokens long, frame binary"
_INDEX_SCHEMA = "doc_id long, shard int, byte_offset long, byte_length long, start long, n_tokens long"
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_MIN_DOC_ID = -(2**63)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    compression_level: int = 3,
    max_sample_docs: int = SAMPLE_DOCS,
    shards: int | None = None,
) -> None:
    """Tokenize ``docs`` and write them to a new token store.

    Each row is one document terminated by ``end_id``, so null or empty text is stored as just that
    token. Null ``doc_id`` values sort first, and ties are broken by a checksum of the token ids.

    Args:
        docs: Rows of ``doc_id`` and ``text``. Other columns are ignored.
        folder: A new folder on storage shared by all executors.
        tokenizer_file: Path to a ``tokenizers`` JSON file.
        end_id: The end-of-document token id.
        compression_level: The Zstandard compression level.
        max_sample_docs: Maximum number of short documents used to train the dictionary. The sample
            affects only the size of the store, never its content.
        shards: Number of shards. Defaults to one per ``DOCS_PER_SHARD`` documents, and at least one
            per core.
    """
    spark = docs.sparkSession
    df = select_id_and_text(docs)
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(f"{folder}/shards")
    uri = fs.uri(folder)

    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else ID_TYPE
    serializer = _Serializer(broadcast_encoder(spark, tokenizer_file), end_id, id_type)
    num_docs = df.count()
    dictionary = _train_dictionary(df, num_docs, serializer, max_sample_docs)
    with published_file(f"{uri}/dictionary.bin") as stream:
        stream.write(dictionary)

    shards = shards or max(
        spark.sparkContext.defaultParallelism, num_docs // DOCS_PER_SHARD
    )
    boundaries = _compute_shard_boundaries(df, shards)
    (
        _build_frames(df, serializer, dictionary, compression_level, boundaries)
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "checksum", "frame")
        .mapInArrow(
            lambda batches: _write_shard(batches, uri, dictionary), _INDEX_SCHEMA
        )
        .write.parquet(f"{folder}/index.parquet")
    )

    token_counts = sorted(
        _read_index(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = itertools.accumulate((count for _, count in token_counts), initial=0)
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "shard_starts": {
            shard: start for (shard, _), start in zip(token_counts, shard_starts)
        },
    }
    fs.publish_text(f"{folder}/manifest.json", json.dumps(manifest))


def read_token_store(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read a token store as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. A ``predicate`` on ``doc_id`` is pushed down to the index, so only matching frames are
    read. A mismatched dictionary or a corrupt frame raises an error.
    """
    fs = FileSystem(spark, folder)
    manifest = json.loads(fs.read_text(f"{folder}/manifest.json"))
    uri = fs.uri(folder)
    with open_file(f"{uri}/dictionary.bin") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"{folder} was written with another dictionary")
    index = _read_index(spark, folder)
    return (index if predicate is None else index.filter(predicate)).mapInArrow(
        lambda batches: _read_frames(batches, uri, manifest, dictionary),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _Serializer:
    """Encodes texts as token id arrays of the store's dtype."""

    def __init__(self, encoder: WorkerSingleton, end_id: int, id_type: str) -> None:
        self._encoder = encoder
        self._end_id = end_id
        self._id_type = id_type

    def __call__(self, texts: pa.Array) -> Ragged:
        ids = self._encoder.get().encode(texts, self._end_id)
        return Ragged(ids.values.astype(self._id_type), ids.offsets)


def _train_dictionary(
    df: DataFrame, num_docs: int, serialize: _Serializer, max_sample_docs: int
) -> bytes:
    sample_modulus = max(1, num_docs // max_sample_docs)
    id_hash = F.xxhash64("doc_id")
    sample = (
        df.filter(
            (id_hash % sample_modulus == 0)
            & (F.octet_length("text") <= SHORT_TEXT_BYTES)
        )
        .orderBy(id_hash, "text")
        .limit(max_sample_docs)
    )
    serialized = map_texts(
        sample, lambda _, text: {"x": serialize(text).to_binary()}, "x binary"
    )
    id_arrays = sorted(bytes(row.x) for row in serialized.collect())
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, id_arrays, k=512, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary built from the sample.
        return bytes(8) + b"".join(id_arrays)[:DICTIONARY_BYTES]


def _compute_shard_boundaries(df: DataFrame, shards: int) -> np.ndarray:
    """Return the minimum ``doc_id`` of each shard after the first. A skewed id may repeat."""
    ids = df.select(
        F.coalesce("doc_id", F.lit(_MIN_DOC_ID)), F.monotonically_increasing_id()
    )
    partitioned = ids.toDF("doc_id", "row").repartitionByRange(shards, "doc_id", "row")
    min_ids = partitioned.groupBy(F.spark_partition_id()).agg(
        F.min("doc_id").alias("doc_id")
    )
    return np.sort(min_ids.toArrow()["doc_id"].to_numpy())[1:]


def _build_frames(
    df: DataFrame,
    serialize: _Serializer,
    dictionary: bytes,
    level: int,
    boundaries: np.ndarray,
) -> DataFrame:
    """Compress each document into a frame and assign it to a shard.

    If several shards start at the same ``doc_id``, its rows are distributed among them by checksum.
    """

    def compress_batch(doc_ids: pa.Array, texts: pa.Array) -> dict:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        ids = serialize(texts)
        id_arrays = ids.to_binary().to_pylist()
        checksums = np.fromiter(map(zlib.crc32, id_arrays), np.int64)
        keys = doc_ids.fill_null(_MIN_DOC_ID).to_numpy()
        last = boundaries.searchsorted(keys, "right")
        first = np.minimum(boundaries.searchsorted(keys) + 1, last)
        return {
            "doc_id": doc_ids,
            "checksum": checksums,
            "shard": (first + checksums * (last - first + 1) // 2**32).astype(np.int32),
            "n_tokens": ids.lengths,
            "frame": list(map(compressor.compress, id_arrays)),
        }

    return map_texts(df, compress_batch, _FRAME_SCHEMA)


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard and yield its index rows, with ``start`` relative to the shard."""
    shard = TaskContext.get().partitionId()
    with published_file(_shard_uri(uri, shard)) as stream:
        byte_offset, token_offset = stream.write(_shard_header(dictionary)), 0
        for sub_batch in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["frame"])
        ):
            frames, starts = Ragged.of_bytes(sub_batch["frame"]), lengths_to_offsets(
                sub_batch["n_tokens"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "shard": np.full(len(sub_batch), shard, np.int32),
                    "byte_offset": byte_offset + frames.offsets[:-1],
                    "byte_length": frames.lengths,
                    "start": token_offset + starts[:-1],
                    "n_tokens": sub_batch["n_tokens"],
                }
            )
            byte_offset += stream.write(frames.values)
            token_offset += starts[-1]


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, manifest: dict, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    header = _shard_header(dictionary)
    runs = itertools.chain.from_iterable(map(_group_adjacent_frames, batches))
    for shard, shard_runs in itertools.groupby(
        runs, lambda run: run["shard"][0].as_py()
    ):
        with open_file(_shard_uri(uri, shard)) as stream:
            if stream.read(len(header)) != header:
                raise ValueError(
                    f"Shard {shard} of {uri} was written with another dictionary"
                )
            for run in shard_runs:
                bounds = lengths_to_offsets(run["byte_length"].to_numpy()).tolist()
                frames = stream.read_at(bounds[-1], run["byte_offset"][0].as_py())
                id_arrays = [
                    decompress(frames[lo:hi]) for lo, hi in itertools.pairwise(bounds)
                ]
                ids = Ragged.of_bytes(pa.array(id_arrays), manifest["id_type"])
                yield pa.record_batch(
                    {
                        "doc_id": run["doc_id"],
                        "start": run["start"].to_numpy()
                        + manifest["shard_starts"][str(shard)],
                        "n_tokens": ids.lengths,
                        "ids": Ragged(
                            ids.values.astype(ID_TYPE), ids.offsets
                        ).to_binary(),
                    }
                )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into runs of contiguous frames that can be fetched in a single read.

    Runs are also split by token count to limit memory use after decompression.
    """
    shard, offset, length, n_tokens = (
        index[name].to_numpy()
        for name in ("shard", "byte_offset", "byte_length", "n_tokens")
    )
    continues_run = (np.diff(shard) == 0) & (np.diff(offset) == length[:-1])
    continues_run &= np.diff(np.cumsum(n_tokens) // SLICE_BYTES) == 0
    bounds = [0, *(np.flatnonzero(~continues_run) + 1), len(index)]
    return (index[lo:hi] for lo, hi in itertools.pairwise(bounds) if lo < hi)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index.parquet")


def _shard_uri(uri: str, shard: int) -> str:
    return f"{uri}/shards/{shard:06d}.zst"


def _shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest
