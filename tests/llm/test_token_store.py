"""Tests for token store round trips, random access to documents and corruption handling."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)
from tests.support import fail_first_task_attempt, tuples
from visadocket.llm import queries
from visadocket.llm.tables import read_corpus_table
from visadocket.llm.token_store import read_token_store, write_token_store
from visadocket.llm.tokenization import tokenizer_path


def get_expected_token_bytes(text, dtype="<u4", end_id=1):
    return np.array(
        [*get_reference_token_ids(text, queries.WORD_BPE), end_id], dtype
    ).tobytes()


def write(docs_df, store_dir, end_id=1, **options):
    write_token_store(
        docs_df, str(store_dir), tokenizer_path(queries.WORD_BPE), end_id, **options
    )


def test_edge_case_rows_round_trip_in_order_with_32_bit_token_ids(spark, tmp_path):
    rows = [(None, "no id"), (-4, "twice"), (-4, "twice")]
    rows += enumerate([*EDGE_CASE_TEXTS, generate_text(0, 400_000)])
    store_dir = tmp_path / "100% sure é"
    write(
        fail_first_task_attempt(make_documents_df(spark, reversed(rows))),
        store_dir,
        end_id=70_000,
        shards=4,
    )
    ids = [get_expected_token_bytes(text, end_id=70_000) for _, text in rows]
    offsets = accumulate((len(array) // 4 for array in ids), initial=0)
    expected = [
        (key, offset, len(array) // 4, array)
        for (key, _), offset, array in zip(rows, offsets, ids)
    ]
    assert tuples(read_token_store(spark, str(store_dir))) == expected


def test_skewed_doc_id_is_split_across_shards_in_deterministic_order(spark, tmp_path):
    rows = [
        (7 if seed % 4 else seed, generate_text(seed, 1 + seed % 30))
        for seed in range(800)
    ]
    for num_shards in (1, 8):
        write(
            make_documents_df(spark, rows),
            tmp_path / str(num_shards),
            shards=num_shards,
        )
    single_shard, multi_shard = (
        tuples(read_token_store(spark, str(tmp_path / name))) for name in "18"
    )
    assert multi_shard == single_shard
    shard_sizes_df = (
        spark.read.parquet(str(tmp_path / "8" / "index.parquet"))
        .groupBy("shard")
        .count()
    )
    assert max(size for _, size in tuples(shard_sizes_df)) < 250


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    write(make_documents_df(spark, []), tmp_path)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, []), tmp_path)


def test_short_documents_compress_well_and_support_random_access(spark, tmp_path):
    texts = [generate_text(seed, 25) for seed in range(1500)]
    write(make_documents_df(spark, enumerate(texts)), tmp_path, shards=3)
    shards = sorted((tmp_path / "shards").glob("*.zst"))
    arrays = [get_expected_token_bytes(text, "<u2") for text in texts]
    stored_bytes = b"".join(shard.read_bytes() for shard in shards)
    compress_without_dict = zstandard.ZstdCompressor(write_checksum=True).compress
    assert len(stored_bytes) < 0.8 * sum(
        len(compress_without_dict(array)) for array in arrays
    )

    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.bin").read_bytes()
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        stored_bytes, read_across_frames=True
    )
    assert stream.readall() == b"".join(arrays)

    # Simulate corruption by overwriting files with invalid bytes.
    shards[0].write_bytes(b"damaged")
    filtered_df = read_token_store(
        spark, str(tmp_path), F.col("doc_id").isin(1497, 1499)
    )
    assert tuples(filtered_df, "doc_id", "ids") == [
        (n, get_expected_token_bytes(texts[n])) for n in (1497, 1499)
    ]
    with pytest.raises(Exception, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()
    (tmp_path / "dictionary.bin").write_bytes(b"damaged")
    with pytest.raises(ValueError, match="another dictionary"):
        read_token_store(spark, str(tmp_path))


def test_sample_checksums_match_reference(spark, tiny_dir):
    texts = tuples(read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text")
    ids = [get_expected_token_bytes(text) for _, text in texts]
    token_counts = [len(array) // 4 for array in ids]
    expected = zip(
        dict(texts),
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, ids),
    )
    assert tuples(queries.stored_token_ids(spark, tiny_dir)) == list(expected)
