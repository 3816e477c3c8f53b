"""Tests that a Python worker keeps only one slice of texts and one model in memory at a time."""

import gc
import weakref
from pathlib import Path

import pyarrow as pa

from visadocket.llm.tasks import SLICE_BYTES, map_texts
from visadocket.llm.tokenization import JsonEncoder, tokenizer_path


def test_encoder_is_freed_without_garbage_collection():
    encoder = JsonEncoder(Path(tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"))
    encoder.encode(pa.array(["some words, and more words"]), end_id=0)
    gc.disable()
    try:
        encoder_ref = weakref.ref(encoder)
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_slice_does_not_retain_parent_batch_buffers(spark):
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id doc_id", "repeat('a ', 5000) text"
    )
    slice_stats = map_texts(
        docs_df,
        lambda _, texts: {
            "texts": [len(texts)],
            "held": [texts.get_total_buffer_size()],
        },
        "texts long, held long",
    ).collect()
    assert sum(row.texts for row in slice_stats) == 1000
    assert max(row.held for row in slice_stats) < 1.1 * SLICE_BYTES
