"""Tests comparing the cached encoder and token-counting transducers with the tokenizers library."""

import base64
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    built,
    definition,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)
from tests.support import get_physical_plan, tuples
from visadocket.llm import queries
from visadocket.llm.merge_transducer import MergeTable
from visadocket.llm.ragged import Ragged
from visadocket.llm.tables import read_corpus_table
from visadocket.llm.tasks import slice_by_bytes
from visadocket.llm.token_counts import TokenCounter, count_tokens
from visadocket.llm.tokenization import JsonEncoder, WordCache, tokenizer_path


@pytest.mark.parametrize("name", [queries.BYTE_BPE, queries.WORD_BPE])
@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_cached_token_ids_match_reference(name, texts):
    ids = built(JsonEncoder, name).encode(pa.array(texts), end_id=7)
    assert ids.to_list().to_pylist() == [
        [*get_reference_token_ids(text, name), 7] for text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_BPE, queries.WORD_BPE])
def test_low_code_points_at_word_boundaries_match_reference(name):
    texts = [
        f"x {c} a{c}. {c}b,\n{c}{c}\n{c}/{c};{c}-{c}" for c in map(chr, range(0x1200))
    ]
    ids = built(JsonEncoder, name).encode(pa.array(texts), end_id=0)
    assert ids.to_list().to_pylist() == [
        [*get_reference_token_ids(text, name), 0] for text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_BPE, queries.WORD_BPE])
def test_very_long_word_is_encoded_without_splitting(name):
    text = "one " + generate_text(0, 100_000).replace(" ", "")
    ids = built(JsonEncoder, name).encode(pa.array([text]), end_id=0)
    assert ids.values.tolist() == [*get_reference_token_ids(text, name), 0]


@pytest.mark.parametrize("name", [queries.BYTE_BPE, queries.WORD_BPE])
@pytest.mark.parametrize("encode", [base64.b64encode, base64.urlsafe_b64encode])
def test_base64_blob_is_tokenized_in_short_chunks(monkeypatch, name, encode):
    text = encode(random.Random(0).randbytes(60_000)).decode()
    encoder = built(JsonEncoder, name)
    seen_words, tokenize = [], encoder._ask_library
    monkeypatch.setattr(
        encoder,
        "_ask_library",
        lambda words: seen_words.extend(words) or tokenize(words),
    )
    assert encoder.encode(pa.array([text]), 0).values.tolist() == [
        *get_reference_token_ids(text, name),
        0,
    ]
    assert max(map(len, seen_words)) < 1000


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(definition(queries.BYTE_BPE))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    ids = JsonEncoder(json.dumps(config)).encode(pa.array(["a b a"]), end_id=0)
    assert ids.values.tolist() == [*get_reference_token_ids("c a"), 0]


@pytest.mark.parametrize("added", ["</s>", "docket"])
def test_per_word_encoding_does_not_split_added_tokens(monkeypatch, added):
    tokenizer = Tokenizer.from_str(definition(queries.BYTE_BPE))
    tokenizer.add_tokens([added])
    text = f"a/b {added} c{added}d, {generate_text(0, 50)}"
    encoder = JsonEncoder(tokenizer.to_str())
    seen_words, tokenize = [], encoder._ask_library
    monkeypatch.setattr(
        encoder,
        "_ask_library",
        lambda words: seen_words.extend(words) or tokenize(words),
    )
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text]), end_id=0).values.tolist() == [*expected, 0]
    assert max(map(len, seen_words)) < 20


@pytest.mark.parametrize(("room", "asked_again"), [(10_000, []), (0, ["b", " a"])])
def test_word_cache_encodes_each_word_once_while_under_capacity(room, asked_again):
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        word_bytes = Ragged.of_bytes(words)
        return Ragged(word_bytes.values.astype("<u4"), word_bytes.offsets)

    cache = WordCache(encode_as_bytes, lambda left, right: True, room)
    for _ in range(2):
        assert (
            bytes(cache.encode(Ragged.of_bytes(pa.array(["b a a"]))).values.tolist())
            == b"b a a"
        )
    assert cache_misses == ["b", " a", *asked_again]


def test_slice_by_bytes_limits_size_without_splitting_texts():
    texts = pa.array(["abc", "", "d" * 50, "ef", "gh", "ijklmn", "o"])
    parts = [texts[rows].to_pylist() for rows in slice_by_bytes(texts, 8)]
    assert sum(parts, []) == texts.to_pylist()
    assert all(len("".join(part[:-1])) < 8 for part in parts)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_transducer_token_counts_match_reference(texts):
    counts = built(TokenCounter, queries.BYTE_BPE).count(pa.array(texts))
    assert counts.tolist() == [len(get_reference_token_ids(text)) for text in texts]


def test_token_counts_are_correct_when_state_table_overflows():
    rng = random.Random(1)
    tokenizer = built(Tokenizer.from_str, queries.BYTE_BPE)
    texts = [tokenizer.decode(rng.choices(range(50_000), k=12)) for _ in range(150)]
    texts += [text.replace(" ", "") for text in texts] + [
        "=" * 999,
        " " * 300,
        "ab" * 700,
    ]
    counts = TokenCounter(definition(queries.BYTE_BPE), max_states=256).count(
        pa.array(texts)
    )
    assert counts.tolist() == [len(get_reference_token_ids(text)) for text in texts]


def test_unsupported_tokenizers_are_rejected(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), tokenizer_path(queries.WORD_BPE))
    with pytest.raises(ValueError, match="out of order"):
        MergeTable([(b"ab", b"c"), (b"a", b"b")])


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 400_000)]),
        (None, "no id"),
        (1, ""),
        (1, "again"),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(queries.BYTE_BPE)
    )
    expected = [
        (key, len((text or "").encode()), len(get_reference_token_ids(text)))
        for key, text in rows
    ]
    assert list(map(tuple, counts_df.collect())) == expected
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_path(queries.BYTE_BPE)
    ).isEmpty()


def test_sample_token_counts_require_no_shuffle(spark, tiny_dir):
    counts_df = queries.token_counts(spark, tiny_dir)
    texts = tuples(read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text")
    expected_counts = np.array(
        [len(get_reference_token_ids(text)) for _, text in texts]
    )
    assert [row[2:] for row in tuples(counts_df)] == list(
        zip(expected_counts, expected_counts > 512)
    )
    assert "Exchange" not in get_physical_plan(counts_df)
