"""Tests comparing token IDs, byte spans and decoded text with the sentencepiece library."""

import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    make_documents_df,
    generate_text,
)
from tests.support import tuples
from visadocket.llm import queries
from visadocket.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from visadocket.llm.tables import read_corpus_table
from visadocket.llm.tokenization import tokenizer_path


def encode_proto_field(field_number, payload):
    """Encode a length-delimited protobuf field, using a three-byte varint for the length."""
    size = len(payload)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + payload
    )


@cache
def variant(name):
    """Build a codec and reference processor, appending fields to override or extend the sample model."""
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_normalizer_spec()
    trim = b"\x20\x01"
    no_prefix = b"\x18\x00"
    user_defined = b"\x18\x04"
    overrides = {
        "as given": b"",
        "mapped": encode_proto_field(3, nfkc),
        "trimmed": encode_proto_field(3, trim),
        "mapped and trimmed": encode_proto_field(3, nfkc + trim),
        "no prefix": encode_proto_field(3, nfkc + trim + no_prefix),
        "own piece": encode_proto_field(3, nfkc)
        + encode_proto_field(1, encode_proto_field(1, "Zﬁ".encode()) + user_defined),
    }
    model = Path(tokenizer_path(queries.PIECE_BPE)).read_bytes() + overrides[name]
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def assert_matches_reference(codec, reference, texts):
    ids, offsets = (
        rows.to_list().to_pylist() for rows in codec.encode(pa.array(texts))
    )
    for text, actual_ids, actual_offsets in zip(texts, ids, offsets):
        expected_pieces = reference.encode_as_proto(text).pieces
        assert list(
            zip(actual_ids, actual_offsets, actual_offsets[1:], strict=False)
        ) == [(piece.id, piece.begin, piece.end) for piece in expected_pieces]
        assert len(actual_offsets) == len(actual_ids) + 1


@pytest.mark.parametrize(
    "name",
    ["as given", "mapped", "trimmed", "mapped and trimmed", "no prefix", "own piece"],
)
@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(edge_case_text_strategy, max_size=6))
def test_ids_and_spans_match_sentencepiece(name, texts):
    assert_matches_reference(*variant(name), [*texts, "e", "́ Zﬁ Z", "ﬁ"])
    assert_matches_reference(*variant(name), texts or [""])


def test_unknown_piece_spans_consecutive_unknown_characters():
    unknown = b"\x18\x02"
    control = b"\x18\x03"
    unigram = b"\x18\x01"
    piece_types = {
        "<unk>": unknown,
        "<s>": control,
        "</s>": control,
        "▁": b"",
        "a": b"",
        "▁a": b"",
    }
    model = b"".join(
        encode_proto_field(1, encode_proto_field(1, text.encode()) + piece_type)
        for text, piece_type in piece_types.items()
    )
    model += encode_proto_field(2, unigram) + encode_proto_field(3, b"")
    reference = SentencePieceProcessor(model_proto=model)
    assert_matches_reference(
        PieceCodec(model), reference, ["a", " a日本x a  é", "", "aa"]
    )


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 400_000)]),
        (None, "no id"),
        (1, ""),
        (1, "again"),
    ]
    model_file = tokenizer_path(queries.PIECE_BPE)
    reference = variant("as given")[1]
    encoded_df = encode_pieces(make_documents_df(spark, rows), model_file)
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert [
        (row.doc_id, row.ids) for row in encoded_df.drop("byte_offsets").collect()
    ] == expected
    decoded_rows = decode_pieces(encoded_df, model_file).collect()
    assert [row.text for row in decoded_rows] == [
        reference.decode(ids) or "" for _, ids in expected
    ]

    null_ids_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert tuples(decode_pieces(null_ids_df, model_file)) == [(1, ""), (2, "")]
    assert encode_pieces(make_documents_df(spark, []), model_file).isEmpty()


def test_sample_digests_match_sentencepiece(spark, tiny_dir):
    def build_expected_row(doc_id, text):
        ids = reference.encode(text)
        hash_inputs = (",".join(map(str, ids)), reference.decode(ids))
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        return doc_id, len(ids), *digests, len(text.encode())

    reference = variant("as given")[1]
    doc_rows = tuples(read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text")
    assert tuples(queries.piece_round_trip(spark, tiny_dir)) == [
        build_expected_row(*row) for row in doc_rows
    ]
