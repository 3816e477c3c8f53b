"""Tests for packing against a sequential reference, and for document-to-sequence round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)
from tests.support import fail_first_task_attempt, sort_rows, tuples
from visadocket.llm import queries
from visadocket.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing,
)
from visadocket.llm.tables import read_corpus_table
from visadocket.llm.tokenization import tokenizer_path


def compute_reference_fills(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    fills = []
    while remaining and 3 * remaining[0] > capacity:
        longest = remaining.pop(0)
        paired_length = next(
            (n for n in remaining if capacity < 3 * n and longest + n <= capacity), 0
        )
        if paired_length:
            remaining.remove(paired_length)
        fills.append(longest + paired_length)
    for length in remaining:
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def compute_contiguous_fills(placements):
    """Assert (sequence, offset, length) placements are contiguous; return sorted sequence sizes."""
    fills = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    return sorted(fills.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    placements, ranks = [], defaultdict(list)
    for step in plan_packing(Counter(lengths), 30):
        ranks[step.length] += range(step.first_rank, step.end_rank)
        for index in range(step.end_rank - step.first_rank):
            sequence, slot = divmod(index, step.per_sequence)
            offset = step.first_offset + slot * step.length
            placements.append((step.first_sequence + sequence, offset, step.length))
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert compute_contiguous_fills(placements) == compute_reference_fills(lengths, 30)


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 9000), " a" * 63, " a" * 64, " a" * 127]
        ),
        (None, "x"),
    ]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path(queries.BYTE_BPE), 9, capacity=64
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_pieces(fail_first_task_attempt(pieces), 64)
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) <= 64
        for part in sequence.pieces:
            pieces_by_doc[part.doc_id][part.piece] = token_ids[
                part.offset : part.offset + part.length
            ]
    for doc_id, text in rows:
        parts = [
            pieces_by_doc[doc_id][piece] for piece in range(len(pieces_by_doc[doc_id]))
        ]
        assert sum(parts, []) == [*get_reference_token_ids(text), 9]
        assert all(len(part) == 64 for part in parts[1:])


def test_packing_with_skew_and_duplicates_is_independent_of_partitioning(spark):
    rows = [(n // 2, 0, 7 if n % 3 else n % 20 + 1, "r", "s", -1) for n in range(600)]
    schema = "doc_id long, piece int, length long, rank string, row string, offset int"
    pieces = spark.createDataFrame(rows, schema)
    packed_rows = tuples(pack_pieces(pieces.coalesce(1), 20, slices=16))
    assert packed_rows == tuples(pack_pieces(pieces.repartition(5), 20, slices=16))
    assert [row[:5] for row in packed_rows] == sort_rows(row[:5] for row in rows)
    fills = compute_contiguous_fills(
        (sequence, offset, length)
        for _, _, length, _, _, offset, sequence in packed_rows
    )
    assert fills == compute_reference_fills([row[2] for row in rows], 20)


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 20"):
        pack_pieces(spark.range(1).withColumn("length", F.lit(length).cast("long")), 20)


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_report(make_documents_df(spark, [])).isEmpty()


def test_sample_packing_is_near_optimal(spark, tiny_dir):
    doc_rows = tuples(read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*get_reference_token_ids(text), 0], "<u4")
        for doc_id, text in doc_rows
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    fills = compute_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert sum(fills) == sum(map(len, tokens_by_doc.values()))
    assert max(fills) <= 2048
    assert len(fills) <= 1.01 * sum(fills) / 2048 + 1
