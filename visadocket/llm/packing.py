"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Pieces longer than a third of the capacity are placed first. At most two fit in a sequence, so they
are paired greedily: the longest with the longest that still fits. Smaller pieces are then placed
using best-fit decreasing.

Pieces of equal length are interchangeable, so planning runs on a length histogram, whose size is
bounded by the capacity, and groups equally filled sequences into runs. Spark then ranks the pieces
within each length and joins them to the plan. This packs the corpus globally, with no wasted space
at partition boundaries.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visadocket.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from visadocket.llm.tasks import map_texts
from visadocket.llm.tokenization import broadcast_encoder
from visadocket.workspace import materialize

SEQUENCE_CAPACITY = 2048
NUM_SLICES = 2**14


class Placement(NamedTuple):
    """A sequence assignment for equal-length pieces with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences each receive ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document, so null or empty text yields a one-token piece. A
    document longer than ``capacity`` is split into full pieces, with any remainder first. ``ids``
    holds little-endian uint32 token IDs. Duplicate rows are treated as separate documents.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> dict:
        ids = encoder.get().encode(texts, end_id)
        piece_counts = -(-ids.lengths // capacity)
        doc_index = np.repeat(np.arange(len(texts)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            ids.lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)
        return {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": Ragged(ids.values, lengths_to_offsets(length)).to_binary(),
        }

    return map_texts(
        docs,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY, slices: int = NUM_SLICES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    ``pieces_df`` requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but an
    existing ``sequence_id`` or ``offset`` is overwritten. Results do not depend on partitioning.
    Lengths are salted so that no group exceeds about ``1 / slices`` of the rows, even under skew.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    staged_df = materialize(
        pieces_df.select(F.struct("*").alias("row"), "length"), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces do not have from 1 to {capacity} ids")

    # Plan size is bounded: at most three runs per length, each with fewer than
    # sqrt(2 * capacity) distinct lengths.
    placements = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_df = pieces_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )
    rank = F.col("rank")
    relative_rank = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, per_sequence
    )
    offset = F.col("first_offset") + relative_rank % per_sequence * F.col("length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _rank_within_length(staged_df, counts, slices)
        .join(F.broadcast(plan_df), "length")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``ids`` and ``pieces`` (for attention masks) for each sequence."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _rank_within_length(
    df: DataFrame, counts: Mapping[int, int], slices: int
) -> DataFrame:
    """Rank pieces from 0 within each length, salting by its proportional share of ``slices``."""
    histogram = np.zeros(max(counts, default=0) + 1)
    histogram[list(counts)] = list(counts.values())
    slices_by_length = np.ceil(histogram * slices / max(histogram.sum(), 1)).astype(
        np.int32
    )
    slice_count = F.lit(slices_by_length)[F.col("length").cast("int")]
    salted_df = df.withColumn(
        "slice", F.pmod(F.xxhash64("row.doc_id", "row.piece"), slice_count)
    )

    # Safe to collect at any corpus size: one row per slice, plus one per length from rounding up.
    sizes = (
        salted_df.groupBy("length", "slice")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("slice")
    )
    sizes["earlier"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    rank_offsets_df = df.sparkSession.createDataFrame(
        pa.Table.from_pandas(sizes, preserve_index=False)
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece", F.xxhash64(F.col("row").cast("string"))
    )
    return salted_df.join(F.broadcast(rank_offsets_df), ["length", "slice"]).select(
        "row",
        "length",
        (F.col("earlier") + F.row_number().over(slice_window) - 1).alias("rank"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths."""
    packer = _Packer(counts, capacity)
    lengths_desc = sorted(counts, reverse=True)
    packer.match([length for length in lengths_desc if 3 * length > capacity])
    for length in lengths_desc:
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _Packer:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts, self._left = counts, dict(counts)
        self._capacity = capacity
        self._sequences = 0
        self._tightest_first: list[_SequenceRun] = []

    def match(self, large_lengths: list[int]) -> None:
        """Allocate sequences for large pieces, pairing each with the longest other that fits."""
        remaining = self._left
        for index, length in enumerate(large_lengths):
            for other in large_lengths[index:]:
                num_pairs = (
                    remaining[length] // 2
                    if other == length
                    else min(remaining[length], remaining[other])
                )
                if num_pairs and length + other <= self._capacity:
                    self._keep(
                        self._fill(self._fill(self._open(num_pairs), length), other)
                    )
            if remaining[length]:
                self._keep(self._fill(self._open(remaining[length]), length))

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of one length. A gap stays the best fit until no more fit."""
        while remaining := self._left[length]:
            index = bisect_left(self._tightest_first, (length,))
            if index < len(self._tightest_first):
                run = self._tightest_first.pop(index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.size, remaining // per_sequence)
            self._keep(self._fill(run._replace(size=num_used), length, per_sequence))
            self._keep(_SequenceRun(run.gap, run.first + num_used, run.size - num_used))

    def _open(self, size: int) -> _SequenceRun:
        self._sequences += size
        return _SequenceRun(self._capacity, self._sequences - size, size)

    def _fill(
        self, run: _SequenceRun, length: int, per_sequence: int = 1
    ) -> _SequenceRun:
        first_rank = self._counts[length] - self._left[length]
        num_pieces = run.size * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(
                length,
                first_rank,
                first_rank + num_pieces,
                run.first,
                per_sequence,
                offset,
            )
        )
        self._left[length] -= num_pieces
        return run._replace(gap=run.gap - length * per_sequence)

    def _keep(self, run: _SequenceRun) -> None:
        if run.gap and run.size:
            insort(self._tightest_first, run)
