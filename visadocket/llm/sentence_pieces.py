"""SentencePiece tokenization with byte offsets into the original text.

Normalization is done here so that the alignment can be recorded. The library only segments the
normalized text, and piece lengths are mapped back to the original through that alignment. This
lets span labels on raw text, such as PII or answer spans, be projected onto tokens.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from visadocket.llm.piece_normalizer import SPACE_MARK, Normalizer
from visadocket.llm.ragged import Ragged, lengths_to_offsets
from visadocket.llm.tasks import WorkerSingleton, map_texts
from visadocket.llm.tokenization import ID_TYPE, WordCache

# Field numbers and enum values in the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _MARK_SPACES = 2, 3, 4, 5
# Appending this to a serialized model clears its character map and disables the dummy prefix and
# extra whitespace removal.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row to ``doc_id``, ``ids`` and ``byte_offsets``, without BOS or EOS tokens.

    Piece ``i`` covers the UTF-8 byte range ``[byte_offsets[i], byte_offsets[i + 1])`` of the
    original text. If one character produces several pieces, its bytes are assigned to the last.
    Null text is treated as empty, giving no ids and a single offset of 0. Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        model_path: Path to a SentencePiece model that encodes whitespace as a word prefix.
        with_decoded: Also decode the ids into a ``decoded`` column in the same pass.
    """
    codec = WorkerSingleton(
        docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode(doc_ids: pa.Array, texts: pa.Array) -> dict:
        ids, byte_offsets = (rows.to_list() for rows in codec.get().encode(texts))
        decoded = {"decoded": codec.get().decode(ids)} if with_decoded else {}
        return {"doc_id": doc_ids, "ids": ids, "byte_offsets": byte_offsets, **decoded}

    schema = "doc_id long, ids array<int>, byte_offsets array<int>"
    return map_texts(
        docs, encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_pieces(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Null arrays and ids decode to no text."""
    codec = WorkerSingleton(
        encoded_docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return encoded_docs.select("doc_id", decode(ids).alias("text"))


class PieceCodec:
    """Wraps a SentencePiece model's normalizer, segmenter (with a word cache) and decoder."""

    def __init__(self, model: bytes) -> None:
        fields = list(_fields(model))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError("The model must mark spaces at the start of words")
        entries = [
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ]
        self._normalize = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            [
                entry[_PIECE_TEXT]
                for entry in entries
                if entry.get(_PIECE_TYPE) == _USER_DEFINED
            ],
        )
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)

        pieces = [
            entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        self._piece_bytes = np.array(
            [
                1 if self._decoder.is_byte(i) else len(text.encode())
                for i, text in enumerate(pieces)
            ]
        )
        # BPE never merges two characters unless they are adjacent in some piece, so it is safe to
        # split between other pairs. Other model types compare cumulative scores, whose rounding
        # depends on all preceding text, so their input is not split.
        is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        vocabulary = set(pieces)
        bigrams = {pair for piece in pieces for pair in pairwise(piece)}
        self._words = WordCache(
            self._segment,
            lambda left, right: is_bpe
            and right in vocabulary
            and (left, right) not in bigrams,
        )

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's token ids and byte offsets (each token's start, then the last end)."""
        originals = Ragged.of_bytes(texts)
        normalized = self._normalize(originals)
        ids = self._words.encode(normalized.texts)
        starts = normalized.sources[
            lengths_to_offsets(self._lengths(ids, normalized.texts))[:-1]
        ]
        ends = np.where(ids.lengths > 0, normalized.ends, originals.offsets[:-1])
        byte_offsets = np.insert(starts, ids.offsets[1:], ends)
        byte_offsets -= np.repeat(originals.offsets[:-1], ids.lengths + 1)
        return (
            Ragged(ids.values.astype(np.int32), ids.offsets),
            Ragged(byte_offsets.astype(np.int32), lengths_to_offsets(ids.lengths + 1)),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each row of token ids to text."""
        rows = (row.values.to_numpy().tolist() for row in ids)
        return pa.array(
            [self._decoder.decode(row) if row else "" for row in rows], pa.string()
        )

    def _segment(self, words: pa.StringArray) -> Ragged:
        encoded = self._segmenter.encode(
            list(words.to_numpy(zero_copy_only=False)), num_threads=1
        )
        ids = pa.array(encoded, pa.list_(pa.uint32()))
        return Ragged(ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy())

    def _lengths(self, ids: Ragged, normalized: Ragged) -> np.ndarray:
        """Return the byte length of each piece in the normalized text.

        Rows with unknown tokens are re-encoded, because the unknown id has no fixed length.
        """
        lengths = self._piece_bytes[ids.values]
        unk_positions = np.flatnonzero(ids.values == self._decoder.unk_id())
        for row in np.unique(ids.offsets.searchsorted(unk_positions, "right") - 1):
            text = normalized.take(np.array([row])).values.tobytes().decode()
            lengths[ids.offsets[row] : ids.offsets[row + 1]] = [
                len(piece.replace(SPACE_MARK, " ").encode())
                for piece in self._segmenter.encode_as_pieces(text)
            ]
        return lengths


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
