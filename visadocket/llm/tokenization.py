"""Tokenize text with a per-word cache, producing exactly the same ids as the tokenizer library.

Most words in a corpus repeat. Texts are split at boundaries that no token can span, each distinct
word in a slice is looked up in a bounded cache, and the per-word ids are concatenated with Arrow.
"""

import json
import os
import weakref
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from visadocket.llm.characters import CharacterLookupTable, find_previous_char_start
from visadocket.llm.plain_words import PlainWordEncoder, supports_rank_merging
from visadocket.llm.ragged import Ragged, lengths_to_offsets
from visadocket.llm.tasks import WorkerSingleton, slice_by_bytes

ID_TYPE = "<u4"
# The last three characters also split base64, URLs and minified code. The tokenizer library needs
# about 300 bytes of memory per byte of unsplit input.
WORD_START_CHARS = " \n.,/;-"
CACHE_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 140
_LIBRARY_CALL_BYTES = 128 * 2**10

# Tokenizer pipeline steps for which a split before one of WORD_START_CHARS depends only on the
# preceding character.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS_WITHOUT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_PRESERVING_PRETOKENIZERS = [{**_BYTE_LEVEL, "use_regex": True}]
_SPACE_DROPPING_PRETOKENIZERS = [
    _WORDS_WITHOUT_SPACES,
    {**_BYTE_LEVEL, "use_regex": False},
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(spark: SparkSession, path: str) -> WorkerSingleton:
    """Broadcast a :class:`JsonEncoder` to executors. Only the driver needs the file."""
    return WorkerSingleton(spark, JsonEncoder, Path(path).read_text("utf-8"))


class WordCache:
    """Encodes texts word by word, caching each word's token ids up to ``max_bytes`` in total.

    Args:
        encode_words: Returns the token ids of each word in a batch.
        can_split: Returns whether splitting between a character and one of ``WORD_START_CHARS``
            leaves the tokens unchanged.
        max_bytes: Cache capacity. Frequent words tend to appear early, so a full cache stops
            accepting entries instead of evicting them.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], Ragged],
        can_split: Callable[[str, str], bool],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._cuts_before = {
            ord(char): CharacterLookupTable(
                lambda prev_char, char=char: can_split(prev_char, char)
            )
            for char in WORD_START_CHARS
        }
        self._room = max_bytes
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        words, text_offsets = texts.split(self._word_starts(texts.values))
        dict_encoded = words.to_binary().dictionary_encode()
        ids = Ragged.of_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), ID_TYPE
        )
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _word_starts(self, utf8: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(utf8), bool)
        for start_byte, split_table in self._cuts_before.items():
            positions = np.flatnonzero(utf8 == start_byte)
            is_start[positions] = split_table.at(
                utf8, find_previous_char_start(utf8, positions)
            )
        return is_start

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        keys = words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, keys), object, len(keys))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        new_words = words.take(cache_misses).cast(pa.string())
        for rows in slice_by_bytes(new_words, _LIBRARY_CALL_BYTES):
            indices = cache_misses[rows]
            new_ids = self._encode_words(new_words[rows])
            ids[indices] = new_ids.to_binary().to_numpy(zero_copy_only=False)
            size = (
                len(indices) * _CACHE_ENTRY_BYTES
                + new_words[rows].nbytes
                + new_ids.values.nbytes
            )
            if size <= self._room:
                self._room -= size
                self._known.update(zip(keys[indices], ids[indices]))
        return pa.array(ids, pa.binary())


class JsonEncoder:
    """Encodes texts with a ``tokenizers`` JSON definition.

    No special tokens are added, and truncation and padding are disabled. If any tokenizer step may
    depend on context across word boundaries, each text is passed to the library unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(tokenizer_json)
        self._word_by_word = _supports_word_level_encoding(config)
        added_chars = "".join(token["content"] for token in config["added_tokens"])
        self._in_added_tokens = set(added_chars + self._normalized(added_chars))
        self._plain = None
        has_added_word = any(
            token["content"].isalpha() for token in config["added_tokens"]
        )
        allows_plain_encoder = self._word_by_word and not has_added_word
        if allows_plain_encoder and supports_rank_merging(
            config["model"], self._library
        ):
            self._plain = PlainWordEncoder(config["model"], self._library)
        # Avoid a reference cycle so the vocabulary and cache are freed as soon as the encoder is.
        weak_self = weakref.proxy(self)
        self._words = WordCache(
            lambda words: weak_self._encode_words(words),
            lambda prev_char, char: weak_self._may_cut(prev_char, char),
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        ids = self._words.encode(Ragged.of_bytes(texts))
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _may_cut(self, prev_char: str, char: str) -> bool:
        if (
            not self._word_by_word
            or prev_char.isspace()
            or char in self._in_added_tokens
        ):
            return False
        return self._split(2 * prev_char + char) == self._split(
            2 * prev_char
        ) + self._split(char)

    def _normalized(self, text: str) -> str:
        normalizer = self._library.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _split(self, text: str) -> list[str]:
        words = self._library.pre_tokenizer.pre_tokenize_str(self._normalized(text))
        return [word for word, _ in words]

    def _encode_words(self, words: pa.StringArray) -> Ragged:
        if self._plain is None:
            return self._ask_library(words.to_pylist())
        is_plain = self._plain.accepts(words)
        plain_ids = self._plain.encode(words.filter(is_plain))
        fallback_ids = self._ask_library(words.filter(~is_plain).to_pylist())
        combined = pa.concat_arrays([plain_ids.to_binary(), fallback_ids.to_binary()])
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return Ragged.of_bytes(combined.take(indices), ID_TYPE)

    def _ask_library(self, words: list[str]) -> Ragged:
        encoding = self._library.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return Ragged(np.array(encoding.ids, ID_TYPE), lengths_to_offsets(counts))


def _supports_word_level_encoding(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    word_suffix = config["model"].get("end_of_word_suffix")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        == (
            _SPACE_DROPPING_PRETOKENIZERS
            if word_suffix
            else _SPACE_PRESERVING_PRETOKENIZERS
        )
        and all(
            is_plain_literal(token) and not any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def is_plain_literal(added_token: dict) -> bool:
    """Return whether an added token matches exactly its own characters, regardless of context."""
    return not any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
