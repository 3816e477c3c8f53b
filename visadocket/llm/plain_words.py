"""A byte-level BPE fast path for the most common words: one space or newline, then letters.

These plain words need only merges, with no splitting or alignment. ``tiktoken`` applies them about
five times faster than a full ``tokenizers`` pipeline. It merges by rank rather than from a list,
which gives the same tokens if IDs increase in merge order and each token encodes to itself.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from visadocket.llm.ragged import Ragged, lengths_to_offsets

# Tokenizer files map non-printable bytes to code points starting at U+0100.
_REMAPPED_BYTES = dict(
    enumerate((b for b in range(256) if b == 32 or not chr(b).isprintable()), 256)
)
# Letters at or above this code point may combine with each other under Unicode normalization.
_FIRST_COMBINING_LETTER = 0x1100
# Rank-based merging can be quadratic in word length, so longer words use the full pipeline.
_MAX_WORD_BYTES = 256


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


def parse_merge_pairs(model: dict) -> list[list[str]]:
    """Parse a tokenizer model's merges, stored as either space-delimited strings or pairs."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def supports_rank_merging(model: dict, tokenizer: Tokenizer) -> bool:
    """Return whether :class:`PlainWordEncoder` reproduces this byte-level model's tokenization."""
    if (
        model.get("type") != "BPE"
        or model.get("dropout")
        or model.get("continuing_subword_prefix")
    ):
        return False
    suffix = model.get("end_of_word_suffix") or ""
    vocabulary = model["vocab"]
    merged_tokens = [left + right for left, right in parse_merge_pairs(model)]
    base_vocab_size = 512 if suffix else 256
    return (
        len(vocabulary) == base_vocab_size + len(merged_tokens)
        and all(
            a < b
            for a, b in pairwise(
                [base_vocab_size - 1, *map(vocabulary.get, merged_tokens)]
            )
        )
        and all(
            len(tokenizer.model.tokenize(token.removesuffix(suffix))) == 1
            for token in merged_tokens
            if token.endswith(suffix)
        )
    )


class PlainWordEncoder:
    """Encodes plain words for models that use a leading space or an end-of-word suffix."""

    def __init__(self, model: dict, tokenizer: Tokenizer) -> None:
        self._suffix = model.get("end_of_word_suffix") or ""
        ranks = {self._spelled(token): rank for token, rank in model["vocab"].items()}
        self._token_lengths = np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)]
        )
        self._merger = tiktoken.Encoding(
            "plain words",
            pat_str="[^ ]+ " if self._suffix else "\n| ?[^ \n]+",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._lowers = normalize("A") == "a"
        letters = list(filter(str.isalpha, map(chr, range(_FIRST_COMBINING_LETTER))))
        supported_letters = (
            letter
            for letter, normalized in zip(
                letters, self._folded(pa.array(letters)).to_pylist()
            )
            if normalize(f"a{letter}") == f"a{normalized}"
            and len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{normalized}a")) == 1
        )
        self._pattern = f"^[ \n][{''.join(supported_letters)}]+$"

    def accepts(self, words: pa.StringArray) -> np.ndarray:
        """Return a boolean mask of the words eligible for the fast path."""
        matches = pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )
        return matches & (Ragged.of_bytes(words).lengths <= _MAX_WORD_BYTES)

    def encode(self, words: pa.StringArray) -> Ragged:
        """Return the token IDs for each plain word."""
        utf8 = Ragged.of_bytes(self._folded(words))
        joined = utf8.values.tobytes().decode()
        if self._suffix:
            joined = (joined[1:] + joined[:1]).replace("\n", " ")
        ids = self._merger.encode_to_numpy(joined)
        return Ragged(
            ids, lengths_to_offsets(self._token_lengths[ids]).searchsorted(utf8.offsets)
        )

    def _folded(self, words: pa.StringArray) -> pa.StringArray:
        return pc.utf8_lower(words) if self._lowers else words

    def _spelled(self, token: str) -> bytes:
        """Return the token's bytes, replacing any end-of-word suffix with a space."""
        if self._suffix and token.endswith(self._suffix):
            return token_to_bytes(token.removesuffix(self._suffix)) + b" "
        return token_to_bytes(token)
