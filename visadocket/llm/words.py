"""Tokenize batches of text into integer-encoded words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visadocket.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Tokenize texts, returning each text's vocabulary indexes and the vocabulary.

    Splits on Unicode whitespace. A text with no words yields a single empty token.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    lengths = pc.list_value_length(words).to_numpy()
    return (
        Ragged(encoded.indices.to_numpy(), lengths_to_offsets(lengths)),
        encoded.dictionary,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    utf8 = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, utf8), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, next_item: np.ndarray) -> np.ndarray:
    """Update each sequence hash with its next item. The high bits are the best mixed."""
    return (
        (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + next_item
    ) * _HASH_MULTIPLIER


def shingles(words: Ragged, size: int) -> Ragged:
    """Return each text's n-grams of ``size`` word indexes, padding shorter texts with -1."""
    padding = np.maximum(size - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), -1)
    counts = words.lengths + padding - size + 1
    starts = concat_ranges(lengths_to_offsets(words.lengths + padding)[:-1], counts)
    windows = np.lib.stride_tricks.sliding_window_view(padded, size)
    return Ragged(windows[starts], lengths_to_offsets(counts))
