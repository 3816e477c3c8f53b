"""A text classifier using averaged embeddings of hashed words, word bigrams and character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

import io
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visadocket.llm.ragged import Ragged, lengths_to_offsets
from visadocket.llm.words import extend_hashes, hash_words, split_words

_END_OF_TEXT, _SAME_WORD_TWICE = 0, 1


class Example(NamedTuple):
    """A training example: distinct hash buckets, their relative frequencies and a class label."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a model with ``2 ** bucket_bits * dimension`` embedding weights."""

    bucket_bits: int = 18
    dimension: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    epochs: int = 4
    min_steps: int = 8000
    learning_rate: float = 0.2
    seed: int = 0

    def features(self, texts: pa.Array) -> tuple[Ragged, Ragged, np.ndarray]:
        """Return word indices per text, buckets per distinct word and a bigram bucket per word.

        Each word forms a bigram with the next. All bigrams of two identical words share one bucket,
        so the repetition signal generalizes to unseen words. The last word maps to an end-of-text
        bucket that occurs once per text, so the mean embedding also encodes text length.
        """
        words, vocabulary = split_words(texts)
        word_hashes = hash_words(vocabulary)
        token_hashes = word_hashes[words.values]
        next_hashes = np.roll(token_hashes, -1)
        bigrams = self._bucket(extend_hashes(token_hashes, next_hashes))
        bigrams[token_hashes == next_hashes] = _SAME_WORD_TWICE
        bigrams[words.offsets[1:] - 1] = _END_OF_TEXT
        return words, self._subwords(vocabulary, word_hashes), bigrams

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        words, subwords, bigrams = self.features(texts)
        for start, end in pairwise(words.offsets):
            word_ids, counts = np.unique(words.values[start:end], return_counts=True)
            word_buckets = subwords.take(word_ids)
            all_buckets = np.concatenate([word_buckets.values, bigrams[start:end]])
            weights = np.concatenate(
                [np.repeat(counts, word_buckets.lengths), np.ones(end - start)]
            )
            buckets, inverse = np.unique(all_buckets, return_inverse=True)
            yield buckets, (np.bincount(inverse, weights) / weights.sum()).astype(
                np.float32
            )

    def _subwords(self, vocabulary: pa.Array, word_hashes: np.ndarray) -> Ragged:
        """Return the hash buckets for each word and for the character n-grams of ``<word>``."""
        padded_words = pc.binary_join_element_wise(
            "<", vocabulary.cast(pa.string()), ">", ""
        )
        utf32 = (
            Ragged.of_bytes(padded_words).values.tobytes().decode().encode("utf-32-le")
        )
        lengths = pc.utf8_length(padded_words).to_numpy()
        codepoints = np.frombuffer(utf32, "<u4").astype(np.uint64)
        offsets = lengths_to_offsets(lengths)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(codepoints))

        bucket_matrix = np.full(
            (len(codepoints), 1 + len(self.char_ngrams)), -1, np.int32
        )
        bucket_matrix[offsets[:-1], -1] = self._bucket(word_hashes)
        hashes = np.zeros_like(codepoints)
        for size in range(1, max(self.char_ngrams) + 1):
            hashes = extend_hashes(hashes, np.roll(codepoints, 1 - size))
            if size in self.char_ngrams:
                buckets = np.where(remaining_chars >= size, self._bucket(hashes), -1)
                bucket_matrix[:, self.char_ngrams.index(size)] = buckets
        counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in self.char_ngrams)
        return Ragged(bucket_matrix[bucket_matrix >= 0], lengths_to_offsets(counts))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int32)


@dataclass(frozen=True)
class SubwordModel:
    """A classifier with one embedding per hash bucket and a softmax over the mean embedding."""

    recipe: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], n_classes: int, config: TrainingConfig
    ) -> "SubwordModel":
        """Train with SGD on the log loss, decaying the learning rate linearly to zero.

        Embedding updates are divided by the squared norm of the text's feature frequencies, so the
        mean embedding moves by the same amount regardless of the number of features.
        """
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((2**config.bucket_bits, config.dimension), np.float32)
        row_view = embeddings.view(f"V{embeddings[0].nbytes}").ravel()
        output = rng.normal(0, config.dimension**-0.5, (config.dimension, n_classes))
        output = output.astype(np.float32)
        epochs = max(config.epochs, config.min_steps // max(len(examples), 1))
        example_order = [
            index for _ in range(epochs) for index in rng.permutation(len(examples))
        ]
        for step, index in enumerate(example_order):
            buckets, freqs, label = examples[index]
            rows = embeddings.take(buckets, axis=0)
            mean_embedding = freqs @ rows
            error = _softmax(mean_embedding @ output)
            error[label] -= 1
            error *= config.learning_rate * (1 - step / len(example_order))
            rows -= freqs[:, None] @ (output @ error / (freqs @ freqs))[None]
            row_view[buckets] = rows.view(row_view.dtype).ravel()
            output -= np.outer(mean_embedding, error)
        return cls(config, embeddings, output)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SubwordModel":
        """Deserialize a model produced by :meth:`to_bytes`."""
        with np.load(io.BytesIO(data)) as arrays:
            settings = json.loads(arrays["recipe"].item())
            config = TrainingConfig(
                **{**settings, "char_ngrams": tuple(settings["char_ngrams"])}
            )
            return cls(config, arrays["embeddings"], arrays["output"])

    def to_bytes(self) -> bytes:
        """Serialize the config and weights in ``.npz`` format, with no executable code."""
        buffer = io.BytesIO()
        config_json = json.dumps(asdict(self.recipe))
        np.savez(
            buffer, recipe=config_json, embeddings=self.embeddings, output=self.output
        )
        return buffer.getvalue()

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict class probabilities for each text, without truncation."""
        words, subwords, bigrams = self.recipe.features(texts)
        logits = self._bucket_logits
        word_logits = np.add.reduceat(
            logits.take(subwords.values, axis=0), subwords.offsets[:-1]
        )
        token_logits = word_logits.take(words.values, axis=0) + logits.take(
            bigrams, axis=0
        )
        n_features = Ragged(subwords.lengths[words.values] + 1, words.offsets).sums()
        return _softmax(
            np.add.reduceat(token_logits, words.offsets[:-1]) / n_features[:, None]
        )

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        """Per-bucket logits, computed once because the output layer commutes with averaging."""
        return (self.embeddings @ self.output).astype(np.float64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
