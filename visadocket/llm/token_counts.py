"""Compute exact byte-level BPE token counts with transducers, without materializing the tokens.

One transducer finds word boundaries with a prefix scan over state maps. A second, whose transitions
emit token counts, runs over each distinct word. A final prefix sum gives the total for each text.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from visadocket.llm.merge_transducer import MAX_STATES, MergeTable, MergeTransducer
from visadocket.llm.plain_words import parse_merge_pairs, token_to_bytes
from visadocket.llm.ragged import Ragged, lengths_to_offsets
from visadocket.llm.split_transducer import SplitTransducer
from visadocket.llm.tasks import WorkerSingleton, map_texts
from visadocket.llm.tokenization import is_plain_literal

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``. A special token that
    appears in the text counts as one token. Null text is treated as empty. Other columns are
    ignored.

    Raises:
        ValueError: If the file is not a plain byte-level BPE.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    counter = WorkerSingleton(docs.sparkSession, TokenCounter, tokenizer_json)

    def count_batch(doc_ids: pa.Array, texts: pa.Array) -> dict:
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return {
            "doc_id": doc_ids,
            "n_bytes": n_bytes,
            "n_tokens": counter.get().count(texts),
        }

    return map_texts(docs, count_batch, "doc_id long, n_bytes long, n_tokens long")


class TokenCounter:
    """Counts tokens with transducers built from a ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str, max_states: int = MAX_STATES) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._splitter = SplitTransducer(lambda text: len(pre_tokenize(text)) == 1)
        merges = [
            (token_to_bytes(a), token_to_bytes(b))
            for a, b in parse_merge_pairs(config["model"])
        ]
        self._merger = MergeTransducer(MergeTable(merges), max_states)
        contents = (token["content"] for token in config["added_tokens"])
        added_tokens = sorted(contents, key=len, reverse=True)
        self._added = "|".join(map(re.escape, added_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._added:
            return self._count_ordinary(Ragged.of_bytes(texts))
        spans = pc.split_pattern_regex(texts, self._added)
        offsets = lengths_to_offsets(pc.list_value_length(spans).to_numpy())
        span_counts = Ragged(
            self._count_ordinary(Ragged.of_bytes(spans.flatten())), offsets
        )
        return span_counts.sums() + span_counts.lengths - 1

    def _count_ordinary(self, texts: Ragged) -> np.ndarray:
        words, text_offsets = texts.split(self._splitter.word_starts(texts))
        dict_encoded = words.to_binary().dictionary_encode()
        counts = self._merger.count(Ragged.of_bytes(dict_encoded.dictionary))
        return Ragged(counts[dict_encoded.indices.to_numpy()], text_offsets).sums()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and all(map(is_plain_literal, config["added_tokens"]))
    )
