"""Helpers and small corpora for the operator tests. All texts are synthetic."""

import random
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from typing import Any

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visadocket.llm.queries import BYTE_BPE
from visadocket.llm.tokenization import tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id digest node length word bits group count place score rank slice block ids start kept"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces\tand a tab \n",
    "It's they'RE we'll 'r 'l'l isn't",
    "a<|endoftext|>b <|startoftext|> <s></s> <unk>",
    "Straße İstanbul. ΟΔΟΣ, é ﬁ ▁mark  x",
    "日本語 한국어 😀👩‍👩‍👧 \x00\x1f�",
    "12345 3.14,15 ... ,,, !?",
    "a" * 5000,
]

_EDGE_CASE_FRAGMENTS = [
    *"/;-",
    *"ab Z.,!'\n\t\r1é▁İΣ日😀́ \u0085\u001c᠎​ 　가क़\0",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        "'v",
        "'l",
        " the",
        "ing",
        "ﬁ",
        "¨",
        "<|endoftext|>",
        "<s>",
    ),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words, so that different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "an ber co di el fu ga hi jo ka lu mi no pe ra su".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra conflicting and dotted columns."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES.split(), "a.b"]}
    )


def summarize_links(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node to its degree and the smallest ID in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids: dict[int, int] = {}
    for start_node in sorted(node_ids):
        stack = [start_node]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start_node
                stack += neighbours[node]
    return {node: (len(neighbours[node]), root) for node, root in component_ids.items()}


@cache
def definition(name: str) -> str:
    """Read the definition file of the named tokenizer."""
    return Path(tokenizer_path(name)).read_text("utf-8")


@cache
def built(kind: Callable[[str], Any], name: str) -> Any:
    """Build an encoder or token counter from a tokenizer file, cached across tests."""
    return kind(definition(name))


def get_reference_token_ids(text: str | None, name: str = BYTE_BPE) -> list[int]:
    """Return the reference token IDs from the ``tokenizers`` library."""
    return (
        built(Tokenizer.from_str, name).encode(text or "", add_special_tokens=False).ids
    )
