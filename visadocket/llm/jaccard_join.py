"""Find near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Compute a MinHash signature per distinct text. Texts that match on an LSH band are candidates.
2. Compare each candidate pair's signatures incrementally. Prune the pair as soon as the posterior
   probability that it meets the threshold falls below a tolerance (Satuluri and
   Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
3. Fetch texts only for the remaining candidates, and compare their n-gram sets exactly.

There are no false positives. Band size is derived from the threshold so that the false negative
rate is about 2e-8 at the threshold, and far lower for more similar pairs. Nothing is capped; see
:mod:`visadocket.llm.tiles` for how skewed buckets are split.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.llm.ragged import Ragged
from visadocket.llm.tasks import select_id_and_text, map_texts, sanitize_text
from visadocket.llm.tiles import (
    LINKS_SCHEMA,
    TILE_KEYS,
    DeduplicatedItems,
    seat_in_tiles,
    summarize_links,
    split_tile,
)
from visadocket.llm.words import extend_hashes, hash_words, shingles, split_words
from visadocket.operators.joins import Lookup
from visadocket.workspace import materialize

# Signatures store 16 bits per MinHash value. A collision can retain a candidate, never drop one.
_VALUE_DTYPE = np.dtype("<u2")
_WORDS_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardJoin:
    """A configurable Jaccard similarity self-join.

    Texts are lowercased and split on whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, so null, empty and blank texts all match each other.

    Attributes:
        threshold: Minimum similarity required to link two documents.
        shingle_words: Number of words per n-gram.
        signature_values: Number of MinHash values per signature.
        miss_rate: Maximum probability that a pair at the threshold matches on no band.
        tolerance: Posterior probability below which a candidate is pruned.
        compare_step: Number of signature values compared between posterior checks.
        block_docs: Approximate maximum documents per block; a task holds two blocks.
        block_words: Approximate maximum words per block.

    Raises:
        ValueError: If the threshold is outside (0, 1] or requires a longer signature.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_values: int = 360
    miss_rate: float = 2e-8
    tolerance: float = 1e-9
    compare_step: int = 40
    block_docs: int = 512
    block_words: int = 400_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1: {self.threshold}"
            )
        if self._chance_to_miss(band_rows=1) > self.miss_rate:
            raise ValueError(
                f"A threshold of {self.threshold} needs more signature_values"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each distinct ``doc_id``.

        ``n_links`` counts other directly linked documents, including exact duplicates. ``class_id``
        is the smallest ID in the connected component and identifies the document to keep. Rows
        sharing an ID count as one document, using the text with the largest digest. Null IDs are
        never linked.
        """
        doc_id = F.col("id").alias("doc_id")
        class_id = F.col("component").alias("class_id")
        is_kept = F.col("id").eqNullSafe(F.col("component")).alias("kept")
        return self._linked(docs).select(doc_id, class_id, "n_links", is_kept)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component and all null-ID rows, preserving all columns."""
        is_canonical = F.col("id") == F.col("component")
        duplicates_lookup = Lookup(
            self._linked(docs)
            .filter(~is_canonical | (F.col("rows") > 1))
            .select("id", "digest", is_canonical.alias("stays_once"))
        )
        rows_df = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
        flagged_df = duplicates_lookup.join(rows_df, ["id"], "left")
        passthrough_df = flagged_df.filter(F.col("stays_once").isNull()).select("row.*")
        if duplicates_lookup.table.filter("stays_once").isEmpty():
            return passthrough_df
        dedup_window = Window.partitionBy("id").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        return passthrough_df.union(
            flagged_df.filter("stays_once")
            .filter(_hash_text(sanitize_text("row.text")) == F.col("digest"))
            .withColumn("place", F.row_number().over(dedup_window))
            .filter(F.col("place") == 1)
            .select("row.*")
        )

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_rate``, which minimizes candidate pairs."""
        band_sizes = range(self.signature_values, 0, -1)
        return next(
            size for size in band_sizes if self._chance_to_miss(size) <= self.miss_rate
        )

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """The minimum matches needed to retain a candidate, keyed by number of values compared."""
        total = self.signature_values
        return {
            compared: next(
                matches
                for matches in range(compared + 1)
                if compute_posterior(matches, compared, self.threshold)
                >= self.tolerance
                or matches == compared
            )
            for compared in [*range(self.compare_step, total, self.compare_step), total]
        }

    def _chance_to_miss(self, band_rows: int) -> float:
        return (1 - self.threshold**band_rows) ** (self.signature_values // band_rows)

    def _linked(self, docs: DataFrame) -> DataFrame:
        schema = "id long, digest binary, n_words long, signature binary"
        items = DeduplicatedItems(map_texts(docs, self._sketch, schema))
        sketches_df = items.distinct

        def join_texts(tiled_df: DataFrame) -> DataFrame:
            digest_lookup = Lookup(
                sketches_df.select("node", "digest").join(tiled_df, "node", "semi")
            )
            texts_df = (
                digest_lookup.join(
                    select_id_and_text(docs).toDF("node", "text"), ["node"]
                )
                .filter(_hash_text(F.col("text")) == F.col("digest"))
                .groupBy("node")
                .agg(F.first("text").alias("text"))
            )
            return tiled_df.join(texts_df.hint("merge"), "node")

        def prune(tile: pa.Table) -> pa.Table:
            return tile.take(np.union1d(*self._surviving_pairs(tile)))

        tiled_df, core_links_df = seat_in_tiles(
            self._in_bands(sketches_df), join_texts, self._is_in_core
        )
        tiled_df = tiled_df.join(
            sketches_df.select("node", "copies", "signature").hint("merge"), "node"
        )
        pruned_df = tiled_df.groupBy(TILE_KEYS).applyInArrow(prune, tiled_df.schema)
        candidates_df = materialize(pruned_df, "contenders")
        tiles = join_texts(candidates_df).groupBy(TILE_KEYS)
        return items.linked(
            tiles.applyInArrow(lambda t: self._verify(t), LINKS_SCHEMA).union(
                core_links_df
            )
        )

    def _in_bands(self, sketches_df: DataFrame) -> DataFrame:
        band_bytes = self.band_rows * _VALUE_DTYPE.itemsize
        buckets = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.signature_values // self.band_rows)
        ]
        load = F.greatest(
            F.lit(1 / self.block_docs), F.col("n_words") / self.block_words
        )
        return sketches_df.withColumns({"buckets": F.array(buckets), "load": load})

    def _sketch(self, doc_ids: pa.Array, texts: pa.Array) -> dict:
        words, vocabulary = split_words(pc.utf8_lower(texts))
        ngrams = shingles(words, self.shingle_words)
        word_hashes = np.append(hash_words(vocabulary), np.uint64(0))
        hashes = np.zeros(len(ngrams.values), np.uint64)
        for word_ids in ngrams.values.T:
            hashes = extend_hashes(hashes, word_hashes[word_ids])
        odd_keys = (hashes >> np.uint64(32)).astype(np.uint32) | 1

        # Multiplying by an odd number permutes the odd 32-bit keys.
        seeds = hashlib.shake_128(b"minhash").digest(4 * self.signature_values)
        multipliers = np.frombuffer(seeds, "<u4") | 1
        permuted = np.empty_like(odd_keys)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(odd_keys, multiplier, permuted), ngrams.offsets[:-1]
            )
            for multiplier in multipliers
        ]
        signatures = (np.stack(min_hashes, axis=1) >> 1).astype(_VALUE_DTYPE)
        utf8 = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return {
            "id": doc_ids,
            "digest": [hashlib.sha256(text).digest()[:16] for text in utf8],
            "n_words": words.lengths,
            "signature": [signature.tobytes() for signature in signatures],
        }

    def _surviving_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the tile's candidate pairs that pass Bayesian pruning."""
        signatures = Ragged.of_bytes(
            tile["signature"].combine_chunks(), _VALUE_DTYPE
        ).values
        signatures = signatures.reshape(len(tile), -1)
        left, right, is_pair = split_tile(tile)
        rows, columns = np.nonzero(is_pair)
        a = left[rows]
        b = right[columns]
        matches = np.zeros(len(rows), np.int64)
        start = 0
        for compared, min_matches in self.fewest_matches.items():
            values = signatures[:, start:compared]
            matches += np.count_nonzero(values[a] == values[b], axis=1)
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
            start = compared
        return a, b

    def _verify(self, tile: pa.Table) -> pa.Table:
        a, b = self._surviving_pairs(tile)
        sizes, bitsets = self._shingle_sets(tile["text"].combine_chunks())
        overlap = np.zeros(len(a), np.int64)
        batch_size = 1 + _WORDS_PER_BATCH // bitsets.shape[1]
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(a), batch_size)
        ):
            overlap[batch] = np.bitwise_count(
                bitsets[a[batch]] & bitsets[b[batch]]
            ).sum(axis=1)
        is_link = overlap / (sizes[a] + sizes[b] - overlap) >= self.threshold
        return summarize_links(tile, a[is_link], b[is_link])

    def _is_in_core(self, block: pa.Table, is_reference: np.ndarray) -> np.ndarray:
        """Flag texts near the centroid, the set of shingles found in most reference texts."""
        shingle_ids, text_ids = self._occurrences(block["text"].combine_chunks())
        centroid = (
            2 * np.bincount(shingle_ids, is_reference[text_ids]) > is_reference.sum()
        )
        overlap = np.bincount(text_ids, centroid[shingle_ids])
        distance = 1 - overlap / (np.bincount(text_ids) + centroid.sum() - overlap)
        return distance < (1 - self.threshold) / 2 - _ROUNDING_TOLERANCE

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (shingle, text) index pairs, comparing shingles by value, not hash."""
        ngrams = shingles(split_words(pc.utf8_lower(texts))[0], self.shingle_words)
        flat = Ragged(
            ngrams.values.ravel(),
            np.arange(len(ngrams.values) + 1) * self.shingle_words,
        )
        shingle_ids = (
            flat.to_binary().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pair_keys = np.sort(shingle_ids * len(texts) + ngrams.row_numbers())
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts))

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a bitset of the shingles it shares."""
        shingle_ids, text_ids = self._occurrences(texts)
        is_shared = np.bincount(shingle_ids) > 1
        bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
        bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        np.add.at(bitsets, (text_ids[is_shared[shingle_ids]], bit_indices // 64), masks)
        return np.bincount(text_ids, minlength=len(texts)), bitsets


def compute_posterior(matches: int, compared: int, threshold: float) -> float:
    """Return the probability that similarity is at least ``threshold``, given a uniform prior.

    The posterior is Beta(matches + 1, compared - matches + 1), whose tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def _hash_text(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
