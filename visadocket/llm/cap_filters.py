"""Spherical-cap filters from random product codes.

A filter is a direction, and a unit vector passes it if their inner product reaches a threshold.
Similar vectors tend to pass the same filters. Each direction of a product code concatenates one
codeword from each of a few small codebooks. A code therefore has millions of directions, but list
decoding finds all the filters a vector passes without scanning the rest (Becker, Ducas, Gama and
Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving",
2016).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from visadocket.llm.ragged import Ragged, lengths_to_offsets

# The filters that a vector passes within one code are correlated, so many sparse codes find a pair
# with fewer rows to join than a few dense ones.
FILTERS_PER_CODE = 1
FILTERS_PER_VECTOR_IN_TABLE = 512
MAX_CODEBOOK_SIZE = 1024

# Shorter vectors are zero-padded so that caps don't get narrower than the angle of a matching pair.
_MIN_DIMENSION = 64
_TRIAL_PAIRS = 4000
_SCORES_PER_BATCH = 2**19


@dataclass(frozen=True)
class ProductCodes:
    """``codes`` independent codes, each with ``words ** parts`` directions and its own rotation."""

    dimension: int
    parts: int
    words: int
    threshold: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimension: int,
        num_vectors: int,
        cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> "ProductCodes":
        """Build codes that miss a pair at exactly ``cosine`` with probability ``miss_rate``.

        A pair is missed if it shares no filter. Code size scales with ``num_vectors`` so that
        collisions between unrelated vectors stay equally rare at any dataset size. The rotations
        make a single code's hit rate depend only on the pair's angle. That rate is estimated from
        random pairs at the target angle and determines the number of codes.
        """
        dimension = max(dimension, _MIN_DIMENSION)
        code_size = FILTERS_PER_VECTOR_IN_TABLE * max(num_vectors, 1)
        num_parts = math.ceil(math.log(code_size, MAX_CODEBOOK_SIZE))
        num_words = math.ceil(code_size ** (1 / num_parts))
        threshold = _compute_cap_threshold(
            dimension, FILTERS_PER_CODE / num_words**num_parts
        )
        single_code = cls(dimension, num_parts, num_words, threshold, 1, seed)
        num_codes = math.log(miss_rate) / math.log1p(-single_code._hit_rate(cosine))
        return replace(single_code, codes=math.ceil(num_codes))

    def codebooks(self) -> np.ndarray:
        """Generate the rotated codewords, indexed by code, part and word.

        Summing one codeword from each part gives a filter direction.
        """
        rng = np.random.default_rng([self.seed, self.dimension])
        codebooks = np.empty(
            (self.codes, self.parts, self.words, self.dimension), np.float32
        )
        for code in codebooks:
            rotation = np.linalg.qr(
                rng.standard_normal((self.dimension, self.dimension))
            ).Q
            for codebook, axes in zip(code, np.array_split(rotation, self.parts)):
                codewords = _l2_normalize(rng.standard_normal((self.words, len(axes))))
                codebook[:] = codewords @ axes / math.sqrt(self.parts)
        return codebooks

    def list_decode(self, vectors: np.ndarray, codebooks: np.ndarray) -> Ragged:
        """Return the ids of all filters that each unit vector passes.

        Each batch scores a few hundred vectors against one code, so the scores fit in CPU cache.
        """
        vectors = vectors.astype(np.float32)
        rows = []
        filter_ids = []
        batch_size = 1 + _SCORES_PER_BATCH // (self.parts * self.words)
        for code_idx, code in enumerate(codebooks):
            directions = code.reshape(-1, self.dimension)[:, : vectors.shape[1]]
            for start in range(0, len(vectors), batch_size):
                scores = vectors[start : start + batch_size] @ directions.T
                batch_rows, codewords = self._passing(
                    scores.reshape(-1, self.parts, self.words)
                )
                rows.append(start + batch_rows)
                filter_ids.append(codewords * self.codes + code_idx)
        rows = np.concatenate(rows)
        counts = np.bincount(rows, minlength=len(vectors))
        return Ragged(
            np.concatenate(filter_ids)[rows.argsort(stable=True)],
            lengths_to_offsets(counts),
        )

    def _passing(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and codewords whose per-part scores sum to at least the threshold.

        The slack is the best possible total minus the threshold. A prefix is extended part by part
        only while its loss against the best scores stays within the slack, so every remaining
        prefix leads to at least one result.
        """
        best = scores.max(axis=2)
        max_slack = best.sum(axis=1) - self.threshold
        feasible_rows = np.flatnonzero(max_slack >= 0)
        scores = scores[feasible_rows]
        best = best[feasible_rows]
        max_slack = max_slack[feasible_rows]
        row_idx = np.arange(len(feasible_rows))
        slack = max_slack
        codewords = np.zeros(len(feasible_rows), np.int64)
        for part in range(self.parts):
            is_candidate = scores[:, part] >= (best[:, part] - max_slack)[:, None]
            rows, candidates = np.divmod(np.flatnonzero(is_candidate), self.words)
            by_row = Ragged(
                candidates, lengths_to_offsets(np.bincount(rows, minlength=len(scores)))
            )
            extended = by_row.take(row_idx)
            parent = extended.row_numbers()
            word_idx = extended.values
            row_idx = row_idx[parent]
            slack = slack[parent] - (
                best[row_idx, part] - scores[row_idx, part, word_idx]
            )
            mask = slack >= 0
            row_idx = row_idx[mask]
            slack = slack[mask]
            codewords = (codewords[parent] * self.words + word_idx)[mask]
        return feasible_rows[row_idx], codewords

    def _hit_rate(self, cosine: float) -> float:
        """Conservatively estimate the probability that a pair at this cosine shares a filter."""
        shape = (2, _TRIAL_PAIRS, self.dimension)
        left, noise = _l2_normalize(
            np.random.default_rng(self.seed).standard_normal(shape)
        )
        orthogonal = _l2_normalize(
            noise - left * np.sum(left * noise, axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        codebooks = self.codebooks()
        a, b = (
            self.list_decode(side, codebooks).to_list().to_pylist()
            for side in (left, right)
        )
        hits = sum(not set(x).isdisjoint(y) for x, y in zip(a, b))
        if hits < 20:
            raise ValueError(
                f"Cap filters cannot find pairs with a cosine as low as {cosine}"
            )
        return (hits - 2 * math.sqrt(hits)) / _TRIAL_PAIRS


def _compute_cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold whose cap covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
