"""Compile a BPE merge list into a deterministic transducer that counts the tokens in a word.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to
itself (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). An
automaton can therefore hypothesize token boundaries and validate each against the previous token.

Weighted determinization removes the nondeterminism. A state is the set of active hypotheses, each
with a residual token count. A transition emits the count common to all hypotheses, and the residual
is emitted at the end of the word. The full transducer would be huge, so transitions are compiled
lazily and cached in a bounded table.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from visadocket.llm.ragged import Ragged

MAX_STATES = 2**17

_NO_MERGE_RANK = 2**31 - 2
_COUNT_BITS = 12
_COUNT_MASK = 2**_COUNT_BITS - 1
_SMALL_BATCH_WORDS = 16


class MergeTable:
    """A BPE vocabulary sorted by bytes, with a lookup of valid successor tokens.

    Raises:
        ValueError: If a merge does not build a new token from earlier ones, as trained merges do.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        vocabulary = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left not in vocabulary
                or right not in vocabulary
                or left + right in vocabulary
            ):
                raise ValueError(f"The merge of {left!r} and {right!r} is out of order")
            vocabulary.add(left + right)
        self.tokens = sorted(vocabulary)
        token_to_id = {token: index for index, token in enumerate(self.tokens)}
        self._first_with = [
            *(token_to_id[bytes([byte])] for byte in range(256)),
            len(token_to_id),
        ]
        self._made_of = {
            token_to_id[left + right]: (token_to_id[left], token_to_id[right], rank)
            for rank, (left, right) in enumerate(merges)
        }
        merges_by_left = defaultdict(list)
        for left, right, rank in self._made_of.values():
            merges_by_left[left].append((right, rank))
        self._partners = {
            left: np.array(pairs, np.int32).T for left, pairs in merges_by_left.items()
        }

        spines = [list(self._edge(token, 0)) for token in range(len(token_to_id))]
        padded = np.full((len(spines), max(map(len, spines)), 2), -1, np.int32)
        for row, spine in zip(padded, spines):
            row[: len(spine)] = spine
        self._left_parts = padded[:, :, 0]
        self._left_until = padded[:, :, 1]

    def followers(self, prev_token: int | None, byte: int) -> np.ndarray:
        """Return tokens starting with ``byte`` that can follow ``prev_token`` without merging.

        A cross-boundary merge joins a rightmost subtoken of one token to a leftmost subtoken of the
        next before either is merged within its own token. Rank ties go to the leftmost merge.
        """
        start, end = self._first_with[byte : byte + 2]
        min_ranks = np.full(end - start + 1, _NO_MERGE_RANK + 1, np.int32)
        for subtoken, merge_rank in self._edge(prev_token, 1):
            if subtoken in self._partners:
                right_ids, ranks = self._partners[subtoken]
                can_merge = (
                    (ranks < merge_rank) & (right_ids >= start) & (right_ids < end)
                )
                np.minimum.at(min_ranks, right_ids[can_merge] - start, ranks[can_merge])
        boundary_ranks = min_ranks.take(
            self._left_parts[start:end] - start, mode="clip"
        )
        return start + np.flatnonzero(
            (boundary_ranks > self._left_until[start:end]).all(axis=1)
        )

    def _edge(self, token: int | None, side: int) -> Iterator[tuple[int, int]]:
        """Yield (subtoken, parent merge rank) down the left or right spine of a merge tree."""
        yield token, _NO_MERGE_RANK
        while token in self._made_of:
            token, merge_rank = self._made_of[token][side], self._made_of[token][2]
            yield token, merge_rank


class _TokenHypothesis(NamedTuple):
    """A partial match of ``depth`` bytes, with candidate ``tokens`` packed as 32-bit IDs."""

    depth: int
    tokens: bytes


class _State(NamedTuple):
    """The final token if the word ends here, and active hypotheses, each with a residual count."""

    last: int | None
    owed: int
    guesses: tuple[tuple[_TokenHypothesis, int], ...]


class MergeTransducer:
    """A BPE token counter. Its transition table uses 1 KB per state, reset at ``max_states``."""

    def __init__(self, merges: MergeTable, max_states: int = MAX_STATES) -> None:
        self._merges = merges
        self._max_states = max_states
        self._start_afresh([])

    def count(self, words: Ragged) -> np.ndarray:
        """Return the number of tokens in each word."""
        counts = np.zeros(len(words.lengths), np.int64)
        sorted_indices = np.argsort(-words.lengths)
        for start in range(0, len(counts), self._max_states // 4):
            batch = sorted_indices[start : start + self._max_states // 4]
            counts[batch] = self._run(
                words.values, words.offsets[batch], words.lengths[batch]
            )
        return counts

    def _run(
        self, utf8: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count tokens in words sorted longest first, vectorized until only a few words remain."""
        states, counts = np.zeros((2, len(starts)), np.int64)
        lengths_asc = lengths[::-1].copy()
        depth, num_active = 0, np.count_nonzero(lengths)
        while num_active > _SMALL_BATCH_WORDS:
            if len(self._states) + num_active > self._max_states:
                states[:num_active] = self._start_afresh(states[:num_active])
            transitions = self._moves(
                states[:num_active] << 8 | utf8[starts[:num_active] + depth]
            )
            states[:num_active] = transitions >> _COUNT_BITS
            counts[:num_active] += transitions & _COUNT_MASK
            depth += 1
            finished = slice(
                len(starts) - lengths_asc.searchsorted(depth, "right"), num_active
            )
            counts[finished] += self._owed[states[finished]]
            num_active = finished.start
        for index, state in enumerate(
            [self._states[state] for state in states[:num_active]]
        ):
            suffix = utf8[starts[index] + depth : starts[index] + lengths[index]]
            counts[index] += self._finish(state, suffix.tobytes())
        return counts

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        transitions = self._table.take(keys)
        cache_misses = np.flatnonzero(transitions == 0)
        for key in np.unique(keys[cache_misses]).tolist():
            self._compile(key)
        transitions[cache_misses] = self._table.take(keys[cache_misses])
        return transitions

    def _finish(self, start_state: _State, suffix: bytes) -> int:
        state, count = self._number(start_state), 0
        for byte in suffix:
            if len(self._states) >= self._max_states:
                (state,) = self._start_afresh([state])
            transition = self._table.item(state << 8 | byte) or self._compile(
                state << 8 | byte
            )
            state = transition >> _COUNT_BITS
            count = count + (transition & _COUNT_MASK)
        return count + self._states[state].owed

    def _compile(self, key: int) -> int:
        """Compute and cache one transition, packing its target state and emitted token count."""
        state, byte = self._states[key >> 8], key & 0xFF
        outcomes = [
            (self._extend(hyp, byte), residual) for hyp, residual in state.guesses
        ]
        outcomes.append((self._begin(state.last, byte), state.owed + 1))
        # A word has a unique encoding, so exactly one hypothesis completes a token at each byte.
        ((last_token, residual),) = [
            (token, count) for (token, _), count in outcomes if token is not None
        ]
        hypotheses = [(hyp, count) for (_, hyp), count in outcomes if hyp.tokens]
        emitted = min([residual, *(count for _, count in hypotheses)])
        target = _State(
            last_token,
            residual - emitted,
            tuple((hyp, count - emitted) for hyp, count in hypotheses),
        )
        self._table[key] = transition = self._number(target) << _COUNT_BITS | emitted
        return transition

    def _narrow(
        self, hypothesis: _TokenHypothesis, byte: int
    ) -> tuple[int | None, _TokenHypothesis]:
        """Consume one byte and return the completed token, if any, and the longer candidates."""
        vocabulary = self._merges.tokens
        depth = hypothesis.depth
        tokens = memoryview(hypothesis.tokens).cast("i")
        start = bisect_left(tokens, byte, key=lambda token: vocabulary[token][depth])
        end = bisect_right(
            tokens, byte, start, key=lambda token: vocabulary[token][depth]
        )
        is_complete = start < end and len(vocabulary[tokens[start]]) == depth + 1
        next_hypothesis = _TokenHypothesis(
            depth + 1, tokens[start + is_complete : end].tobytes()
        )
        return tokens[start] if is_complete else None, next_hypothesis

    def _new_token(
        self, prev_token: int | None, byte: int
    ) -> tuple[int | None, _TokenHypothesis]:
        candidates = self._merges.followers(prev_token, byte).astype(np.int32)
        return self._narrow(_TokenHypothesis(0, candidates.tobytes()), byte)

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._owed[state_id] = state.owed
        return state_id

    def _start_afresh(self, active_ids: Sequence[int]) -> list[int]:
        """Reset the cache to the initial and active states; return the active states' new IDs."""
        active_states = [self._states[state_id] for state_id in active_ids]
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._table = np.zeros((self._max_states + 1) << 8, np.uint32)
        self._owed = np.zeros(self._max_states + 1, np.int64)
        self._extend, self._begin = cache(self._narrow), cache(self._new_token)
        self._number(_State(None, 0, ()))
        return [self._number(state) for state in active_states]
