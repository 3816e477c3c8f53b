"""Byte-level BPE pre-tokenization as a finite-state transducer, evaluated with a prefix scan.

The pattern matches ``'s|'t|'re|'ve|'m|'ll|'d``; an optional space followed by a run of letters,
digits or other symbols; or a whitespace run, whose last character is left for the next word. Where
the pattern uses lookahead, the transducer emits the word boundary one character late.

Each chunk of text defines a state-to-state map. Composing these maps is associative, and there are
few enough of them to precompute a composition table. A parallel prefix scan therefore computes the
state at every byte in O(log n) array operations for a text of any length n.
"""

from collections.abc import Callable
from enum import IntEnum

import numpy as np

from visadocket.llm.characters import CharacterLookupTable, find_previous_char_start
from visadocket.llm.ragged import Ragged

CharClass = IntEnum(
    "Kind", "INSIDE LETTER STMD RV E L DIGIT SIGN APOSTROPHE SPACE BLANK", start=0
)
State = IntEnum(
    "State",
    "BETWEEN LETTERS DIGITS SIGNS APOSTROPHE WANTS_E WANTS_L SPACE BLANK RUN_SPACE RUN_BLANK",
    start=0,
)
_CUT_HERE, _CUT_EARLIER = 1, 2

_CHAR_CLASSES = {
    **dict.fromkeys("stmd", CharClass.STMD),
    **dict.fromkeys("rv", CharClass.RV),
    "e": CharClass.E,
    "l": CharClass.L,
    "'": CharClass.APOSTROPHE,
    " ": CharClass.SPACE,
}
_START_STATES = {
    **dict.fromkeys(
        [CharClass.LETTER, CharClass.STMD, CharClass.RV, CharClass.E, CharClass.L],
        State.LETTERS,
    ),
    CharClass.DIGIT: State.DIGITS,
    CharClass.SIGN: State.SIGNS,
    CharClass.APOSTROPHE: State.APOSTROPHE,
    CharClass.SPACE: State.SPACE,
    CharClass.BLANK: State.BLANK,
}
_CONTINUATION_STATES = {**_START_STATES, CharClass.APOSTROPHE: State.SIGNS}
_CONTRACTIONS = {
    (State.APOSTROPHE, CharClass.STMD): State.BETWEEN,
    (State.APOSTROPHE, CharClass.RV): State.WANTS_E,
    (State.APOSTROPHE, CharClass.L): State.WANTS_L,
    (State.WANTS_E, CharClass.E): State.BETWEEN,
    (State.WANTS_L, CharClass.L): State.BETWEEN,
}
_PARTIAL_CONTRACTION_STATES = (State.WANTS_E, State.WANTS_L)
_WHITESPACE_RUN_STATES = {
    CharClass.SPACE: State.RUN_SPACE,
    CharClass.BLANK: State.RUN_BLANK,
}


def _transition(state: State, kind: CharClass) -> tuple[State, int]:
    """Return the next state and the split flags emitted for a byte of class ``kind``."""
    if kind == CharClass.INSIDE:
        return state, 0
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state in _PARTIAL_CONTRACTION_STATES:
        next_state, split_flags = _transition(State.LETTERS, kind)
        return next_state, split_flags | _CUT_EARLIER
    if state == State.APOSTROPHE:
        return _transition(State.SIGNS, kind)
    if state in (State.SPACE, State.BLANK, *_WHITESPACE_RUN_STATES.values()):
        if kind in _WHITESPACE_RUN_STATES:
            return _WHITESPACE_RUN_STATES[kind], 0
        split_flags = _CUT_EARLIER if state in _WHITESPACE_RUN_STATES.values() else 0
        if state in (State.SPACE, State.RUN_SPACE):
            return _CONTINUATION_STATES[kind], split_flags
        return _START_STATES[kind], split_flags | _CUT_HERE
    return (
        (state, 0)
        if _CONTINUATION_STATES[kind] == state
        else (_START_STATES[kind], _CUT_HERE)
    )


def _initial_transition(state: State, kind: CharClass) -> tuple[State, int]:
    """Apply :func:`_transition` to the first byte of a text, also finalizing the previous text."""
    next_state, split_flags = _transition(State.BETWEEN, kind)
    return next_state, split_flags | (
        _CUT_EARLIER if state in _PARTIAL_CONTRACTION_STATES else 0
    )


class SplitTransducer:
    """Finds word boundaries in a batch of texts.

    Args:
        is_single_word: Returns whether the tokenizer leaves a short string unsplit. Used to
            classify characters according to the tokenizer's own Unicode version.
    """

    def __init__(self, is_single_word: Callable[[str], bool]) -> None:
        def classify_char(character: str) -> CharClass:
            probes = {"a": CharClass.LETTER, "1": CharClass.DIGIT, "!": CharClass.SIGN}
            matches = (
                kind
                for probe, kind in probes.items()
                if is_single_word(probe + character)
            )
            return _CHAR_CLASSES.get(character) or next(matches, CharClass.BLANK)

        self._wide_kinds = CharacterLookupTable(classify_char)
        self._byte_kinds = np.zeros(256, np.uint8)
        self._byte_kinds[:128] = [classify_char(chr(byte)) for byte in range(128)]

        transitions = [
            [fn(s, kind) for s in State]
            for fn in (_transition, _initial_transition)
            for kind in CharClass
        ]
        targets, self._cuts = np.array(transitions, np.uint8).transpose(2, 0, 1)
        maps = _composition_closure([tuple(row) for row in targets.tolist()])
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._symbol_maps = np.array(
            [map_ids[tuple(row)] for row in targets.tolist()], np.uint8
        )
        self._composed = np.array(
            [[map_ids[_compose(f, g)] for g in maps] for f in maps], np.uint8
        )
        self._final_states = np.array(maps, np.uint8)[:, State.BETWEEN]

    def word_starts(self, texts: Ragged) -> np.ndarray:
        """Return a boolean mask that is true at the first byte of each word."""
        utf8 = texts.values
        symbols = np.append(self._byte_kinds.take(utf8), np.uint8(CharClass.INSIDE))
        multibyte_starts = np.flatnonzero(utf8 >= 0xC0)
        symbols[multibyte_starts] = self._wide_kinds.at(utf8, multibyte_starts)
        symbols[np.unique(texts.offsets)] += len(CharClass)

        states = self._final_states.take(
            self._prefix_maps(self._symbol_maps.take(symbols))
        )
        split_flags = _table_lookup(
            self._cuts, symbols, np.insert(states[:-1], 0, State.BETWEEN)
        )
        mask = (split_flags[:-1] & _CUT_HERE) > 0
        mask[
            find_previous_char_start(utf8, np.flatnonzero(split_flags & _CUT_EARLIER))
        ] = True
        return mask

    def _prefix_maps(self, maps: np.ndarray) -> np.ndarray:
        """Prefix-scan the state maps: compose adjacent pairs, recurse, then fill even positions."""
        if len(maps) == 1:
            return maps
        prefixes = maps.copy()
        prefixes[1::2] = self._prefix_maps(
            _table_lookup(self._composed, maps[:-1:2], maps[1::2])
        )
        prefixes[2::2] = _table_lookup(self._composed, prefixes[1:-1:2], maps[2::2])
        return prefixes


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return ``table[rows, columns]`` for uint8 indices, several times faster than indexing."""
    return table.take(rows * np.uint16(table.shape[1]) + columns)


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple]) -> list[tuple]:
    maps = list(dict.fromkeys(generators))
    for current in maps:
        maps += sorted(
            {_compose(current, generator) for generator in generators}.difference(maps)
        )
    return maps
