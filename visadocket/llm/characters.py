"""Vectorized character property lookups on UTF-8 bytes."""

import sys
from collections.abc import Callable

import numpy as np

from visadocket.llm.ragged import concat_ranges


def is_continuation_byte(utf8: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (utf8 & 0xC0) == 0x80


def find_previous_char_start(utf8: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the byte offset of the character before each position, or 0 for position 0."""
    starts = np.maximum(positions - 1, 0)
    unaligned = np.flatnonzero(is_continuation_byte(utf8[starts]))
    while unaligned.size:
        starts[unaligned] -= 1
        unaligned = unaligned[is_continuation_byte(utf8[starts[unaligned]])]
    return starts


class CharacterLookupTable:
    """Maps each character to an integer below 128, computed lazily by ``value_fn`` and cached."""

    def __init__(self, value_fn: Callable[[str], int]) -> None:
        self._rule = value_fn
        self._values = np.full(sys.maxunicode + 1, -1, np.int8)

    def at(self, utf8: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Look up the values of the characters that start at the given byte offsets."""
        code_points = utf8[starts].astype(np.int64)
        multibyte = np.flatnonzero(code_points >= 0xC0)
        byte_lengths = (
            2 + (code_points[multibyte] >= 0xE0) + (code_points[multibyte] >= 0xF0)
        )
        characters = (
            utf8[concat_ranges(starts[multibyte], byte_lengths)].tobytes().decode()
        )
        code_points[multibyte] = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        for code_point in np.unique(code_points[self._values[code_points] < 0]):
            self._values[code_point] = self._rule(chr(code_point))
        return self._values[code_points]
