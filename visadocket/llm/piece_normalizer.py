"""Vectorized SentencePiece normalization that tracks the source offset of each output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from visadocket.llm.characters import is_continuation_byte
from visadocket.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE_MARK = "▁"
_SPACE = ord(" ")


class Normalized(NamedTuple):
    """Normalized texts, with the source offset of each byte and of each text's end."""

    texts: Ragged
    sources: np.ndarray
    ends: np.ndarray

    def keep(self, mask: np.ndarray) -> "Normalized":
        """Filter the bytes and their source offsets by a boolean mask."""
        return Normalized(self.texts.keep(mask), self.sources[mask], self.ends)


class CharacterMap:
    """Compiled normalization rules: a double-array trie, then null-terminated replacements."""

    def __init__(self, compiled_map: bytes) -> None:
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack each trie unit's bit fields, as defined by the model format.
        self._label = units & 0x800000FF
        self._ends_key = (units & 0x100) > 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, utf8: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match length, replacement offset and replacement length per start.

        All searches traverse the trie in lockstep, one byte per step, never reading past a limit.
        """
        match_lengths, offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while active.size:
            byte = utf8[starts[active] + depth]
            has_child = self._label[nodes ^ byte] == byte
            active = active[has_child]
            children = (nodes ^ byte)[has_child]
            depth = depth + 1
            nodes = children ^ self._children[children]
            is_key = self._ends_key[children]
            match_lengths[active[is_key]], offsets[active[is_key]] = (
                depth,
                self._value[nodes[is_key]],
            )
            in_bounds = starts[active] + depth < limits[active]
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        return (
            match_lengths,
            offsets,
            self._terminators[self._terminators.searchsorted(offsets)] - offsets,
        )


@dataclass(frozen=True)
class Normalizer:
    """A SentencePiece normalizer. Input spaces and space markers are both output as plain spaces.

    Attributes:
        compiled_map: Precompiled character map; empty if the model has no rewrite rules.
        add_dummy_prefix: Whether to prepend a space to each text.
        remove_extra_spaces: Whether to strip leading and trailing spaces and collapse repeats.
        protected: The model's user-defined pieces, which no rule may rewrite.
    """

    compiled_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    protected: Sequence[bytes] = ()

    def __call__(self, texts: Ragged) -> Normalized:
        result, content_starts = self._rewritten(texts)
        if self.remove_extra_spaces:
            result = _collapse_spaces(result)
        result = _replace_marks_with_spaces(result)
        if self.add_dummy_prefix:
            result = _add_leading_space(result, content_starts)
        return _strip_trailing_spaces(result) if self.remove_extra_spaces else result

    @cached_property
    def _map(self) -> CharacterMap:
        return CharacterMap(self.compiled_map)

    def _rewritten(self, texts: Ragged) -> tuple[Normalized, np.ndarray]:
        """Return the rewritten texts and the source offset at which each text's content starts."""
        utf8 = texts.values
        content_starts = texts.offsets[:-1]
        ends = texts.offsets[1:]
        starts = np.flatnonzero(~is_continuation_byte(utf8))
        outputs = Ragged(utf8, np.append(starts, len(utf8)))
        if self.compiled_map:
            starts, outputs = self._apply_rules(texts, starts, outputs.lengths)
        if self.remove_extra_spaces:
            first_bytes = np.append(outputs.values, 0)[outputs.offsets[:-1]]
            nonspace_starts = np.append(
                starts[(outputs.lengths != 1) | (first_bytes != _SPACE)], len(utf8)
            )
            content_starts = np.minimum(
                nonspace_starts[nonspace_starts.searchsorted(content_starts)], ends
            )
        rewritten = Ragged(
            outputs.values, outputs.offsets[starts.searchsorted(texts.offsets)]
        )
        return (
            Normalized(rewritten, np.repeat(starts, outputs.lengths), ends),
            content_starts,
        )

    def _apply_rules(
        self, texts: Ragged, starts: np.ndarray, char_widths: np.ndarray
    ) -> tuple[np.ndarray, Ragged]:
        """Apply longest-match rules, copying unmatched characters; return starts and outputs."""
        utf8 = texts.values
        limits = np.repeat(
            texts.offsets[1:], np.diff(starts.searchsorted(texts.offsets))
        )
        match_lengths, offsets, lengths = self._map.longest_matches(
            utf8, starts, limits
        )
        offsets = np.where(match_lengths > 0, len(utf8) + offsets, starts)
        lengths = np.where(match_lengths > 0, lengths, char_widths)
        for piece in sorted(self.protected, key=len):
            matches = re.finditer(b"(?=%b)" % re.escape(piece), utf8.data)
            indices = starts.searchsorted([match.start() for match in matches])
            indices = indices[starts[indices] + len(piece) <= limits[indices]]
            match_lengths[indices], offsets[indices], lengths[indices] = (
                len(piece),
                starts[indices],
                len(piece),
            )

        # A multi-character match suppresses any character or match that starts within its span.
        keep_mask = np.ones(len(starts), bool)
        multi_char = np.flatnonzero(match_lengths > char_widths)
        for start, end in zip(
            multi_char,
            starts.searchsorted(starts[multi_char] + match_lengths[multi_char]),
        ):
            if keep_mask[start]:
                keep_mask[start + 1 : end] = False
        buffer = np.concatenate([utf8, self._map.replacements])
        outputs = buffer[concat_ranges(offsets[keep_mask], lengths[keep_mask])]
        return starts[keep_mask], Ragged(
            outputs, lengths_to_offsets(lengths[keep_mask])
        )


def _collapse_spaces(result: Normalized) -> Normalized:
    is_space = result.texts.values == _SPACE
    after_space = np.concatenate([[True], is_space])
    after_space[result.texts.offsets] = True
    return result.keep(~(is_space & after_space[:-1]))


def _replace_marks_with_spaces(result: Normalized) -> Normalized:
    marker, utf8 = SPACE_MARK.encode(), result.texts.values
    positions = np.array(
        [match.start() for match in re.finditer(marker, utf8.data)], np.int64
    )
    if not positions.size:
        return result
    utf8, keep_mask = utf8.copy(), np.ones(len(utf8), bool)
    utf8[positions] = _SPACE
    keep_mask[positions[:, None] + np.arange(1, len(marker))] = False
    return result._replace(texts=Ragged(utf8, result.texts.offsets)).keep(keep_mask)


def _add_leading_space(result: Normalized, content_starts: np.ndarray) -> Normalized:
    texts = result.texts
    has_content = content_starts < result.ends
    positions = texts.offsets[:-1][has_content]
    return Normalized(
        Ragged(
            np.insert(texts.values, positions, _SPACE),
            lengths_to_offsets(texts.lengths + has_content),
        ),
        np.insert(result.sources, positions, content_starts[has_content]),
        result.ends,
    )


def _strip_trailing_spaces(result: Normalized) -> Normalized:
    utf8, offsets = result.texts
    nonspace_ends = np.append(0, np.flatnonzero(utf8 != _SPACE) + 1)
    trim_starts = nonspace_ends[nonspace_ends.searchsorted(offsets[1:], "right") - 1]
    trim_starts = np.maximum(trim_starts, offsets[:-1])
    ends = np.where(
        trim_starts < offsets[1:],
        np.append(result.sources, 0)[trim_starts],
        result.ends,
    )
    keep_mask = np.ones(len(utf8), bool)
    keep_mask[concat_ranges(trim_starts, offsets[1:] - trim_starts)] = False
    return result._replace(ends=ends).keep(keep_mask)
