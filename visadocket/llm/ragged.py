"""Ragged arrays stored as flat values and offsets, for vectorized processing of whole batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """View a string or binary column as ``dtype`` values. The column must not contain nulls."""
        _, offsets, data = column.buffers()
        width = 8 if column.type in (pa.large_string(), pa.large_binary()) else 4
        offsets = np.frombuffer(
            offsets, f"i{width}", len(column) + 1, width * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(
            values, np.subtract(offsets, offsets[0], dtype=np.int64) // values.itemsize
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def split(self, start_mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows before each flagged value. Return the segments and row offsets into them."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(self.values, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_list(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )
