"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy operations."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Self:
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def from_bytes(cls, rows: list[bytes], dtype: type) -> Self:
        """Decode each byte string as a row of ``dtype`` values. This is the inverse of ``to_binary``."""
        _, offsets, data_buffer = pa.array(rows, pa.large_binary()).buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(rows) + 1) // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(data_buffer, dtype, offsets[-1]), offsets)

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        values = np.concatenate([array.values for array in arrays])
        return cls.from_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning zero for empty rows."""
        is_nonempty = self.lengths > 0
        results = np.zeros(len(self), self.values.dtype)
        results[is_nonempty] = ufunc.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return results

    def with_values(self, values: np.ndarray) -> Self:
        return type(self)(values, self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.lengths[indices]
        return self.from_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def join_rows(self, boundaries: np.ndarray) -> Self:
        """Concatenate the rows between each pair of adjacent boundaries into a single row."""
        return type(self)(self.values, self.offsets[boundaries])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return each row's bytes as a zero-copy Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
