"""Variable-length rows in a single NumPy buffer, used by tasks to store texts, words and ids."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array whose row i is `values[bounds[i]:bounds[i + 1]]`. Rows cover all `values`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """View an Arrow string or binary array as rows of `dtype`. It must not contain nulls."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: pa.Array) -> Self:
        """Convert an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = rows.value_lengths().fill_null(0)
        return cls.from_lengths(rows.flatten().to_numpy(), lengths.to_numpy())

    def to_binary(self) -> pa.Array:
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row. It must have one entry per element of `values`."""
        sums = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        nonempty_rows = np.flatnonzero(self.lengths())
        sums[nonempty_rows] = np.add.reduceat(
            weights, self.bounds[nonempty_rows], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return self.from_lengths(self.values[mask], self.total(mask))

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values and their counts. Values must fit in uint32."""
        keys, counts = np.unique(
            (self.owners() << 32) | self.values, return_counts=True
        )
        bounds = np.searchsorted(keys, np.arange(len(self) + 1) << 32)
        return type(self)(keys & 0xFFFFFFFF, bounds), counts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
