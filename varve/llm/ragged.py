"""Variable-length lists stored as two flat numpy arrays: values and offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from a numeric Arrow list array, which must not contain nulls."""
        return cls(
            pc.list_flatten(list_array).to_numpy(),
            sizes_to_bounds(pc.list_value_length(list_array).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def extended(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the rows of ``other`` appended."""
        return RaggedArray(
            np.append(self.values, other.values),
            np.append(self.bounds, other.bounds[1:] + len(self.values)),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets: the start of each row, followed by the end of the last."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def bounds_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each position in the flat values array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])
