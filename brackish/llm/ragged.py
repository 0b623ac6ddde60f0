"""Variable-length sequences stored in a single flat NumPy array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Sequence `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> RaggedArray:
        """View string or binary values as sequences of `dtype`. Nulls are treated as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self) -> pa.LargeBinaryArray:
        """Return an Arrow array with one binary value per sequence."""
        offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_bytes(
            self.to_bytes().take(indices), self.values.dtype.str
        )

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the sequence at that index in `lookup`."""
        values, offsets = lookup.take(self.values)
        return RaggedArray(values, offsets[self.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms`, which has one entry per value, within each sequence."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(terms, np.int64))
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals
