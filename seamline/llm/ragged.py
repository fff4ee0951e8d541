"""Ragged arrays stored as flat values and offsets, for vectorised NumPy operations on a batch of documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Ragged:
        return cls.of(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_binary(
        cls, packed: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Ragged:
        """Build one row per string by reinterpreting its bytes as ``dtype`` values."""
        packed = pc.cast(packed, pa.large_binary())
        packed = (
            packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
        )
        if not len(packed):
            return cls.of(np.empty(0, dtype), np.empty(0, np.int64))
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Pack each row into one binary value, so Spark can transfer it without per-element processing."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        return np.diff(
            lengths_to_offsets(weights, np.result_type(weights, np.int64))[self.offsets]
        )

    def where(self, mask: np.ndarray) -> Ragged:
        return Ragged.of(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray, lengths: np.ndarray | None = None) -> Ragged:
        """Select rows by index, optionally truncating them to ``lengths``."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts if lengths is None else lengths
        return Ragged.of(self.values[ranges(starts, lengths)], lengths)

    def padded(self, pad_width: int, fill_value: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values padded by ``pad_width`` before, between and after rows, and the new row start offsets."""
        starts = self.offsets[:-1] + pad_width * np.arange(1, len(self) + 1)
        padded_values = np.full(
            len(self.values) + pad_width * (len(self) + 1),
            fill_value,
            self.values.dtype,
        )
        padded_values[ranges(starts, self.lengths)] = self.values
        return padded_values, starts

    def distinct(self) -> Ragged:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        mask = run_start_mask(values)
        mask[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(values, self.offsets).where(mask)


def lengths_to_offsets(lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, dtype)
    np.cumsum(lengths, dtype=dtype, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning the value and length of each run."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))
