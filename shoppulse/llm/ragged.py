"""Ragged arrays stored as flat values and offsets, for vectorised processing of document batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths, dtype=np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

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

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        result = RaggedArray(self.values.copy(), self.offsets)
        for row in result:
            row.sort()
        return result

    def runs(self) -> tuple[RaggedArray, np.ndarray]:
        """Run-length encode each row, returning the run values per row and a flat array of run lengths."""
        is_run_start = np.ones(len(self.values) + 1, dtype=bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            self.values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)
