"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, to limit memory use on large batches."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices 0 to n - 1 for each segment length n."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
