"""Handling Arrow batches of texts: runs of bounded size, and sets of numbers taken from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS, BYTES = 500, 8 << 20


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for millions of numbers many times faster than a hash
    table."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def cuts(texts: pa.Array, rows: int = ROWS, size: int = BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive runs of at most ``rows`` texts and about ``size`` bytes; a longer
    text is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths, dtype="int64"), 0
    while at < len(ends):
        before = ends[at] - lengths[at]
        end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, "right"))))
        yield at, end - at
        at = end
