"""Helpers for resizing Arrow batches to bound per-task memory usage."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return row slices with at most ``max_bytes`` of text, excluding each slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-null."""
    is_start = np.zeros(len(batch), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches sorted by ``keys`` to about ``min_bytes`` without splitting a group."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            merged = pa.concat_batches(buffer)
            last_group_start = int(group_starts(merged, keys)[-1])
            if last_group_start:
                yield merged[:last_group_start]
            buffer = [merged[last_group_start:]]
            buffered_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)
