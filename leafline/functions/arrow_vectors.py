"""Vectorized expansion of parsed sparse vectors over Arrow batches.

Spark's higher-order array functions run their lambdas interpreted, one call
per element; expanding a sparse vector needs several of them per pair. Here a
whole Arrow batch of parsed pairs is expanded with a handful of NumPy calls.
The JSON parsing and the validity checks stay in the JVM; only the parsed
pairs of valid rows cross to Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Slots that are expanded at a time, and at most for one vector (128 MB of doubles).
MAX_SLOTS = 1 << 24
#: Larger sizes and indexes are read as this one; doubles are exact up to it.
LARGEST_INDEX = float(1 << 53)


def _combined(arr: pa.Array) -> pa.Array:
    return arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr


def sparse_entries(parsed: pa.Array):
    """Flatten a batch of parsed sparse vectors.

    Returns ``(valid, sizes, rows, slots, values)``: per row whether it is
    non-null and its declared size, and per kept pair its row, slot and
    value, where only the last pair of each (row, slot) is kept.
    """
    parsed = _combined(parsed)
    n = len(parsed)
    valid = ~np.asarray(parsed.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    outer = np.asarray(parsed.offsets.to_numpy(), dtype=np.int64)
    pairs = parsed.values
    inner = np.asarray(pairs.offsets.to_numpy(), dtype=np.int64)
    flat = np.asarray(pairs.values.to_numpy(zero_copy_only=False), dtype=np.float64)
    counts = np.diff(outer)
    if len(inner) > 1:
        first, second = flat[inner[:-1]], flat[inner[:-1] + 1]
    else:
        first = second = np.zeros(0)
    row_of_pair = np.repeat(np.arange(n), counts)
    is_header = np.zeros(len(first), dtype=bool)
    starts = outer[:-1][counts > 0]
    is_header[starts] = True
    sizes = np.zeros(n, dtype=np.int64)
    sizes[row_of_pair[is_header]] = np.minimum(second[is_header], LARGEST_INDEX).astype(np.int64)
    sizes[~valid] = 0
    body = ~is_header & valid[row_of_pair] if len(first) else np.zeros(0, dtype=bool)
    rows = row_of_pair[body]
    slots = np.minimum(np.trunc(first[body]), LARGEST_INDEX).astype(np.int64)
    values = second[body]
    if len(rows):
        order = np.lexsort((slots, rows))
        changes = (np.diff(rows[order]) != 0) | (np.diff(slots[order]) != 0)
        last = order[np.append(changes, True)]
        rows, slots, values = rows[last], slots[last], values[last]
    return valid, sizes, rows, slots, values


def dense_batches(parsed: pa.Array, max_slots: int = MAX_SLOTS) -> Iterator[pa.Array]:
    """Dense Arrow list arrays for a batch of parsed sparse vectors, in order and of at most ``max_slots`` slots each.

    Null stays null; so does a vector that declares more than ``max_slots`` slots.
    """
    valid, sizes, rows, slots, values = sparse_entries(parsed)
    valid &= sizes <= max_slots
    sizes = np.where(valid, sizes, 0)
    begin = 0
    while begin < len(sizes):
        ends = np.cumsum(sizes[begin:])
        end = begin + max(1, int(np.searchsorted(ends, max_slots, side="right")))
        offsets = np.concatenate([[0], ends[:end - begin]])
        out = np.zeros(int(offsets[-1]))
        lo, hi = np.searchsorted(rows, [begin, end])
        kept = lo + np.flatnonzero(valid[rows[lo:hi]])
        out[offsets[rows[kept] - begin] + slots[kept]] = values[kept]
        yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(out, type=pa.float64()), mask=pa.array(~valid[begin:end]))
        begin = end


def dense_from_pairs(parsed: Column, max_slots: int = MAX_SLOTS) -> Column:
    """Dense ``array<double>`` of parsed, valid sparse vectors (null stays null).

    Same result as :func:`leafline.functions.vectors.sparse_to_dense`, but a vector
    of more than ``max_slots`` slots gives null, so that one row's declared size
    cannot exhaust a worker's memory.
    """

    @F.arrow_udf("array<double>")
    def densify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from dense_batches(batch, max_slots)

    return densify(parsed)
