"""Send many small values to the tasks that own them, packed into one binary per slice and owner."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def deal(owner: np.ndarray, *columns: np.ndarray) -> tuple[pa.Array, ...]:
    """The owners that occur, and for each of them its values of every column, packed in order."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, np.int64)
    cuts = np.append(first, len(owner))
    packed = []
    for column in columns:
        values = np.ascontiguousarray(column[order])
        offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
        packed.append(pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(values)]))
    return pa.array(owner[first].astype(np.int32)), *packed


def unpack(column: pa.ChunkedArray | pa.Array, kind) -> tuple[np.ndarray, np.ndarray]:
    """All packed values in a row, and how many each binary held."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.array([len(x) for x in parts], np.int64)
