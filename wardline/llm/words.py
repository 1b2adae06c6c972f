"""Word boundaries and fingerprints of whole Arrow text columns, without a Python object per word.

A word is a run of bytes other than space and the control characters 9 to 13. Fingerprints are
polynomials over random byte values modulo 2**64, so the fingerprint of any word, or of any run
of words, comes from array operations. All functions are pure and give the same values in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_TAIL = np.zeros(256, bool)
_TAIL[[44, 46]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, length: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < length:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        table = np.full(max(length, 2 * len(table)), factor, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= 16 * SLICE_BYTES:
            _powers[kind] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    values ^= values >> np.uint64(29)
    values *= _STEP
    values ^= values >> np.uint64(32)
    return values


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_slices(rows: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES, max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of at most ``max_bytes`` of text (one longer text stands alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(rows[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first, base = 0, 0
    while first < rows.num_rows:
        last = min(max(first + 1, int(np.searchsorted(ends, base + max_bytes, "right"))), first + max_rows)
        yield rows.slice(first, last - first)
        first, base = last, int(ends[last - 1])


class Words:
    """The words of some texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; text ``i`` holds the words
    ``bounds[i]`` to ``bounds[i + 1]``. ``lower`` lower-cases A to Z. ``split_tails`` also parts
    a word between a letter from a to z and a full stop or comma behind it.
    """

    def __init__(self, column: pa.Array, lower: bool = False, split_tails: bool = False):
        self.data, self.offsets = text_buffers(column)
        if lower:
            self.data = _LOWER[self.data]
        size = len(self.data)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = ~_SEPARATOR[self.data]
        cut = np.zeros(size + 1, bool)
        cut[self.offsets] = True
        if split_tails and size:
            cut[1:size] |= _TAIL[self.data[1:]] & _LETTER[self.data[:-1]]
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """One 64-bit fingerprint for each word."""
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table("up", size)[:size], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power_table("down", size + 1)[self.starts])

    def rest_of_text(self) -> np.ndarray:
        """For each word, how many words its text has from there on, itself included."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))


def runs(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all runs of ``length`` words; entry ``i`` starts at word ``i``.

    The result has as many entries as there are words; the last ``length - 1`` are zero, and
    entries that cross from one text into the next are for the caller to leave out.
    """
    out = np.zeros(len(fingerprints), np.uint64)
    room = len(fingerprints) - length + 1
    if room <= 0:
        return out
    total = np.zeros(room, np.uint64)
    for k in range(length):
        total *= _STEP
        total += fingerprints[k : k + room]
    out[:room] = mix(total)
    return out


class Letters:
    """The runs of letters (A to Z, a to z and U+00C0 to U+00FF) of some texts, A to Z lower-cased.

    ``starts`` and ``ends`` are byte positions in ``data``; text ``i`` holds the runs ``bounds[i]``
    to ``bounds[i + 1]``; ``lengths`` are in code points.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffers(column)
        self.data = _LOWER[self.data]
        size = len(self.data)
        wide = self.data == 0xC3  # the first byte of all code points from U+00C0 to U+00FF
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = _LETTER[self.data] | wide
        inside[2:-1] |= wide[:-1]
        cut = np.zeros(size + 1, bool)
        cut[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        before = np.concatenate([np.zeros(1, np.int64), np.cumsum(wide)])
        self.lengths = self.ends - self.starts - (before[self.ends] - before[self.starts])

    fingerprints = Words.fingerprints

    def take(self, runs: np.ndarray) -> pa.Array:
        """The text of some runs."""
        sizes = self.ends[runs] - self.starts[runs]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        at = np.repeat(self.starts[runs] - ends[:-1], sizes) + np.arange(ends[-1])
        return pa.Array.from_buffers(pa.large_string(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(self.data[at])]).cast(pa.string())
