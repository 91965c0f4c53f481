"""Words of a text column, found and hashed with array operations.

A text column arrives in a Spark task as one Arrow buffer of UTF-8 bytes.
Splitting it into Python strings costs more than most of the work done on the
words afterwards, so the functions here mark word boundaries and hash every
word directly on the bytes. Words that repeat, as most do, then need their
costly step (tokenising, feature look-up) only once: see ``WordMemo``.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the arrays of a task. A longer text is taken alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit code for each byte value, and the same with A-Z read as a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def once_per_worker(make: Callable, *args):
    """``make(*args)``, kept for later tasks of the same Python worker.

    The package's code travels with each task, so its own module variables do
    not last from one task to the next; a module of the interpreter does.
    """
    kept = sys.modules.setdefault("shelfwise_worker_state", types.ModuleType("shelfwise_worker_state")).__dict__
    key = f"{make.__qualname__}{args}"
    if key not in kept:
        kept[key] = make(*args)
    return kept[key]


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text needs them."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, text offsets) of runs of whole texts; null is empty.

    A run holds at most ``chunk_bytes`` bytes unless a single text is longer.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, side="right")) - 1
        hi = min(n, max(hi, lo + 1))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal spans wherever they stand."""
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[np.minimum(starts, len(down) - 1)]
               + (ends - starts).astype(np.uint64))


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of runs without white space, and the index of each text's first word (one more at the end)."""
    inside = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run of ``counts`` items, end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow binary column: row i holds the bytes of the next ``counts[i]`` values."""
    ends = np.concatenate(([0], np.cumsum(counts))) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


class WordMemo:
    """Results of a per-word function, kept so that each distinct word is worked out once.

    ``work`` takes a list of distinct words (bytes) and returns the values of
    all of them end to end and the number of values of each. At most ``limit``
    words are kept; then the memory starts afresh, which changes no result.
    """

    def __init__(self, work: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], dtype,
                 limit: int = 2_000_000):
        self._work, self._dtype, self._limit = work, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)
        self._start = np.zeros(0, dtype=np.int64)
        self._count = np.zeros(0, dtype=np.int32)
        self._flat = np.zeros(1 << 16, dtype=self._dtype)
        self._used = 0

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        values, counts = self._work(words)
        need = self._used + len(values)
        if need > len(self._flat):
            grown = np.zeros(max(need, 2 * len(self._flat)), dtype=self._dtype)
            grown[:self._used] = self._flat[:self._used]
            self._flat = grown
        self._flat[self._used:need] = values
        starts = self._used + np.cumsum(counts) - counts
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.insert(self._start, at, starts)
        self._count = np.insert(self._count, at, counts)
        self._used = need

    def values(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all given spans end to end, and the number of values of each span."""
        if not len(starts):
            return np.zeros(0, dtype=self._dtype), np.zeros(0, dtype=np.int64)
        keys, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._limit:
            self._clear()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        if not known.all():
            raw = data.tobytes()
            self._learn(keys[~known], [raw[a:b] for a, b in zip(starts[sample[~known]].tolist(),
                                                                ends[sample[~known]].tolist())])
            at = np.searchsorted(self._keys, keys)
        slot = at[which.ravel()]
        counts = self._count[slot].astype(np.int64)
        return self._flat[spread(self._start[slot], counts)], counts
