"""Packs documents into training sequences of bounded length with little padding.

Each task cuts its documents into pieces and shares the pieces out by
Karmarkar-Karp multiway differencing: every piece starts as a partition of its
own, and the two partitions with the widest spread are merged again and again,
the fullest window of one with the emptiest of the other. The windows end up
nearly equal, so nearly all of them are nearly full. When one would exceed the
sequence length, the number of windows rises and the pieces are shared anew.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .encoding import TextEncoder
from .words import binary_rows, once_per_worker, spread

#: Windows that are balanced together. More leave less slack but take longer to merge.
WINDOWS = 64

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window number of each size, so that the sums of the windows are nearly equal."""
    n = len(sizes)
    after = np.full(n, -1)  # chains of pieces that share a window
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, dtype=np.int64)
        ends = np.full((2, windows), -1)  # first and last piece of each window's chain
        sums[0], ends[:, 0] = size, i
        heap.append((-size, i, sums, ends))
    heapq.heapify(heap)
    for step in range(n, 2 * n - 1):
        _, _, sums, ends = heapq.heappop(heap)
        _, _, other, tails = heapq.heappop(heap)
        other, tails = other[::-1], tails[:, ::-1]  # sums are kept in falling order
        both = (ends[0] >= 0) & (tails[0] >= 0)
        after[ends[1][both]] = tails[0][both]
        ends = np.stack((np.where(ends[0] >= 0, ends[0], tails[0]), np.where(tails[1] >= 0, tails[1], ends[1])))
        sums = sums + other
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), step, sums, ends[:, order]))
    out = np.zeros(n, dtype=np.int64)
    for window, piece in enumerate(heap[0][3][0].tolist() if n else []):
        while piece >= 0:
            out[piece] = window
            piece = int(after[piece])
    return out


def fill(sizes: np.ndarray, windows: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Lay sizes into their windows: (size number, start in it, length, window, offset in the window).

    What hangs over a full window is cut off and moves to windows with room.
    """
    used = [0] * (int(windows.max()) + 1)
    out, over = [], []
    for i, (size, window) in enumerate(zip(sizes.tolist(), windows.tolist())):
        length = min(size, capacity - used[window])
        if length:
            out.append((i, 0, length, window, used[window]))
            used[window] += length
        if length < size:
            over.append((i, length, size))
    free = iter([w for w, u in enumerate(used) if u < capacity])
    window = next(free, None)
    for i, start, size in over:
        while start < size:
            if used[window] == capacity:
                window = next(free)
            length = min(size - start, capacity - used[window])
            out.append((i, start, length, window, used[window]))
            used[window] += length
            start += length
    return out


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces of documents of these lengths: rows of (document, start, length, window, offset).

    Full windows are cut from a document's front; the rests are balanced over
    shared windows, ``WINDOWS`` at a time. Only the last shared window can
    be left with much room.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = spread(np.zeros(len(whole), dtype=np.int64), whole) * capacity
    parts = [np.stack([doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)], 1)]
    rest_of = np.flatnonzero(lengths % capacity)
    ends = np.cumsum(lengths[rest_of] % capacity)
    total, group = int(ends[-1]) if len(ends) else 0, WINDOWS * capacity
    bounds = np.unique(np.concatenate(([0], ends, np.arange(group, total, group))))  # rests are cut where a group ends
    owner = np.searchsorted(ends, bounds[:-1], side="right")
    inner = bounds[:-1] - np.concatenate(([0], ends))[owner]
    windows = len(doc)
    for low in range(0, total, group):
        own = np.flatnonzero((bounds[:-1] >= low) & (bounds[:-1] < low + group))
        sizes = np.diff(bounds)[own]
        count = -(-int(sizes.sum()) // capacity)
        laid = np.array(fill(sizes, balance(sizes, count), capacity), dtype=np.int64)
        source = own[laid[:, 0]]
        document = rest_of[owner[source]]
        laid[:, 0], laid[:, 3] = document, laid[:, 3] + windows
        laid[:, 1] += whole[document] * capacity + inner[source]
        parts.append(laid)
        windows += count
    return np.concatenate(parts)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut and pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    A document's ids are those of its whole text and ``end_id``; a null text is
    an empty one. Each id lies in exactly one piece. Per piece: where it
    starts in its document, its ids as little-endian unsigned 32-bit integers,
    its sequence and its gapless offset there. Sequence ids are unique but not
    consecutive. Texts are packed where Spark reads them, without a shuffle.
    Repeated rows are packed as often as they come; an empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(TextEncoder, tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for lo, hi, ids, counts in encoder.encode(batch.column(1)):
                ids = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
                counts = counts + 1
                piece = pack_lengths(counts, capacity)
                doc, start, length, window, offset = piece.T
                first = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo).take(pa.array(doc)), pa.array(start), pa.array(length),
                    binary_rows(ids[spread(first[doc] + start, length)], length).cast(pa.binary()),
                    pa.array(counts[doc]), pa.array(window + sequence), pa.array(offset),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += int(window.max()) + 1

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
