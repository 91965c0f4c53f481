"""Sets of five-word shingles and their MinHash signatures.

Words are runs without ASCII white space, with A-Z read as a-z. A text's set
holds every distinct run of five neighbouring words; a text of fewer words has
its whole sequence as its one shingle, and a text without words has none.
Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import LOWER_CODES, chunks, mix, plain_words, span_hashes

WORDS = 5

#: Hash functions of a signature: 32 bands of 4 find a pair of similarity 0.75 but for 5 in a million.
BANDS, ROWS = 32, 4

_STEP = np.uint64(0xD6E8FEB86659FD93)
_FLIPS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = mix(_FLIPS) | np.uint64(1)

#: Shingles hashed at once for a signature; bounds memory for very long texts.
_SLICE = 4096


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in turn; null is a text without words."""
    for _, _, data, offsets in chunks(column):
        starts, ends, first = plain_words(data, offsets)
        words = span_hashes(data, starts, ends, LOWER_CODES)
        runs = words.copy()
        for k in range(1, WORDS):  # runs[i] covers words i to i + 4, or fewer at the end
            runs = runs * _STEP
            runs[:len(runs) - k] += words[k:]
        runs = mix(runs)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mix(np.array([short * _STEP + word]))[0]
                yield np.array([short])
            else:
                yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set that is not empty, as unsigned 32-bit integers."""
    least = np.full(len(_FLIPS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), _SLICE):
        hashed = (shingles[at:at + _SLICE] ^ _FLIPS[:, None]) * _FACTORS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature (rows)."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for row in signatures.reshape(len(signatures), BANDS, ROWS).transpose(2, 0, 1):
        keys = mix(keys * _STEP + row)
    return keys
