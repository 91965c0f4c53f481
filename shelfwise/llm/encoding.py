"""Token ids of whole texts by a byte-level BPE tokenizer file.

The tokenizer splits a text into words, numbers and runs of signs before it
merges bytes. Where such a piece surely begins, a text can be cut without
changing its ids, so ``TextEncoder`` has the tokenizers library encode each
distinct piece once instead of every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import WordMemo, chunks

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
#: First bytes of the characters that include all white space beyond ASCII.
_WIDE = b"\xc2\xe1\xe2\xe3"
_MAYBE_WHITE = np.zeros(256, dtype=bool)
_MAYBE_WHITE[list(_WIDE)] = True
#: 1 letters, 2 digits, 3 signs. Apostrophes open contractions and bars stand in special tokens, so they stay 0.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(range(0x21, 0x7F))] = 3
_KIND[list(range(0x30, 0x3A))] = 2
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[list(b"'|")] = 0


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where texts can be cut without changing their ids.

    These are text starts, lone spaces, both sides of lone line breaks, and
    changes between ASCII letters, digits and signs.
    """
    alone = (data == 0x20) | (data == 0x0A)
    alone[-1:] = False
    alone[:1] = False
    alone[1:] &= ~_WHITE[data[:-1]]
    alone[:-1] &= ~(_WHITE | _MAYBE_WHITE)[data[1:]]
    alone[2:] &= ~_MAYBE_WHITE[data[:-2]]
    alone[3:] &= ~_MAYBE_WHITE[data[:-3]]
    cut = alone.copy()
    cut[1:] |= alone[:-1] & (data[:-1] == 0x0A)
    kind = _KIND[data]
    cut[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def _is_line(piece: bytes) -> bool:
    """True for a piece that the tokenizer treats alike between line breaks and inside its text."""
    body = piece[1:] if piece[:1] == b" " else piece
    return body.split() == [body] and b"|" not in body and not any(c in body for c in _WIDE)


class TextEncoder:
    """Encodes text columns with the tokenizer file at ``path``; special tokens are not added."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._break = self._ids("\n")[0]
        self._memo = WordMemo(self._encode_pieces, self.dtype)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces: most are encoded together as lines of one text, the others one by one."""
        counts = np.zeros(len(pieces), dtype=np.int64)
        as_line = np.array([_is_line(p) for p in pieces], dtype=bool)
        lines = b"\n".join(p for p, line in zip(pieces, as_line) if line)
        ids = np.array(self._ids(lines.decode("utf-8", "replace") + "\n"), dtype=self.dtype)
        ends = np.flatnonzero(ids == self._break)[:as_line.sum()]
        counts[as_line] = np.diff(ends, prepend=-1) - 1
        rest = [np.array(self._ids(p.decode("utf-8", "replace")), dtype=self.dtype)
                for p, line in zip(pieces, as_line) if not line]
        counts[~as_line] = [len(r) for r in rest]
        out = np.empty(int(counts.sum()), dtype=self.dtype)
        from_lines = np.repeat(as_line, counts)
        out[from_lines] = ids[ids != self._break]
        out[~from_lines] = np.concatenate([*rest, out[:0]])
        return out, counts

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, end row, ids of these texts end to end, number of ids of each text)."""
        for lo, hi, data, offsets in chunks(column):
            starts = piece_starts(data, offsets)
            ids, counts = self._memo.values(data, starts, np.append(starts[1:], len(data)))
            ends = np.concatenate(([0], np.cumsum(counts)))
            yield lo, hi, ids, np.diff(ends[np.searchsorted(starts, offsets)])
