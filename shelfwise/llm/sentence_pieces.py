"""Encoding to and decoding from the pieces of a SentencePiece BPE model.

BPE merges the best-scored neighbouring pieces of a text until none can merge.
The same result can be found from left to right: the last piece of every prefix
is unique, and it is the one piece ending there that could stand beside
the last piece of what precedes it. An automaton finds the pieces ending at each
position, a test on the two pieces alone tells whether they can be neighbours,
and following the last pieces backwards gives the whole encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from .words import WordMemo, chunks, once_per_worker, spread

#: The sign that stands for a space in pieces.
SPACE = "▁"

#: Neighbour tests that a codec remembers.
MEMORY = 1_000_000

#: Ids decoded at once; bounds the arrays of a task.
IDS = 1 << 18


class PieceCodec:
    """Encodes and decodes with the model at ``path``: BPE with byte fallback and identity normalisation."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self._text = [model.id_to_piece(i) for i in range(len(model))]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        self._ids = {t: i for i, (t, s) in enumerate(zip(self._text, special)) if not s}
        self._score = {t: model.get_score(i) for t, i in self._ids.items()}
        self._byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._found = ahocorasick.Automaton()
        for text, i in self._ids.items():
            self._found.add_word(text, (i, len(text)))
        self._found.make_automaton()
        self._fits: dict[int, bool] = {}
        self._memo = WordMemo(self._encode_words, np.int32)

        surface = [t.replace(SPACE, " ").encode() for t in self._text]
        for i in range(len(model)):
            if model.is_control(i):
                surface[i] = b""
            elif model.is_unknown(i):
                surface[i] = " ⁇ ".encode()
        for b, i in enumerate(self._byte):
            surface[i] = bytes([b])
        self._surface = np.frombuffer(b"".join(surface), dtype=np.uint8)
        self._length = np.array([len(s) for s in surface])
        self._start = np.cumsum(self._length) - self._length

        # byte pairs that occur inside a piece; between all others a text can be cut
        self._joined = np.zeros((256, 256), dtype=bool)
        for text in self._ids:
            for form in (text.encode(), text.replace(SPACE, " ").encode()):
                pairs = np.frombuffer(form, dtype=np.uint8)
                self._joined[pairs[:-1], pairs[1:]] = True
        self._joined[0x20, 0xE2] = self._joined[0x81, 0x20] = True  # a space beside the sign itself
        self._joined[:, 0x80:0xC0] = True  # inside a character

    def _merged(self, text: str) -> list[str]:
        """Plain BPE: merge the best pair, leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            pairs = [(-self._score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """True if the two pieces stay as they are side by side; ``left`` is -1 where no merge can cross."""
        key = left * len(self._text) + right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= MEMORY:
                self._fits.clear()
            pair = [self._text[i] for i in (left, right) if i >= 0]
            known = self._fits[key] = self._merged("".join(pair)) == pair
        return known

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as the space sign."""
        last = [(-1, 0)] * (len(text) + 1)  # per prefix: its last piece and that piece's length
        for end, (piece, length) in self._found.iter(text):
            if not last[end + 1][1] and self._fit(last[end + 1 - length][0], piece):
                last[end + 1] = (piece, length)
        ids: list[int] = []
        at = len(text)
        while at:
            piece, length = last[at]
            if length:
                ids.append(piece)
            else:  # a character that is no piece: its bytes
                length = 1
                ids.extend(self._byte[b] for b in reversed(text[at - 1].encode()))
            at -= length
        return ids[::-1]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode_word(w.decode("utf-8", "replace").replace(" ", SPACE)) for w in words]
        return np.array([i for ids in found for i in ids], dtype=np.int32), np.array([len(ids) for ids in found])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, end row, ids of these texts end to end, number of ids of each text)."""
        for lo, hi, data, offsets in chunks(column):
            full = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][full], 0x20)  # the model puts a space before each text
            offsets = offsets + np.concatenate(([0], np.cumsum(full)))
            cut = np.ones(len(data), dtype=bool)
            cut[1:] = ~self._joined[data[:-1], data[1:]]
            cut[offsets[:-1][full]] = True
            starts = np.flatnonzero(cut)
            ids, counts = self._memo.values(data, starts, np.append(starts[1:], len(data)))
            ends = np.concatenate(([0], np.cumsum(counts)))
            yield lo, hi, ids, np.diff(ends[np.searchsorted(starts, offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of lists of ids laid end to end."""
        parts = [ids[at:at + IDS] for at in range(0, len(ids), IDS)]
        data = b"".join(self._surface[spread(self._start[part], self._length[part])].tobytes() for part in parts)
        ends = np.concatenate(([0], np.cumsum(self._length[ids])))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Rows (doc_id, ids) for all rows of ``docs`` (``doc_id``, ``text``); null and empty texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = once_per_worker(PieceCodec, model_path)
        for batch in batches:
            for lo, hi, ids, counts in codec.encode(batch.column(1)):
                ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    names=["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text`` to rows (doc_id, ids); null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = once_per_worker(PieceCodec, model_path)
        for batch in batches:
            counts = batch.column(1).value_lengths().fill_null(0).to_numpy()
            # runs of whole rows with about as many ids as are decoded at once
            cuts = np.flatnonzero(np.diff(np.cumsum(counts, dtype=np.int64) // IDS)) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(counts)]):
                part = batch.slice(lo, hi - lo)
                texts = codec.decode(part.column(1).flatten().to_numpy(), counts[lo:hi])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
