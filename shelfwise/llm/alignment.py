"""Aligns the tokens of two tokenizers over the same text.

Tokens of a byte-level BPE (A) and of a SentencePiece model (B) are linked where they
cover common bytes, and a text is cut into groups where tokens of both end.

Links are found by merging the two token sequences of all texts of a batch in
lockstep: one vector holds each text's place in A, another that in B, and a step
links the tokens at these places and moves on behind the one that ends first. Texts
that are done leave the vectors. A long text takes part as several stretches, so the
number of steps is bounded.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import reliable_checkpoint, work_path
from .encoding import TextEncoder
from .sentence_pieces import SPACE, PieceCodec
from .words import binary_rows, chunks, once_per_worker, spread

#: Most A tokens in a stretch of a text.
STRETCH = 256

#: Most tokens merged at once, unless a single text has more.
TOKENS = 1 << 17

#: The commonest pairs of linked ids that each task holds in memory; others are looked up by a join.
COMMON = 1 << 20

#: Pairs gathered in a task before it hands on their counts.
GATHERED = 1 << 22


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of texts that lie end to end.

    Takes the byte position after each token of A and of B, and each text's first A token
    (one more at the end). Returns the tokens of every link (a, b), and the tokens behind
    which every cut falls (a, b), in order.
    """
    lengths = np.diff(first_a)
    parts = -(-lengths // STRETCH)
    a = np.repeat(first_a[:-1], parts) + STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.minimum(a + STRETCH, np.repeat(first_a[1:], parts))
    b = np.searchsorted(ends_b, np.concatenate(([0], ends_a))[a], side="right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        gap = ends_a[a] - ends_b[b]
        cuts.append(a[gap == 0])
        a, b = a + (gap <= 0), b + (gap >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    linked = [np.concatenate([link[i] for link in links] or [first_a[:0]]) for i in (0, 1)]
    cut = np.sort(np.concatenate([*cuts, first_a[:0]]))
    return *linked, cut, np.searchsorted(ends_b, ends_a[cut])


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # printable Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes in turn
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if set(token) <= byte.keys():  # special tokens are never used, so theirs may stay empty
            tokens[i] = bytes(byte[c] for c in token)
    return tokens


def piece_tokens(path: str) -> list[bytes]:
    """The bytes of every piece of a SentencePiece model."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    return [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]


class _Tokens:
    """Bytes of a vocabulary's tokens, to compare ids with the text that they stand for."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens])
        self.dtype = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        self._start = np.cumsum(self.length) - self.length
        self._data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spell(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its ids' bytes are the text."""
        lengths = self.length[ids]
        text = np.repeat(np.arange(len(counts)), counts)
        right = np.bincount(text, lengths, len(counts)) == np.diff(offsets)
        used = ids[right[text]]
        kept = np.repeat(right, np.diff(offsets))
        wrong = np.flatnonzero(self._data[spread(self._start[used], self.length[used])] != data[kept])
        right[np.searchsorted(offsets, np.flatnonzero(kept)[wrong], side="right") - 1] = False
        return right


class PlainEncoder(TextEncoder):
    """A ``TextEncoder`` that reads the names of special tokens in a text as ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True


class Aligner:
    """Encodes texts with both tokenizers, and merges what they give."""

    def __init__(self, byte_path: str, piece_path: str):
        self._paths = byte_path, piece_path
        self._tokens = _Tokens(byte_level_tokens(byte_path)), _Tokens(piece_tokens(piece_path))
        size = max(len(tokens.length) for tokens in self._tokens)
        self._names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], dtype=object)
        self._size = size

    @cached_property
    def _encoders(self) -> tuple[TextEncoder, PieceCodec]:
        return PlainEncoder(self._paths[0]), PieceCodec(self._paths[1])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        """Yield (first row, end row, A ids and B ids of each text in binary) for runs of texts.

        A space stands before each text. Texts that are null, empty or not given back by both have no ids.
        """
        for lo, hi, data, offsets in chunks(column):
            texts = column.slice(lo, hi - lo)
            full = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][full], 0x20)
            offsets = offsets + np.concatenate(([0], np.cumsum(full)))
            spaced = binary_rows(data, np.diff(offsets))
            found = []
            for encoder, given in zip(self._encoders, (spaced, texts)):
                _, _, ids, counts = zip(*encoder.encode(given))
                found.append((np.concatenate(ids).astype(np.int32), np.concatenate(counts)))
            right = np.all([tokens.spell(*own, data, offsets) for tokens, own in zip(self._tokens, found)], axis=0)
            yield lo, hi, [binary_rows(ids[np.repeat(right, counts)].astype(tokens.dtype), counts * right).cast(pa.binary())
                           for tokens, (ids, counts) in zip(self._tokens, found)]

    def merged(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield (first row, end row, ids, first tokens, links, cuts) for runs of rows (``a``, ``b``) of about ``TOKENS`` tokens.

        Each but the rows is a pair for A and B.
        """
        self.__dict__.pop("_encoders", None)  # what they remember would only take up memory here
        for lo, hi, *_ in chunks(batch.column("a"), TOKENS * self._tokens[0].dtype.itemsize):
            ids, first = [], []
            for name, tokens in zip("ab", self._tokens):
                (_, _, data, offsets), = chunks(batch.column(name).slice(lo, hi - lo), sys.maxsize >> 1)
                ids.append(data.view(tokens.dtype))
                first.append(offsets // tokens.dtype.itemsize)
            ends = [np.cumsum(tokens.length[own]) for tokens, own in zip(self._tokens, ids)]
            links_a, links_b, cuts_a, cuts_b = merge(*ends, first[0])
            yield lo, hi, ids, first, (links_a, links_b), (cuts_a, cuts_b)

    def written(self, ids: list[np.ndarray], first: list[np.ndarray], cuts: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        before = [np.concatenate(([0], cut + 1)) for cut in cuts]  # tokens before each group
        for own, other, sign in ((0, before[1][:-1], 1), (1, before[0][1:], 2)):
            signs = np.zeros(len(ids[own]), dtype=np.int64)
            signs[cuts[own]] = sign * self._size
            codes[np.arange(len(ids[own])) + np.repeat(other, np.diff(before[own]))] = ids[own] + signs
        names, ends = self._names[codes].tolist(), (first[0] + first[1]).tolist()
        return ["".join(names[a:b])[:-1] for a, b in zip(ends, ends[1:])]


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair once, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    new = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))[:len(pairs)])
    return pairs[new], np.add.reduceat(counts, new) if len(new) else counts


def _linked_ids(ids: list[np.ndarray], links: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return ids[0][links[0]].astype(np.int64) << 32 | ids[1][links[1]].astype(np.int64)


def encode_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Save the ids of all ``docs`` (``doc_id``, ``text``) in both tokenizers: rows (doc_id, digest, a, b).

    Ids are unsigned little-endian integers of 16 bits, or of 32 where a vocabulary needs them. ``digest`` tells
    the texts of one id apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(Aligner, byte_path, piece_path)
        for batch in batches:
            for lo, hi, ids in aligner.encode(batch.column(2)):
                yield pa.RecordBatch.from_arrays([c.slice(lo, hi - lo) for c in batch.columns[:2]] + ids, names=["doc_id", "digest", "a", "b"])

    path = work_path(docs.sparkSession, "token-pairs")
    docs.select(F.col("doc_id").cast("long"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"), "text").mapInArrow(
        run, "doc_id long, digest string, a binary, b binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def aligned_groups(encoded: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align all rows of ``encode_documents``.

    Returns doc_id, digest, n_a, n_b, n_groups, n_links, and ``groups``: the ids of each group, as
    ``a1,a2|b1;a3|b2,b3``. A text without tokens has none, and an empty string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(Aligner, byte_path, piece_path)
        for batch in batches:
            for lo, hi, ids, first, links, cuts in aligner.merged(batch):
                text = np.repeat(np.arange(hi - lo), np.diff(first[0]))
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(lo, hi - lo) for c in batch.columns[:2]), *(pa.array(np.diff(f)) for f in first),
                    pa.array(np.bincount(text[cuts[0]], minlength=hi - lo)), pa.array(np.bincount(text[links[0]], minlength=hi - lo)),
                    pa.array(aligner.written(ids, first, cuts), pa.string()),
                ], names=["doc_id", "digest", "n_a", "n_b", "n_groups", "n_links", "groups"])

    return encoded.select("doc_id", "digest", "a", "b").mapInArrow(
        run, "doc_id long, digest string, n_a long, n_b long, n_groups long, n_links long, groups string")


def pair_counts(encoded: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``encode_documents``.

    Returns pair (the A id shifted by 32 bits, and the B id), n, and best: whether no other A id is linked to the B id more often.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(Aligner, byte_path, piece_path)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, ids, _, links, _ in aligner.merged(batch):
                found, n = np.unique(_linked_ids(ids, links), return_counts=True)
                pairs, counts = _summed(np.concatenate((pairs, found)), np.concatenate((counts, n)))
                if len(pairs) > GATHERED:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    counted = encoded.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    of_piece = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # at most one row for each A id
    return reliable_checkpoint(counted.withColumn("best", F.col("n") == F.max("n").over(of_piece)))


def link_support(encoded: DataFrame, pairs: DataFrame, byte_path: str, piece_path: str, common: int = COMMON) -> DataFrame:
    """How well the links of each text agree with those of the whole corpus.

    Takes ``encode_documents`` and ``pair_counts``. Returns, once for each (doc_id, digest), n_best (links of a
    pair that is the best of its B id) and count_sum (the sum of the counts of all links' pairs).

    Tasks hold the ``common`` commonest pairs at most. The few links of other pairs are counted by a join.
    """
    spark = encoded.sparkSession
    digits = F.length(F.bin("n"))
    least, held = 65, 0
    for row in sorted(pairs.groupBy(digits.alias("digits")).count().collect(), reverse=True):
        held += row["count"]
        if held > common:
            break
        least = row.digits
    known = pairs.where(digits >= least).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([known.column(name).to_numpy() for name in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(Aligner, byte_path, piece_path)
        keys, counts, best = table.value
        for batch in batches:
            for lo, hi, ids, first, links, _ in aligner.merged(batch):
                text = np.repeat(np.arange(hi - lo), np.diff(first[0]))[links[0]]
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(hi - lo + 1))
                found, which = np.unique(_linked_ids(ids, links)[order], return_inverse=True)
                at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                held = keys[at] == found if len(keys) else np.zeros(len(found), dtype=bool)
                sums = [np.concatenate(([0], np.cumsum(np.where(held, values[at] if len(keys) else 0, 0)[which])))[ends]
                        for values in (best.astype(np.int64), counts)]
                rare = ~held[which]
                rest = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare)))[ends].astype(np.int32)), pa.array(found[which[rare]]))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(lo, hi - lo) for c in batch.columns[:2]), *(pa.array(np.diff(s)) for s in sums), rest],
                    names=["doc_id", "digest", "n_best", "count_sum", "rest"])

    rows = reliable_checkpoint(encoded.select("doc_id", "digest", "a", "b").mapInArrow(
        run, "doc_id long, digest string, n_best long, count_sum long, rest array<long>").dropDuplicates(["doc_id", "digest"]))
    rare = rows.select("doc_id", "digest", F.explode("rest").alias("pair")).groupBy("doc_id", "digest", "pair").count().join(pairs, "pair")
    return rows.drop("rest").unionByName(rare.select(
        "doc_id", "digest", F.expr("if(best, count, 0)").alias("n_best"), F.expr("n * count").alias("count_sum"))).groupBy(
        "doc_id", "digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
