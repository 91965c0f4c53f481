"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix, and the middle is moved to
the end, behind marks that say which part is which. Cuts fall between units: a
word with the white space before it, or white space that ends a text. A share of
the texts stays plain.

The work is done on whole Arrow batches: all units of a batch lie in one flat
array, where each knows its text and its place there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import binary_rows, chunks, plain_words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that follow from the seed and a row's id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]


def units(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The units of each text, as lists, from the bytes of all texts and where each begins."""
    border = np.zeros(len(data) + 1, dtype=bool)
    border[plain_words(data, offsets)[1]] = border[offsets] = True
    borders = np.flatnonzero(border)
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(borders, offsets)), binary_rows(data, np.diff(borders)).cast(pa.binary()))


def _joined(values: pa.Array, text: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen units of each of ``n`` texts, joined."""
    ends = np.concatenate(([0], np.cumsum(np.bincount(text[chosen], minlength=n))))
    lists = pa.LargeListArray.from_arrays(pa.array(ends), pc.filter(values, pa.array(chosen)))
    return pc.binary_join(lists, b"")


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray], rate: int, suffix_first: int) -> pa.RecordBatch:
    """Rearrange texts, given as bytes and where each begins, by four random numbers for each."""
    texts, lists = binary_rows(data, np.diff(offsets)).cast(pa.binary()), units(data, offsets)
    count = pc.list_value_length(lists).to_numpy()
    marked = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in (PREFIX, SUFFIX, MIDDLE)]
    moved = (count > 0) & (draws[2] % 100 < rate) & ~np.any(marked, axis=0)
    form = np.where(moved, np.where(draws[3] % 100 < suffix_first, "spm", "psm"), "plain")

    chosen = pc.filter(lists, pa.array(moved))
    n, size = len(chosen), count[moved]
    text = pc.list_parent_indices(chosen).to_numpy()
    place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
    cuts = np.sort([draws[0][moved] % (size + 1), draws[1][moved] % (size + 1)], axis=0)
    part = (place >= cuts[0][text]).astype(np.int8) + (place >= cuts[1][text])
    prefix, middle, suffix = (_joined(pc.list_flatten(chosen), text, part == i, n) for i in range(3))

    first = pa.array(form[moved] == "spm")
    out = pc.binary_join_element_wise(
        pc.if_else(first, SUFFIX.encode(), PREFIX.encode()), pc.if_else(first, suffix, prefix),
        pc.if_else(first, PREFIX.encode(), SUFFIX.encode()), pc.if_else(first, prefix, suffix), MIDDLE.encode(), middle, b"")
    mask = pa.array(moved)

    def placed(values: pa.Array, rest: pa.Array) -> pa.Array:
        return pc.replace_with_mask(rest, mask, values)

    def chars(values: pa.Array) -> pa.Array:
        return placed(pc.utf8_length(values.cast(pa.string())).cast(pa.int64()), pa.nulls(len(texts), pa.int64()))

    return pa.RecordBatch.from_arrays(
        [pa.array(count), pa.array(form), chars(prefix), chars(middle), placed(out.cast(texts.type), texts).cast(pa.string())],
        names=["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange all ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: doc_id, n (units of the text), form, prefix_chars, middle_chars
    (code points; null for plain texts) and output. ``rate`` percent of the texts are rearranged,
    and ``suffix_first`` percent of those begin with the suffix (form ``spm``, else ``psm``). A text
    stays as it is (``plain``) if it is empty or holds one of the marks; a null text is an empty one.
    The result depends only on the seed, the id and the text, so repeated rows give the same again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = [column.to_numpy() for column in batch.columns[2:]]
            for lo, hi, data, offsets in chunks(batch.column(1)):
                out = rearrange(data, offsets, [d[lo:hi] for d in draws], rate, suffix_first)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *out.columns],
                                                 names=["doc_id", *out.schema.names])

    return docs.select(F.col("doc_id").cast("long"), "text", *_draws(seed)).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, "<[PSM]>", -1)  # nothing stands before the first mark
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
