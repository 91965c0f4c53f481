"""Most similar documents by inverted lists with upper bounds.

Documents are dealt to blocks, and a task turns each block into one list per term: the
documents that hold it, and their weights. A query reads the lists that can add
most to a score first. Once its best documents are further ahead than
all unread lists together could add, no new document can reach them: the rest of the
lists is only looked up for the few still in the running. Common
terms weigh little and come last, so their long lists are hardly ever read.

Queries stream past a block and are never gathered, and only the best of each block are merged.

Where documents are made of the same few words, such bounds settle late and nearly every document is scored. Then terms are
gathered in buckets instead. The product of two documents' lengths in each bucket, summed, is never less than their
similarity, and one matrix product gives it for many pairs. Only pairs that may enter a list by it are scored term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import BestLists, id_array, split_seeds, stream_past

#: Documents in a block on average, and queries that pass one block in a task.
BLOCK, QUERIES = 16_384, 50_000

#: Decimals of a similarity; documents equal up to these are ranked by id.
DECIMALS = 8

#: Terms that a query shares with a document on average, from which buckets are cheaper than lists.
SHARED_TERMS = 4

#: Buckets of terms, and queries that a task holds while all documents stream past.
BUCKETS, HELD = 256, 32_768


class TermLists:
    """The inverted lists of one block: ``indices`` and ``weights`` of each document, in the order of ``ids``."""

    def __init__(self, ids: list[str], indices: list[np.ndarray], weights: list[np.ndarray]):
        order = sorted(range(len(ids)), key=ids.__getitem__)
        self.ids = [ids[i] for i in order]
        terms = np.concatenate([indices[i] for i in order])
        by_term = np.argsort(terms, kind="stable")
        self._doc = np.repeat(np.arange(len(order)), [len(indices[i]) for i in order])[by_term]
        self._weight = np.concatenate([weights[i] for i in order])[by_term]
        self._terms, self._start = np.unique(terms[by_term], return_index=True)
        self._end = np.append(self._start[1:], len(terms))
        self._highest = np.maximum.reduceat(self._weight, self._start) if len(terms) else self._weight

    def best(self, indices: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Positions and similarities of the ``n`` best documents, best first, and how many were scored at all."""
        n = min(n, len(self.ids))
        known = np.isin(indices, self._terms)
        at, weights = np.searchsorted(self._terms, indices[known]), weights[known]
        bounds = weights * self._highest[at]
        order = np.argsort(-bounds, kind="stable")
        at, weights = at[order], weights[order]
        unread = np.append(np.cumsum(bounds[order][::-1])[::-1][1:], 0.0)
        scores = np.zeros(len(self.ids))
        slack = 10.0 ** -DECIMALS
        least, read = 0.0, len(at)
        for i, (term, weight) in enumerate(zip(at, weights)):
            held = slice(self._start[term], self._end[term])
            scores[self._doc[held]] += weight * self._weight[held]
            if scores.max() > unread[i] + slack:
                least = np.partition(scores, -n)[-n]
                if least > unread[i] + slack:
                    read = i + 1
                    break
        running = np.flatnonzero(scores + (unread[read - 1] if read else 0.0) >= least - slack) if least else np.arange(len(scores))
        scored = int(np.count_nonzero(scores))
        found = scores[running]
        for term, weight in zip(at[read:], weights[read:]):
            held = self._doc[self._start[term]:self._end[term]]
            place = np.minimum(np.searchsorted(held, running), len(held) - 1)
            found += np.where(held[place] == running, weight * self._weight[self._start[term] + place], 0.0)
        found = np.round(found, DECIMALS)
        top = np.lexsort((running, -found))[:n]
        return running[top], found[top], scored


def _rows(column: pa.Array) -> list[np.ndarray]:
    """An Arrow list column as one array for each row."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


class SparseRows:
    """Sparse vectors one after another: ``terms`` and ``weights`` of all, and where each row starts and how long it is."""

    def __init__(self, indices: pa.Array, weights: pa.Array):
        self.terms, self.weights = (x.flatten().to_numpy(zero_copy_only=False) for x in (indices, weights))
        self.length = indices.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term of ``rows``: its row's place in ``rows``, and its own place in ``terms``."""
        length = self.length[rows]
        before = np.cumsum(length) - length
        return np.repeat(np.arange(len(rows)), length), np.arange(length.sum()) + np.repeat(self.start[rows] - before, length)

    def bucket_lengths(self, bucket: np.ndarray) -> np.ndarray:
        """Euclidean length of each row in each bucket; ``bucket`` gives a term's, or -1 to leave it out."""
        row, _ = self.cells(np.arange(len(self.length)))
        own = np.where(self.terms < len(bucket), bucket[np.minimum(self.terms, len(bucket) - 1)], -1)
        used = own >= 0
        squares = np.bincount(row[used] * BUCKETS + own[used], self.weights[used] ** 2, len(self.length) * BUCKETS)
        return np.sqrt(squares).astype(np.float32).reshape(-1, BUCKETS)


def term_buckets(rows: SparseRows) -> np.ndarray:
    """The bucket of every term in ``rows``: those that weigh most have their own, the others share the last quarter."""
    weight = np.bincount(rows.terms, rows.weights ** 2, 1)
    rank = np.argsort(np.argsort(-weight, kind="stable"))
    own = BUCKETS * 3 // 4 if len(weight) > BUCKETS else BUCKETS
    return np.where(weight > 0, np.where(rank < own, rank, own + rank % max(1, BUCKETS - own)), -1)


def _compare(n: int):
    """The task that ranks all documents for the queries it holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, members = split_seeds(batches)
        if seeds is None:
            return
        held = SparseRows(seeds["indices"].combine_chunks(), seeds["weights"].combine_chunks())
        bucket = term_buckets(held)
        lists = BestLists(id_array(seeds["id"]), held.bucket_lengths(bucket), {"all": np.full(len(seeds), n)}, nonnegative=True)
        for batch in members:
            docs = SparseRows(batch["indices"], batch["weights"])

            def exact(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
                asked, place = np.unique(queries, return_inverse=True)
                known = np.zeros((len(asked), len(bucket) + 1))  # the last column is for terms that no query has
                row, cell = held.cells(asked)
                known[row, held.terms[cell]] = held.weights[cell]
                pair, cell = docs.cells(found)
                products = known[place[pair], np.minimum(docs.terms[cell], len(bucket))] * docs.weights[cell]
                return np.round(np.bincount(pair, products, len(found)), DECIMALS)

            lists.take(id_array(batch["id"]), docs.bucket_lengths(bucket), exact)
        names = seeds["id"].combine_chunks()
        for _, places, rank, ids, similarities, _ in lists.results():
            yield pa.RecordBatch.from_arrays([names.take(pa.array(places)), pa.array(rank, pa.int32()), pa.array(ids, pa.string()), pa.array(similarities)],
                                             names=["query", "rank", "doc", "similarity"])
    return run


def _search(n: int):
    """The task that ranks the documents of each block for all queries that come after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, lists = None, ([], [], []), None
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            columns = batch.column(3).to_pylist(), _rows(batch.column(4)), _rows(batch.column(5))
            queries, found, scores = [], [], []
            for (block, share, is_query), *row in zip(keys, *columns):
                if place != (block, share):
                    place, held, lists = (block, share), ([], [], []), None
                if not is_query:
                    for values, value in zip(held, row):
                        values.append(value)
                elif held[0]:
                    lists = lists or TermLists(*held)
                    positions, similarities, _ = lists.best(row[1], row[2], n)
                    queries += [row[0]] * len(positions)
                    found += [lists.ids[i] for i in positions]
                    scores.append(similarities)
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries, pa.string()), pa.array(found, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))],
                names=["query", "doc", "similarity"])
    return run


def most_similar(queries: DataFrame, docs: DataFrame, n: int = 8, block: int = BLOCK) -> DataFrame:
    """The ``n`` documents with the highest dot product for each query: rows (query, rank, doc, similarity).

    ``queries`` (``query``, ``indices``, ``weights``) and ``docs`` (``doc``, ``indices``, ``weights``) are sparse vectors
    with weights of zero or more; ids are distinct strings, and rows without one are left out. Similarities have 8 decimals, and
    equal ones are ranked by id. Documents that share no term with a query count as 0 and fill up its list.
    """
    docs, queries = docs.where("doc is not null"), queries.where("query is not null")
    cores, doc_count, query_count = docs.sparkSession.sparkContext.defaultParallelism, docs.count(), queries.count()

    def held_by(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("indices").alias("term")).groupBy("term").count()

    shared = held_by(docs).join(held_by(queries).withColumnRenamed("count", "asked"), "term").agg(
        F.sum(F.col("count").cast("double") * F.col("asked"))).first()[0] or 0.0
    if shared > SHARED_TERMS * doc_count * query_count:
        columns = [F.col("indices").cast("array<int>").alias("indices"), F.col("weights").cast("array<double>").alias("weights")]
        shares = max(1, -(-query_count // HELD), min(2 * cores, -(-query_count // 256)))
        return stream_past(queries.select(F.col("query").alias("id"), *columns), docs.select(F.col("doc").alias("id"), *columns), shares).mapInArrow(
            _compare(n), "query string, rank int, doc string, similarity double")
    blocks = max(1, -(-doc_count // block))
    shares = max(1, -(-cores // blocks), -(-query_count // QUERIES))

    def dealt(rows: DataFrame, own: str, is_query: bool):
        spread = {"block": (F.pmod(F.xxhash64(own), F.lit(blocks)), blocks), "share": (F.pmod(F.xxhash64(own), F.lit(shares)), shares)}
        fixed, everywhere = ("share", "block") if is_query else ("block", "share")
        rows = rows.withColumn(fixed, spread[fixed][0].cast("int")).withColumn(
            everywhere, F.explode(F.sequence(F.lit(0), F.lit(spread[everywhere][1] - 1))))
        return rows.select("block", "share", F.lit(is_query).alias("is_query"), F.col(own).alias("id"),
                           F.col("indices").cast("array<int>").alias("indices"), F.col("weights").cast("array<double>").alias("weights"))

    rows = dealt(docs, "doc", False).union(dealt(queries, "query", True))
    found = rows.repartitionById(blocks * shares, F.col("block") * shares + F.col("share")).sortWithinPartitions("block", "share", "is_query").mapInArrow(
        _search(n), "query string, doc string, similarity double")
    best = Window.partitionBy("query").orderBy(F.desc("similarity"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("query", "rank", "doc", "similarity")
