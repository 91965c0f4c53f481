"""Near-duplicate vectors by product quantisation.

Vectors are dealt to inverted lists by their nearest coarse centroid, and what
is left after the centroid is coded by the nearest entry of a small codebook in each subspace.
Every vector then searches its own list and the lists just across a border.
In a list, table look-ups give the distance to each code; with the known
error of the code that bounds the true distance, so only vectors that can be
near enough are compared exactly.

How wide a border is follows from the table: the exact links of some queries to all
vectors are found first, and the lists searched are widened until they hold nearly all of these.

Equal vectors are searched once, and vectors of each length apart. A task returns counts and the links that connect what
it found connected, never all pairs, and long lists are searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .components import with_components
from .words import binary_rows

#: Most vectors that centroids and codebooks are fitted on; all vectors are indexed.
SAMPLE = 16_384

#: Most coarse centroids; there are as many as the square root of the number of vectors.
LISTS = 4096

SUBSPACES, CODES = 8, 256

#: Most vectors of a list in a block.
BLOCK = 4096

#: Standard deviations of a random step of the largest linked distance, in the
#: direction of a neighbouring list, within which both of its ends are found at least.
REACH = 4.0

#: Vectors whose links to all others are measured, and the share of these links that must be found.
QUERIES, RECALL = 512, 0.995

#: Steps in which borders are widened, as a share of the largest linked distance, and bands of cosines measured apart.
STEP, BANDS = 1 / 128, 5


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all points to all centres, and each point's nearest centre."""
    squares = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return squares, squares.argmin(axis=1)


def cluster(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters (k-means); with fewer points, the points."""
    centres = points[np.random.default_rng(1).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)[1]
        sizes = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
        centres[filled] = sums / sizes[filled, None]
    return centres


class Quantiser:
    """Coarse centroids, subspace codebooks and the rule for which lists a vector searches."""

    def __init__(self, sample: np.ndarray, lists: int, least_cosine: float):
        self.least_cosine = least_cosine
        self.radius = float(np.sqrt(2 - 2 * least_cosine))
        self.centres = cluster(sample, lists)
        rest = sample - self.centres[nearest(sample, self.centres)[1]]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [cluster(rest[:, part], CODES) for part in self.parts]
        self.margin = REACH / 2 * self.radius / np.sqrt(sample.shape[1])
        self.apart = np.sqrt(np.maximum(nearest(self.centres, self.centres)[0], 1e-12))

    def borders(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's own list, and how far away the border to every list is."""
        squares, own = nearest(points, self.centres)
        return own, (squares - squares[np.arange(len(points)), own][:, None]) / (2 * self.apart[own])

    def searched(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's own list, and which lists it searches (rows of flags).

        A list is searched if the border to it is less than ``margin`` away. Of two
        linked vectors on either side of a border, one searches the
        other's list unless they are more than twice that apart across it.
        """
        own, border = self.borders(points)
        flags = border <= self.margin
        flags[np.arange(len(points)), own] = True
        return own, flags

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what is left after the centroid, and the distance that they miss."""
        codes = np.stack([nearest(rest[:, part], book)[1] for part, book in zip(self.parts, self.books)], axis=1)
        back = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return codes, np.sqrt(((rest - back) ** 2).sum(axis=1))


def search_list(quantiser: Quantiser, at: int, keys: np.ndarray, copies: np.ndarray, vectors: np.ndarray,
                query_keys: np.ndarray, query_copies: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Linked copies of each query and of each vector, and links that connect what is connected, from one block of list ``at``.

    A query counts what it finds. What it finds counts the query only if it will not search the query's list itself.
    """
    codes, missed = quantiser.encode(vectors - quantiser.centres[at])
    codes = codes + np.arange(codes.shape[1]) * CODES
    returns = quantiser.searched(vectors)[1]
    homes = quantiser.searched(queries)[0]
    found, back = np.zeros(len(queries), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
    links: list[tuple[int, int]] = []
    group = np.arange(len(vectors))  # the first vector that each is known to be connected with

    table = np.full((len(quantiser.books), CODES), np.inf)
    for row, (key, query, home) in enumerate(zip(query_keys.tolist(), queries, homes.tolist())):
        rest = query - quantiser.centres[at]
        for i, (part, book) in enumerate(zip(quantiser.parts, quantiser.books)):
            table[i, :len(book)] = ((book - rest[part]) ** 2).sum(axis=1)
        near = np.flatnonzero(np.sqrt(table.ravel()[codes].sum(axis=1)) <= quantiser.radius + missed + 1e-9)
        near = near[vectors[near] @ query >= quantiser.least_cosine]
        others = near[keys[near] != key]
        if not len(others):
            continue
        found[row] = copies[others].sum()
        back[others[~returns[others, home]]] += query_copies[row]
        first, *joined = np.unique(group[near]).tolist()
        if len(others) == len(near):  # the query is not in this block itself
            links.append((key, int(keys[first])))
        if joined:
            links.extend((int(keys[first]), int(keys[other])) for other in joined)
            group[np.isin(group, joined)] = first
    return found, back, links


def near_vectors(table: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) of at least this cosine, in double precision.

    Returns per row vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links lead to) and kept (true for the row of that id). Vectors that are null, zero
    or hold null or non-finite components link with nothing, and others only with
    vectors of their own length. A row without an id has no component_id and is kept.
    """
    spark = table.sparkSession
    usable = F.expr("""embedding is not null and forall(embedding, x -> x is not null and not isnan(x)
        and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)""")
    rows = reliable_checkpoint(table.select(
        F.col("vec_id").cast("long"), F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding")))
    rows = rows.withColumn("key", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    classes = reliable_checkpoint(rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    pairs = spark.createDataFrame([], "key long, other long, links long")
    lengths = classes.groupBy(F.size("embedding").alias("size")).count().where("count > 1").orderBy("size")
    for size, count in lengths.collect():  # one row for each length, of which a table has few
        pairs = pairs.union(_linked(classes.where(F.size("embedding") == size), size, count, least_cosine))
    linked = pairs.where("other is null").groupBy("key").agg(F.sum("links").alias("linked"))
    counted = rows.drop("embedding").join(classes.select("key", "copies"), "key", "left").join(linked, "key", "left")
    counted = counted.select("key", "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    links = pairs.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b"))
    return with_components(counted, links, "vec_id")


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow list column as rows of length one, scaled first so that squares stay finite."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.sqrt((points ** 2).sum(axis=1, keepdims=True))


def _linked(classes: DataFrame, size: int, count: int, least_cosine: float) -> DataFrame:
    """Search all ``count`` distinct vectors of one length: rows (key, null, links) and (key, other, null)."""
    sample = classes.orderBy("key").limit(SAMPLE).select("embedding").toArrow().column(0)
    points = _unit(sample, size)
    quantiser = Quantiser(points, min(LISTS, int(np.ceil(np.sqrt(count)))), least_cosine)
    quantiser.margin = max(quantiser.margin, _measured_margin(classes, quantiser, points[:QUERIES], size))
    return reliable_checkpoint(_searched(classes, quantiser, size).mapInArrow(
        _searcher(quantiser, size), "key long, other long, links long"))


def _measured_margin(classes: DataFrame, quantiser: Quantiser, queries: np.ndarray, size: int) -> float:
    """The margin at which ``RECALL`` of the links between ``queries`` and all vectors are found, in every band of cosines."""
    query_lists, query_borders = quantiser.borders(queries)
    step = STEP * quantiser.radius

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _unit(batch.column(0), size)
            cosines = points @ queries.T
            who, query = np.nonzero(cosines >= quantiser.least_cosine)
            linked, row = np.unique(who, return_inverse=True)
            lists, borders = quantiser.borders(points[linked])
            needed = np.minimum(borders[row, query_lists[query]], query_borders[query, lists[row]])
            steps = np.ceil(np.maximum(needed, 0) / step).astype(np.int64)
            share = (cosines[who, query] - quantiser.least_cosine) / (1 - quantiser.least_cosine + 1e-12)
            band = np.clip((share * BANDS).astype(np.int64), 0, BANDS - 1)
            found, times = np.unique(steps * BANDS + band, return_counts=True)
            yield pa.RecordBatch.from_pydict({"band": found % BANDS, "steps": found // BANDS, "links": times})

    counted = classes.select("embedding").mapInArrow(measure, "band long, steps long, links long").groupBy(
        "band", "steps").agg(F.sum("links").alias("links")).toPandas().sort_values("steps")
    widest = 0
    for _, band in counted.groupby("band"):
        reached = band.links.cumsum() / band.links.sum()
        widest = max(widest, int(band.steps[reached >= RECALL].min()))
    return widest * step


def _searched(classes: DataFrame, quantiser: Quantiser, size: int) -> DataFrame:
    """Rows sorted by list and block: first the vectors in it, then those that search it."""
    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.bincount(quantiser.searched(_unit(batch.column(0), size))[0])
            yield pa.RecordBatch.from_pydict({"list": np.flatnonzero(own), "size": own[own > 0]})

    sizes = classes.select("embedding").mapInArrow(homes, "list long, size long").groupBy("list").agg(F.sum("size").alias("size"))
    blocks = np.ones(len(quantiser.centres), dtype=np.int64)  # one number for each of at most LISTS lists
    for row in sizes.collect():
        blocks[row["list"]] = -(-row["size"] // BLOCK)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, keys = _unit(batch.column(2), size), batch.column(0).to_numpy()
            own, flags = quantiser.searched(points)
            who, where = np.nonzero(flags)
            repeat = blocks[where]
            who, where = np.repeat(who, repeat), np.repeat(where, repeat)
            block = np.arange(len(who)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
            rows = np.concatenate((np.arange(len(keys)), who))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((own, where))), pa.array(np.concatenate((keys % blocks[own], block))),
                pa.array(np.repeat([0, 1], [len(keys), len(who)])), pa.array(keys[rows]), batch.column(1).take(pa.array(rows)),
                binary_rows(points[rows].ravel(), np.full(len(rows), size)).cast(pa.binary()),
            ], names=["list", "block", "query", "key", "copies", "vector"])

    dealt = classes.select("key", "copies", "embedding").mapInArrow(
        deal, "list long, block long, query long, key long, copies long, vector binary")
    return dealt.repartition("list", "block").sortWithinPartitions("list", "block", "query")


def _searcher(quantiser: Quantiser, size: int):
    """The task that searches each block for all vectors that come after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # keys, copies and vectors of the current block
        place = None
        for batch in batches:
            at, block, query, keys, copies = (batch.column(i).to_numpy() for i in range(5))
            vectors = np.frombuffer(b"".join(batch.column(5).to_pylist()), dtype=np.float64).reshape(-1, size)
            edges = np.flatnonzero(np.diff(at) | np.diff(block) | np.diff(query)) + 1
            for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), len(at)]):
                part = [keys[lo:hi], copies[lo:hi], vectors[lo:hi]]
                if query[lo] == 0:
                    same = place == (at[lo], block[lo])
                    held = [np.concatenate(pair) for pair in zip(held, part)] if same else part
                    place = (at[lo], block[lo])
                elif place == (at[lo], block[lo]):
                    found, back, links = search_list(quantiser, int(at[lo]), *held, *part)
                    counts = np.concatenate((found, back))
                    counted = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array([*np.concatenate((part[0], held[0]))[counted].tolist(), *(a for a, _ in links)], pa.int64()),
                        "other": pa.array([*[None] * len(counted), *(b for _, b in links)], pa.int64()),
                        "links": pa.array([*counts[counted].tolist(), *[None] * len(links)], pa.int64())})
    return run
