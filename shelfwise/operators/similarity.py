"""Cosine similarity between catalogue items.

Items are dealt to shares by a hash. A task holds one share, and all items stream past it, so
memory per task is set by the share's size, not by the catalogue, and no key can grow hot.

Two outputs are offered:

* ``all_pairs``: every unordered pair once (the edge table);
* ``top_neighbours``: for every seed item, its best candidates by
  (score desc, id asc), exact, with a per-seed depth. A task returns finished lists.

Similarity is the cosine of two vectors rounded to 8 decimals, then clamped
to [0, 1]. Missing and all-zero vectors score 0.0 with everything. An
optional per-candidate bonus (for example a trust score) is added to the
similarity, and the sum rounded to 8 decimals, to form the ranking score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .ranking import TILE, BestLists, id_array, split_seeds, stream_past

# Items per block where blocks are compared whole. Seeds are compared in chunks of CHUNK_ROWS to
# bound the similarity matrix held at once.
DEFAULT_BLOCK_ROWS = 16384
CHUNK_ROWS = 2048
# Cells (seed x candidate) scored at once: bounds a task's matrices to ~64 MB each.
CHUNK_CELLS = 8_000_000
MIN_BLOCK_ROWS = 256

# Items, and numbers in their vectors, that a task holds while all items stream past.
SHARE_ROWS, SHARE_NUMBERS = 65536, 8_000_000


def block_count(items: DataFrame, block_rows: int = SHARE_ROWS) -> int:
    """Number of shares: about ``block_rows`` items or ``SHARE_NUMBERS`` numbers in each, and two
    shares per core, but none under ``MIN_BLOCK_ROWS`` items only to occupy more cores."""
    n, size = items.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    cores = items.sparkSession.sparkContext.defaultParallelism
    by_cores = min(2 * cores, math.ceil(n / MIN_BLOCK_ROWS))
    return max(1, math.ceil(n / block_rows), math.ceil(n * max(size or 0, 0) / SHARE_NUMBERS), by_cores)


#: Upper limit of the shuffle partitions where blocks are compared.
PARTITIONS_PER_CORE = 32


def _round8(x: np.ndarray) -> np.ndarray:
    # half-up rounding at 8 decimals, as Spark's round()
    return np.floor(x * 1e8 + 0.5) / 1e8


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    """Unit-length rows (zeros for missing or zero vectors)."""
    vecs = list(pdf["vec"])
    m = np.zeros((len(vecs), next((len(v) for v in vecs if v is not None), 1)))
    for r, v in enumerate(vecs):
        if v is not None and len(v):
            m[r, :len(v)] = np.asarray(v, dtype=np.float64)
    norms = np.linalg.norm(m, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    return m / safe[:, None]


def _arrow_matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Unit-length rows (zeros for missing, zero or non-finite vectors) of an Arrow list column, cut or filled up to ``width``."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    m = np.zeros((len(column), max(1, int(lengths.max(initial=0)))))
    m[np.arange(m.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    norms = np.linalg.norm(m, axis=1)
    usable = np.isfinite(norms) & (norms > 0)
    m = np.where(usable[:, None], m, 0.0) / np.where(usable, norms, 1.0)[:, None]
    width = width or m.shape[1]
    return m[:, :width] if m.shape[1] >= width else np.pad(m, ((0, 0), (0, width - m.shape[1])))


def _chunk_rows(candidates: int) -> int:
    return max(1, min(CHUNK_ROWS, CHUNK_CELLS // max(1, candidates)))


def all_pairs(items: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every unordered pair of distinct items with its similarity.

    items: ``id`` string plus ``vec`` array<double>; vectors may be null.
    Output: product1_id < product2_id, similarity_score.

    A task holds one of ``blocks`` shares and returns its pairs with larger ids a few at a time.
    """
    blocks = blocks or block_count(items)
    items = items.select("id", "vec")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, members = split_seeds(batches)
        if seeds is None:
            return
        ids, held = id_array(seeds["id"]), _arrow_matrix(seeds["vec"].combine_chunks())
        names = seeds["id"].combine_chunks()
        for batch in members:
            others, right = id_array(batch["id"]), _arrow_matrix(batch["vec"], held.shape[1]).T
            smaller = np.searchsorted(ids, others[-1])  # seeds with a smaller id than the last member
            for start in range(0, smaller, TILE):
                tile = slice(start, min(start + TILE, smaller))
                sims = _finish(held[tile] @ right)
                rows, cols = np.nonzero(np.arange(len(others)) >= np.searchsorted(others, ids[tile], "right")[:, None])
                yield pa.RecordBatch.from_arrays([names.take(pa.array(start + rows)), batch["id"].take(pa.array(cols)), pa.array(sims[rows, cols])],
                                                 names=["product1_id", "product2_id", "similarity_score"])

    return stream_past(items, items, blocks).mapInArrow(score, "product1_id string, product2_id string, similarity_score double")


def _finish(raw: np.ndarray) -> np.ndarray:
    """Similarity from a dot product of unit vectors: 8 decimals, clamped to [0, 1]."""
    return np.clip(_round8(raw), 0.0, 1.0)


def _best_per_row(score: np.ndarray, mask: np.ndarray | None, depth: np.ndarray,
                  cand_rank: np.ndarray, finish=None) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``depth`` best allowed columns by (score desc, id rank asc); exact.

    With ``finish`` (a non-decreasing function), ``score`` holds raw values and
    the ranking is by ``finish(score)``, applied only to the columns kept. A
    partial selection keeps a few more than ``depth`` columns per row and
    sorts only those; a row whose cut falls inside a run of equal values that
    may continue outside the kept columns is redone exactly on its own.
    ``mask`` None allows every column.
    """
    fin = finish if finish is not None else (lambda x: x)
    masked = score if mask is None else np.where(mask, score, -np.inf)
    allowed = (np.full(score.shape[0], score.shape[1]) if mask is None else mask.sum(axis=1))
    want = np.minimum(depth.astype(np.int64), allowed)
    kmax = int(want.max()) if len(want) else 0
    if kmax == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    width = masked.shape[1]
    keep = min(width, kmax + 8)
    if keep < width:
        idx = np.argpartition(-masked, keep - 1, axis=1)[:, :keep]
    else:
        idx = np.broadcast_to(np.arange(width), masked.shape)
    raw = np.take_along_axis(masked, idx, 1)
    vals = np.where(np.isneginf(raw), -np.inf, fin(raw))
    order = np.lexsort((cand_rank[idx], -vals), axis=1)
    idx = np.take_along_axis(idx, order, 1)
    vals = np.take_along_axis(vals, order, 1)
    rows = np.arange(len(want))
    cut = vals[rows, np.maximum(want - 1, 0)]
    floor_raw = raw.min(axis=1)
    floor = np.where(np.isneginf(floor_raw), -np.inf, fin(floor_raw))
    exact = (keep == width) | (cut > floor) | (want == 0)
    out_r, out_c = [], []
    take = (np.arange(keep)[None, :] < want[:, None]) & exact[:, None]
    r, c = np.nonzero(take)
    out_r.append(r)
    out_c.append(idx[r, c])
    for row in np.nonzero(~exact)[0]:
        allowed_row = np.ones(width, dtype=bool) if mask is None else mask[row]
        row_vals = np.where(allowed_row, fin(masked[row]), -np.inf)
        cols = np.nonzero(allowed_row & (row_vals >= cut[row]))[0]
        best = np.lexsort((cand_rank[cols], -row_vals[cols]))[:want[row]]
        out_c.append(cols[best])
        out_r.append(np.full(len(best), row, dtype=np.int64))
    return np.concatenate(out_r), np.concatenate(out_c)


def top_neighbours(items: DataFrame, depth_col: str = "depth", bonus_col: str | None = None,
                   split_sides: bool = False, blocks: int | None = None,
                   depth_b_col: str | None = None, members: DataFrame | None = None,
                   fill_up: bool = False) -> DataFrame:
    """Per seed item, its best candidates among all other items, exactly.

    With ``members`` (``id``), only items named there are candidates.

    items: ``id``, ``vec``, ``depth_col`` (int; null for items
    that are only candidates) and optionally ``bonus_col`` (double; null = 0).
    Score = sim, or round8(sim + bonus) with a bonus. Candidates are ranked
    by (score desc, id asc); with ``split_sides`` candidates with a larger id
    (side 'A') and a smaller id (side 'B') are ranked separately.
    With ``split_sides`` and ``depth_b_col``, ``depth_col`` is the depth of
    side 'A' and ``depth_b_col`` that of side 'B'. With ``fill_up``, a seed has side 'A' only
    if its side 'B' falls short of its depth.
    Output: seed_id, side, rank (from 1), neighbour_id, sim, score; ranks up
    to the seed's depth.
    """
    use_bonus = bonus_col is not None
    depth, depth_b = F.col(depth_col).cast("int"), F.col(depth_b_col or depth_col).cast("int")
    items = reliable_checkpoint(items.select(
        "id", "vec", depth.alias("depth"), depth_b.alias("depth_b"),
        (F.coalesce(F.col(bonus_col), F.lit(0.0)) if use_bonus else F.lit(0.0)).cast("double").alias("bonus")))
    blocks = blocks or block_count(items)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, members = split_seeds(batches)
        if seeds is None:
            return
        held = _arrow_matrix(seeds["vec"].combine_chunks())
        depths = {side: np.nan_to_num(seeds[name].to_numpy().astype(float)).astype(np.int64)
                  for side, name in ((("A", "depth"), ("B", "depth_b")) if split_sides else (("", "depth"),))}
        lists = BestLists(id_array(seeds["id"]), held.astype(np.float32), depths, fill_up=fill_up)
        for batch in members:
            mat = _arrow_matrix(batch["vec"], held.shape[1])
            lists.take(id_array(batch["id"]), mat.astype(np.float32), lambda s, m: _finish(np.einsum("ij,ij->i", held[s], mat[m])),
                       batch["bonus"].to_numpy() if use_bonus else None)
        names = seeds["id"].combine_chunks()
        for side, places, rank, ids, sims, scores in lists.results():
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(places)), pa.array([side] * len(places), pa.string()), pa.array(rank, pa.int32()),
                 pa.array(ids, pa.string()), pa.array(sims), pa.array(scores)],
                names=["seed_id", "side", "rank", "neighbour_id", "sim", "score"])

    others = items if members is None else items.join(members.select("id").distinct(), "id", "left_semi")
    return stream_past(items.where("depth is not null or depth_b is not null"), others, blocks).mapInArrow(
        best, "seed_id string, side string, rank int, neighbour_id string, sim double, score double")


def _best_in_group(n: int):
    """Best ``n`` members for the seeds of a group; rows with ``seed`` true are seeds, the others members."""
    def best_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
        mat, ids = _matrix(pdf), pdf["id"].to_numpy(dtype=object)
        _, id_rank = np.unique(ids.astype(str), return_inverse=True)
        seeds, members = np.nonzero(pdf["seed"])[0], np.nonzero(~pdf["seed"])[0]
        out = [pd.DataFrame({"seed_id": pd.Series(dtype=object), "neighbour_id": pd.Series(dtype=object), "sim": pd.Series(dtype=float)})]
        step = _chunk_rows(len(members))
        for start in range(0, len(seeds) if len(members) else 0, step):
            part = seeds[start:start + step]
            raw = mat[part] @ mat[members].T
            r, c = _best_per_row(raw, id_rank[part][:, None] != id_rank[members][None, :], np.full(len(part), n),
                                 id_rank[members], _finish)
            out.append(pd.DataFrame({"seed_id": ids[part][r], "neighbour_id": ids[members][c],
                                     "sim": _finish(raw[r, c])}))
        return pd.concat(out[1:] or out, ignore_index=True)

    return best_of_group


def best_among(seeds: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """For each of ``seeds`` its ``n`` most similar ``members`` (both ``id``, ``vec``) other than itself; exact.

    Only seeds and members are compared with each other, in blocks of both. Output: seed_id, rank, neighbour_id, sim.
    """
    cores = seeds.sparkSession.sparkContext.defaultParallelism
    seed_count, member_count = seeds.count(), members.count()
    member_blocks = max(1, math.ceil(member_count / DEFAULT_BLOCK_ROWS))
    seed_blocks = max(1, math.ceil(seed_count / DEFAULT_BLOCK_ROWS),
                      min(math.ceil(seed_count / MIN_BLOCK_ROWS), math.ceil(2 * cores / member_blocks)))

    def side(rows: DataFrame, seed: bool, own: int, other: int) -> DataFrame:
        names = ("seed_block", "member_block") if seed else ("member_block", "seed_block")
        return rows.select("id", "vec", F.lit(seed).alias("seed"), F.pmod(F.xxhash64("id"), F.lit(own)).alias(names[0]),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1]))

    rows = side(seeds, True, seed_blocks, member_blocks).unionByName(side(members, False, member_blocks, seed_blocks))
    found = rows.repartition(min(2 * seed_blocks * member_blocks, PARTITIONS_PER_CORE * cores), "seed_block", "member_block").groupBy(
        "seed_block", "member_block").applyInPandas(_best_in_group(n), "seed_id string, neighbour_id string, sim double")
    best = Window.partitionBy("seed_id").orderBy(F.desc("sim"), F.asc("neighbour_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("seed_id", "rank", "neighbour_id", "sim")


# Items whose exact neighbours tell how many lists the others have to visit.
PROBE_SAMPLE = 256


def _hashed_sample(items: DataFrame, size: int, seed: int) -> pd.DataFrame:
    """The ``size`` items with the smallest hash of their id: the same ones in every run."""
    return items.select("id", "vec").orderBy(F.xxhash64(F.lit(seed), F.col("id")), "id").limit(size).toPandas()


def _lists_to_visit(items: DataFrame, centres: np.ndarray, n: int, recall: float, seed: int) -> int:
    """Number of nearest lists that hold the share ``recall`` of the sample's exact top ``n`` neighbours."""
    sample = _hashed_sample(items, PROBE_SAMPLE, seed + 1)
    queries, query_ids = _matrix(sample), sample["id"].to_numpy(dtype=object)
    order = np.argsort(-(queries @ centres.T), axis=1, kind="stable")
    place = np.argsort(order, axis=1)  # of each list in the order that a query visits them

    def nearest(batches):
        for pdf in batches:
            mat, ids = _matrix(pdf), pdf["id"].to_numpy(dtype=object)
            home = np.argmax(mat @ centres.T, axis=1)
            _, id_rank = np.unique(ids.astype(str), return_inverse=True)
            raw = queries @ mat.T
            rows, cols = _best_per_row(raw, query_ids[:, None] != ids[None, :],
                                       np.full(len(queries), n), id_rank, _finish)
            yield pd.DataFrame({"query": rows, "neighbour_id": ids[cols], "sim": _finish(raw[rows, cols]),
                                "place": place[rows, home[cols]]})

    found = items.select("id", "vec").mapInPandas(nearest, "query long, neighbour_id string, sim double, place long")
    best = Window.partitionBy("query").orderBy(F.desc("sim"), F.asc("neighbour_id"))
    last = found.where("sim > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).agg(
        F.percentile("place", F.lit(recall))).first()[0]
    return math.ceil(last or 0) + 1


def approx_top_neighbours(items: DataFrame, n: int = 8, recall: float = 0.96, seed: int = 17) -> DataFrame:
    """Approximate top ``n`` neighbours per item with exact scores, from lists of similar items.

    About sqrt(items) items, picked by hash, serve as centres. Every item is
    listed under its nearest centre and compared with the lists of its
    nearest few. How many lists it visits is measured on each catalogue: the exact
    neighbours of ``PROBE_SAMPLE`` items, found by comparing those with
    all others, show how many lists hold the share ``recall``. So recall
    doesn't fall as the catalogue grows, and the work grows with about
    items ** 1.5. Long lists are compared in blocks, whole.

    Items without a usable (non-zero) vector are left out. Output: seed_id,
    rank, neighbour_id, sim.
    """
    items = reliable_checkpoint(items.select("id", "vec").where(F.exists("vec", lambda x: x != F.lit(0.0))))
    total = items.count()
    if total == 0:
        return items.sparkSession.createDataFrame([], "seed_id string, rank int, neighbour_id string, sim double")
    centres = np.unique(_matrix(_hashed_sample(items, math.ceil(math.sqrt(total)), seed)), axis=0)
    visits = min(len(centres), _lists_to_visit(items, centres, n, recall, seed))

    def assign(batches):
        for pdf in batches:
            near = np.argsort(-(_matrix(pdf) @ centres.T), axis=1, kind="stable")[:, :visits]
            yield pdf.assign(lists=list(near))

    listed = items.mapInPandas(assign, "id string, vec array<double>, lists array<int>")
    # a list's items (members) meet the items that visit it (seeds), each side cut into blocks
    sides = F.concat(F.array(F.struct(F.col("lists")[0].alias("list"), F.lit(False).alias("seed"))),
                     F.transform("lists", lambda x: F.struct(x.alias("list"), F.lit(True).alias("seed"))))
    rows = listed.select("id", "vec", F.inline(sides))
    blocks = rows.groupBy("list").agg(*[
        F.ceil(F.count_if(F.col("seed") == side) / DEFAULT_BLOCK_ROWS).alias(name)
        for name, side in (("seed_blocks", True), ("member_blocks", False))])
    mine, other = (F.when(F.col("seed"), F.col(a)).otherwise(F.col(b))
                   for a, b in (("seed_blocks", "member_blocks"), ("member_blocks", "seed_blocks")))
    # lists without members have nothing to compare
    rows = rows.join(blocks.where("member_blocks > 0"), "list").select(
        "id", "vec", "list", "seed", F.pmod(F.xxhash64("id"), mine).alias("mine"),
        F.explode(F.sequence(F.lit(0).cast("long"), other - 1)).alias("other"))
    seed_block, member_block = (F.when(F.col("seed"), F.col(a)).otherwise(F.col(b))
                                for a, b in (("mine", "other"), ("other", "mine")))
    keys = ["list", "seed_block", "member_block"]
    rows = rows.select("id", "vec", "seed", "list", seed_block.alias("seed_block"), member_block.alias("member_block"))
    cores = items.sparkSession.sparkContext.defaultParallelism

    found = rows.repartition(min(2 * len(centres), PARTITIONS_PER_CORE * cores), *keys).groupBy(*keys).applyInPandas(
        _best_in_group(n), "seed_id string, neighbour_id string, sim double")
    best = Window.partitionBy("seed_id").orderBy(F.desc("sim"), F.asc("neighbour_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "seed_id", "rank", "neighbour_id", "sim")
