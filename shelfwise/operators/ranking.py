"""Best members for many seeds at once, while all members stream past.

A task holds a share of the seeds and reads all members once, in ascending order of id. Rough scores of
a tile of seeds and a batch of members come from one single-precision matrix product. Only pairs that can
still enter a seed's list are scored exactly. A seed's list never holds much more than its depth, so memory
depends neither on the number of members nor on how many of them are equally similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Seeds that are compared with a batch at once, and pairs that are scored exactly at once.
TILE, PAIRS = 256, 50_000

#: Members that are compared with a tile at once, so that their scores stay in the processor's cache.
MEMBERS = 4096

#: Half a unit of the last decimal that scores are rounded to, less what double precision may add.
_HALF = 4e-9

#: Relative error of a single-precision sum for each of its terms, with room to spare.
_STEP = 1.2e-7


def stream_past(seeds: DataFrame, members: DataFrame, shares: int) -> DataFrame:
    """Each seed in one of ``shares`` partitions and each member in all of them, as ``BestLists`` reads them.

    Both have the same columns, with ``id`` first. Adds ``share`` and ``member``.
    """
    own = seeds.select(F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"), F.lit(False).alias("member"), "*")
    everywhere = members.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(True).alias("member"), "*")
    return own.unionByName(everywhere).repartitionById(shares, F.col("share")).sortWithinPartitions("member", "id")


def split_seeds(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, Iterator[pa.RecordBatch]]:
    """The seeds of a partition made by ``stream_past``, and an iterator over its members."""
    held = []
    for batch in batches:
        count = batch.num_rows - (batch.column("member").true_count if batch.num_rows else 0)
        if count:
            held.append(batch.slice(0, count))
        if count < batch.num_rows:
            first = batch.slice(count)
            break
    else:
        return (pa.Table.from_batches(held).combine_chunks() if held else None), iter(())

    def members() -> Iterator[pa.RecordBatch]:
        for batch in chain([first], batches):
            for start in range(0, batch.num_rows, MEMBERS):
                yield batch.slice(start, MEMBERS)

    return (pa.Table.from_batches(held).combine_chunks() if held else None), members()


def id_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Ids as an array of strings that can be compared."""
    return np.array([x or "" for x in column.to_pylist()], dtype=object)


class BestLists:
    """The best members so far of each seed, by score (8 decimals) descending and id ascending.

    ids, rough: the seeds' ids in ascending order and their single-precision vectors. depths: for each side the length of
    each seed's list. Sides are "A" (members with a larger id) and "B" (a smaller one), or only "" (all but the seed itself) or "all".
    With ``fill_up``, a seed has members with a larger id only if too few have a smaller one to fill that list.
    """

    def __init__(self, ids: np.ndarray, rough: np.ndarray, depths: dict[str, np.ndarray], nonnegative: bool = False, fill_up: bool = False):
        self.ids, self.rough, self.depths, self._fill_up = ids, rough, depths, fill_up
        # what a member must exceed: nothing while a list isn't full, and infinity where no later member can enter it
        self._floor = {side: np.where(depth > 0, -np.inf, np.inf) for side, depth in depths.items()}
        # rough scores without cancellation are off by a share of their size, others by a share of the vectors' lengths
        step = (rough.shape[1] + 8) * _STEP
        self._similar = rough.any(axis=1)
        self._error = np.where(self._similar & (not nonnegative), step, 0.0)
        self._share = step if nonnegative else 4 * _STEP
        self._held: dict[tuple[str, int], list[tuple]] = {}
        self._seen = 0

    def take(self, ids: np.ndarray, rough: np.ndarray, exact: Callable, bonus: np.ndarray | None = None) -> None:
        """Take in the next members, whose ids follow all earlier ones.

        ``exact(seeds, members)`` gives the similarities (8 decimals, 0 or more) of pairs of positions. None may exceed the product
        of their rough vectors by more than single precision does. ``bonus`` is added to the members' similarities.
        """
        extra = None if bonus is None else bonus.astype(np.float32)
        across, everyone = np.ascontiguousarray(rough.T), np.arange(len(ids))
        # a member without a vector, like any member for a seed without one, scores no more than its bonus
        similar = np.flatnonzero(rough.any(axis=1))
        across_similar = across if len(similar) == len(ids) else np.ascontiguousarray(across[:, similar])
        least_similar = 0.0 if bonus is None else bonus.max() + 1e-8

        def scored(seeds: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sims = np.concatenate([exact(seeds[i:i + PAIRS], members[i:i + PAIRS]) for i in range(0, len(seeds), PAIRS)] or [np.zeros(0)])
            return sims, sims if bonus is None else np.floor((sims + bonus[members]) * 1e8 + 0.5) / 1e8

        for start in range(0, len(self.ids), TILE):
            tile = self.ids[start:start + TILE]
            part = slice(start, start + len(tile))
            apart = ids[0] > tile[-1] or ids[-1] < tile[0]
            # smaller ids come first, so that it is known which seeds they suffice for
            sides = sorted(self.depths, reverse=True)
            if apart and len(sides) > 1:
                sides = ["A" if ids[0] > tile[-1] else "B"]
            if self._fill_up and sides == ["A"]:
                self._close_filled(part)
            floors = np.array([self._floor[side][part] for side in sides])
            settled = (floors >= least_similar).all(axis=0)
            for rows, members, right in ((np.flatnonzero(settled & self._similar[part] & (floors < np.inf).any(axis=0)), similar, across_similar),
                                         (np.flatnonzero(~settled), everyone, across)):
                if not len(rows) or not len(members):
                    continue
                values = self.rough[start + rows] @ right
                if extra is not None:
                    if members is everyone:
                        np.maximum(values, 0, out=values)
                    values += extra[members]
                if apart:
                    self._add(sides[0], start, rows, members, values, ids, scored, bonus is None)
                    continue
                first, last = (np.searchsorted(ids, tile[rows], side)[:, None] for side in ("left", "right"))
                for side in sides:
                    if self._fill_up and side == "A":
                        self._close_filled(part)
                    allowed = {"A": members >= last, "B": members < first, "": (members < first) | (members >= last),
                               "all": np.ones(values.shape, dtype=bool)}[side]
                    self._add(side, start, rows, members, np.where(allowed, values, np.float32(-np.inf)), ids, scored, bonus is None)
        self._seen += len(ids)

    def _close_filled(self, part: slice) -> None:
        """Take no members with a larger id for seeds whose list of smaller ids is full."""
        self._floor["A"][part][self._floor["B"][part] > -np.inf] = np.inf

    def _add(self, side: str, start: int, rows: np.ndarray, members: np.ndarray, values: np.ndarray, ids: np.ndarray, scored: Callable,
             plain: bool) -> None:
        """Take in ``members`` for the seeds at ``rows`` of a tile, given their rough scores."""
        at = start + rows
        floor, depth = self._floor[side][at], self.depths[side][at]
        error = self._error[at] + (0 if plain else _STEP)

        def rough(score: np.ndarray, error: np.ndarray) -> np.ndarray:
            known = np.where(np.isfinite(score), score, 0.0)
            return np.where(np.isfinite(score), known - error - self._share * np.abs(known), score)

        # later members have larger ids, so they must exceed the last score of a full list
        least = rough(floor, error) + _HALF
        unfilled, first = np.flatnonzero(np.isneginf(floor)), []
        short = unfilled[depth[unfilled] < values.shape[1]]
        if len(short):
            # the exact scores of as many members as a list holds give a lower bound of its last score
            own, most = values[short], int(depth[short].max())
            best = np.argpartition(own, own.shape[1] - most, axis=1)[:, -most:]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(own, best, 1), axis=1), 1)
            score = scored(np.repeat(at[short], most), members[best.ravel()])[1].reshape(best.shape)
            score[np.isneginf(np.take_along_axis(own, best, 1))] = -np.inf
            bound = np.where(np.arange(most) < depth[short][:, None], score, np.inf).min(axis=1)
            least[short] = rough(bound, error[short]) - 2 * _HALF
            if plain:
                # nothing is below 0: of the members that score 0, only the first can be listed
                for row in short[bound == 0]:
                    least[row] = _HALF - error[row]
                    first.append((row, np.flatnonzero(values[row] > -np.inf)[:depth[row]]))
        least = least.astype(np.float32)
        # most seeds have no better member in a batch, which their best one shows
        near = np.arange(len(rows)) if first else np.flatnonzero(values.max(axis=1) > least)
        if not len(near):
            return
        hit = (values if len(near) == len(rows) else values[near]) > least[near, None]
        for row, places in first:
            hit[row, places] = True
        seeds, places = np.divmod(np.flatnonzero(hit), values.shape[1])
        if not len(seeds):
            return
        seeds, found = near[seeds], members[places]
        sims, score = scored(at[seeds], found)
        keep = score > floor[seeds]
        held = self._held.setdefault((side, start), [])
        held.append((rows[seeds[keep]], score[keep], self._seen + found[keep], sims[keep], ids[found[keep]]))
        if len(unfilled) or sum(len(h[0]) for h in held) > 4 * self.depths[side][start:start + TILE].sum():
            self._cut(side, start)

    def _cut(self, side: str, start: int) -> None:
        """Shorten the lists of a tile to their depths and note the last scores of full ones."""
        held = [np.concatenate(x) for x in zip(*self._held[side, start])]
        rows, score, order = held[:3]
        by = np.lexsort((order, -score, rows))
        depth = self.depths[side][start:start + TILE]
        rank = np.arange(len(by)) - np.searchsorted(rows[by], rows[by])
        keep = rank < depth[rows[by]]
        held = [x[by[keep]] for x in held]
        full = rank[keep] == depth[held[0]] - 1
        self._floor[side][start + held[0][full]] = held[1][full]
        self._held[side, start] = [tuple(held)]

    def results(self) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each tile and side: the side, then seeds' positions, ranks from 1, members' ids, similarities and scores."""
        for side, start in list(self._held):
            self._cut(side, start)
            (rows, score, _, sims, ids), = self._held.pop((side, start))
            yield side, start + rows, np.arange(len(rows)) - np.searchsorted(rows, rows) + 1, ids, sims, score
