"""Best members of many seeds: ties, sides and bonuses against brute force, and how much is kept."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.inverted import most_similar
from shelfwise.operators.ranking import BestLists, stream_past
from shelfwise.operators.similarity import _finish
from shelfwise.streaming.recent import merge_recent


@pytest.mark.parametrize("sided,with_bonus", [(False, False), (True, False), (False, True)])
def test_lists_equal_brute_force_and_stay_short(sided, with_bonus):
    rng = np.random.default_rng(5)
    mat = np.repeat(rng.standard_normal((40, 6)), 30, axis=0)  # 30 equal members of each kind
    mat[::9] = 0
    mat = mat[rng.permutation(len(mat))]
    mat /= np.maximum(np.linalg.norm(mat, axis=1), 1e-9)[:, None]
    ids = np.array([f"m{i:05d}" for i in range(len(mat))], dtype=object)
    bonus = rng.choice([0.0, 0.25, -1e6], len(mat)) if with_bonus else None
    depth = rng.integers(0, 7, len(mat))
    lists = BestLists(ids, mat.astype(np.float32), {"A": depth, "B": depth[::-1]} if sided else {"": depth})
    for start in range(0, len(mat), 100):
        part = mat[start:start + 100]
        lists.take(ids[start:start + 100], part.astype(np.float32), lambda s, m: _finish(np.einsum("ij,ij->i", mat[s], part[m])),
                   None if bonus is None else bonus[start:start + 100])
        assert all(sum(len(h[0]) for h in held) <= 5 * 256 * 7 for held in lists._held.values())
    found = {(side, s, r): i for side, places, ranks, names, *_ in lists.results() for s, r, i in zip(places, ranks, names)}
    score = _finish(mat @ mat.T) if bonus is None else np.floor((_finish(mat @ mat.T) + bonus) * 1e8 + 0.5) / 1e8
    want = {}
    for s in range(len(mat)):
        sides = {"A": (range(s + 1, len(mat)), depth[s]), "B": (range(s), depth[::-1][s])} if sided else {
            "": ([i for i in range(len(mat)) if i != s], depth[s])}
        for side, (members, n) in sides.items():
            want |= {(side, s, r + 1): ids[m] for r, m in enumerate(sorted(members, key=lambda m: (-score[s, m], m))[:n])}
    assert found == want


@pytest.mark.parametrize("depth", [3, 40])
def test_larger_ids_only_fill_up_short_lists(depth):
    rng = np.random.default_rng(8)
    mat = rng.standard_normal((700, 5))
    mat[::7] = 0
    mat /= np.maximum(np.linalg.norm(mat, axis=1), 1e-9)[:, None]
    ids = np.array([f"m{i:05d}" for i in range(len(mat))], dtype=object)
    found = []
    for fill_up in (False, True):
        lists = BestLists(ids, mat.astype(np.float32), {side: np.full(len(mat), depth) for side in "AB"}, fill_up=fill_up)
        for start in range(0, len(mat), 90):
            part = mat[start:start + 90]
            lists.take(ids[start:start + 90], part.astype(np.float32), lambda s, m: _finish(np.einsum("ij,ij->i", mat[s], part[m])))
        found.append({(side, s, r, i) for side, places, ranks, names, *_ in lists.results() for s, r, i in zip(places, ranks, names)})
    assert found[1] == {x for x in found[0] if x[0] == "B" or x[1] < depth}


def test_shares_have_a_partition_each(spark):
    rows = spark.range(500).select(F.col("id").cast("string").alias("id"))
    dealt = stream_past(rows, rows, 7).select("share", F.spark_partition_id().alias("at")).distinct().collect()
    assert len(dealt) == len({r["at"] for r in dealt}) == 7


def test_documents_of_the_same_few_words(spark):
    rng = random.Random(2)
    words = range(400)  # more than there are buckets
    docs = [(f"d{i:03}", *zip(*sorted((w, rng.random() / 10) for w in rng.sample(words, 60)))) for i in range(300)] + [("none", [], [])]
    frame = spark.createDataFrame([(i, list(a), list(b)) for i, a, b in docs], "doc string, indices array<int>, weights array<double>")
    found = most_similar(frame.withColumnRenamed("doc", "query"), frame, 5)
    got = {(r["query"], r["rank"]): (r["doc"], r["similarity"]) for r in found.collect()}
    sparse = {i: dict(zip(a, b)) for i, a, b in docs}
    for query, own in sparse.items():
        best = sorted((-round(sum(w * other.get(t, 0) for t, w in own.items()), 8), i) for i, other in sparse.items())[:5]
        assert [got[query, r + 1][0] for r in range(5)] == [i for _, i in best]
        assert [got[query, r + 1][1] for r in range(5)] == pytest.approx([-s for s, _ in best], abs=1e-8)


def test_newest_ratings_are_merged(spark):
    schema = "user_id string, review_id long, parent_asin string, rating double, favorite boolean"
    kept = spark.createDataFrame([("u", 5, "a", 1.0, None), ("u", 3, "b", None, True), ("v", 1, "a", 2.0, False)], schema)
    fresh = spark.createDataFrame([("u", 5, "again", 9.0, None), ("u", 4, None, 4.0, None), ("w", 2, "c", 1.0, None)], schema)
    rows = {(r.user_id, r["rank"]): (r.review_id, r.parent_asin) for r in merge_recent(kept, fresh, 2).collect()}
    assert rows == {("u", 1): (5, "a"), ("u", 2): (4, None), ("v", 1): (1, "a"), ("w", 1): (2, "c")}
