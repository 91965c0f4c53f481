"""Vector jobs against SQL, plus the block kernel against a brute-force answer."""

import itertools
import math

import pytest

from shelfwise.operators import similarity as sim
from shelfwise.operators import vectors as vec
from shelfwise.plans import vectors as P
from tests.conftest import assert_same_rows

CASES = [
    (P.current_vectors, P.CURRENT_VECTORS_SQL),
    (P.pair_similarity, P.PAIR_SIMILARITY_SQL),
    (P.symmetric_edges, P.SYMMETRIC_EDGES_SQL),
    (P.product_neighbours, P.PRODUCT_NEIGHBOURS_SQL),
    (P.title_product_neighbours, P.TITLE_PRODUCT_NEIGHBOURS_SQL),
    (P.neighbour_lists, P.NEIGHBOUR_LISTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_vector_job_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_vector_job_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def _brute(items):
    def cos(a, b):
        if a is None or b is None:
            return 0.0
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        if na == 0 or nb == 0:
            return 0.0
        return min(max(round(sum(x * y for x, y in zip(a, b)) / (na * nb), 8), 0.0), 1.0)
    return {(a[0], b[0]): cos(a[1], b[1]) for a, b in itertools.permutations(items, 2)}


def test_kernel_blocks_agree_with_brute_force(spark):
    items = [("p%02d" % i, None if i % 7 == 0 else
              ([0.0, 0.0, 0.0] if i % 5 == 0 else [math.sin(i), math.cos(i * 1.3), (i % 3) - 1.0]))
             for i in range(23)]
    items.append(("p03b", [math.sin(3), math.cos(3 * 1.3), 0.0 - 1.0 + 0.0]))  # ties with p03
    df = spark.createDataFrame(items, "id string, vec array<double>")
    truth = _brute(items)
    for blocks in (1, 3, 5):
        pairs = {(r[0], r[1]): r[2] for r in sim.all_pairs(df, blocks=blocks).collect()}
        assert len(pairs) == len(items) * (len(items) - 1) // 2
        for (a, b), s in pairs.items():
            assert a < b and s == pytest.approx(truth[(a, b)], abs=1e-8)
        top = vec.product_neighbours(df, n=4, blocks=blocks).collect()
        got = {}
        for r in top:
            got.setdefault(r["productid"], []).append((r["rank"], r["neighbour_id"]))
        for pid, _ in items:
            expect = sorted(((-truth[(pid, o)], o) for o, _ in items if o != pid))[:4]
            assert [n for _, n in sorted(got[pid])] == [o for _, o in expect], (blocks, pid)


def test_approximate_lists_of_a_small_catalogue_are_exact(spark):
    items = [(f"p{i:02d}", [math.sin(i), math.cos(i * 1.3), (i % 3) - 1.0]) for i in range(30)] + [("none", None), ("zero", [0.0] * 3)]
    truth = _brute(items)
    found = sim.approx_top_neighbours(spark.createDataFrame(items, "id string, vec array<double>"), 4).collect()
    assert {r.seed_id for r in found} == {i for i, _ in items[:30]}
    assert all(r.sim == pytest.approx(truth[r.seed_id, r.neighbour_id], abs=1e-8) for r in found)


def test_best_members_of_other_products(spark):
    items = [(f"p{i:02d}", [math.sin(i), math.cos(i * 1.3), (i % 3) - 1.0]) for i in range(30)] + [("none", None)]
    truth = _brute(items)
    df = spark.createDataFrame(items, "id string, vec array<double>")
    members = [i for i, _ in items[::3]]
    found = {(r.seed_id, r["rank"]): r.neighbour_id for r in sim.best_among(df, df.where(df["id"].isin(members)), 3).collect()}
    for seed, _ in items:
        best = sorted((-truth[seed, m], m) for m in members if m != seed)[:3]
        assert [found[seed, rank] for rank in (1, 2, 3)] == [m for _, m in best]
