"""Linked vectors against all pairs compared exactly."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm.near_vectors import near_vectors


def exact(ids, vectors, least=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    least_id = np.array(ids)
    for _ in ids:
        new = np.minimum(least_id, np.where(linked, least_id, 1 << 60).min(axis=1))
        if (new == least_id).all():
            break
        least_id = new
    return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), least_id)}


def test_equals_all_pairs(spark):
    """Vectors made up for the test: random ones, and groups around some at all distances near the limit."""
    rng = np.random.default_rng(6)
    base = rng.normal(size=(1500, 48))
    near = [base[i % 40] + rng.normal(size=48) * rng.uniform(0, 0.55) for i in range(1500)]
    vectors = np.concatenate((base, near, base[:30], base[:1].repeat(200, 0) * 3))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int").repartition(4)).collect()}
    expected = exact(ids, vectors)
    assert len(found) == len(rows)
    total = sum(n for n, *_ in expected.values())
    missed = sum(expected[i][0] - found[i][0] for i in ids)
    assert all(found[i][0] <= expected[i][0] for i in ids) and missed <= 0.001 * total
    assert sum(found[i] != expected[i] for i in ids) <= 0.01 * len(ids)


def test_equals_all_pairs_on_tables(spark, base):
    table = spark.read.parquet(f"{base}/embeddings.parquet")
    rows = table.collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert found == exact([r.vec_id for r in rows], np.array([r.embedding for r in rows], dtype=np.float64))


@pytest.mark.parametrize("size", [384, 768])
def test_finds_links_of_unevenly_spread_vectors(spark, size):
    """Vectors made up for the test: a few dimensions vary most, and each of the second half is near one of the first."""
    rng = np.random.default_rng(size)
    spread = 1 / np.sqrt(np.arange(1, size + 1))
    base = rng.normal(size=(4000, size)) * spread
    vectors = np.concatenate((base, base + rng.normal(size=base.shape) * spread * rng.uniform(0.15, 0.48, (len(base), 1))))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), size).cast(pa.list_(pa.float64()))})
    found = near_vectors(spark.createDataFrame(table).repartition(8)).toPandas().set_index("vec_id").n_links
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found.sort_index().to_numpy() <= expected).all()
    assert found.sum() >= 0.98 * expected.sum() > 1000


def test_links_vectors_of_each_length(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [1.0, 2.0, 2.9]), (4, [1.0, 2.0]), (5, [2.0, 4.1]), (6, [1.0, 2.0]), (7, [5.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 0, 7)]


def test_odd_rows(spark):
    rows = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []),
            (7, [1.0, 2.0, 3.0]), (8, [1e200, 1e200]), (9, [2.0, 2.0]), (9, [2.0, 2.0]), (None, [2.0, 2.0]), (10, [-2.0, -2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect())
    assert found == [(0, 3, None, True), *[(i, 0, i, True) for i in range(1, 8)], (8, 3, 8, True), (9, 3, 8, False),
                     (9, 3, 8, False), (10, 0, 10, True)]
    assert near_vectors(table.limit(0)).count() == 0
