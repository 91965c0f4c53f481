"""TF-IDF jobs against SQL and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import tfidf as tf
from shelfwise.operators.inverted import TermLists, most_similar
from shelfwise.plans import tfidf as P
from tests.conftest import assert_same_rows

CASES = [
    (P.tfidf_weights, P.TFIDF_WEIGHTS_SQL),
    (P.tfidf_vectors, P.TFIDF_VECTORS_SQL),
    (P.tfidf_similar, P.TFIDF_SIMILAR_SQL),
    (P.new_product_novelty, P.NEW_PRODUCT_NOVELTY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tfidf_job_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


def test_unit_length_and_tokens(spark):
    docs = spark.createDataFrame(
        [("a", "A b café CAFÉ x_y 12 é"), ("b", "b b b"), ("c", None), ("d", "x")],
        "productid string, description string")
    w, vocab, _ = tf.weights(docs)
    terms = {r[0] for r in vocab.select("term").collect()}
    assert terms == {"café", "x_y", "12"}
    norms = w.groupBy("doc").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(abs(r["n"] - 1) < 1e-12 for r in norms)


def test_vocabulary_cap_ties_by_term(spark):
    docs = spark.createDataFrame([("a", "zz yy xx ww"), ("b", "zz yy")],
                                 "productid string, description string")
    w, vocab, _ = tf.weights(docs, max_features=3)
    assert sorted(r[0] for r in vocab.select("term").collect()) == ["ww", "yy", "zz"]


def sparse_rows(rng, count, terms=400):
    """Vectors made up for the test: low terms are common and weigh little, as in text."""
    for _ in range(count):
        own = np.unique((terms * rng.random(25) ** 3).astype(int))
        weights = rng.uniform(0.5, 1, len(own)) * np.log(2 + own)
        yield own, weights / np.linalg.norm(weights)


def test_lists_score_few_documents_and_find_the_best():
    rng = np.random.default_rng(3)
    docs = list(sparse_rows(rng, 3000))
    dense = np.zeros((3000, 400))
    for row, (own, weights) in zip(dense, docs):
        row[own] = weights
    lists = TermLists([f"{i:04}" for i in range(3000)], *zip(*docs))
    shares = []
    for i in range(0, 3000, 30):
        exact = np.round(dense @ dense[i], 8)
        found, scores, scored = lists.best(*docs[i], 8)
        assert found.tolist() == np.lexsort((np.arange(3000), -exact))[:8].tolist()
        assert np.allclose(scores, exact[found], atol=2e-8)
        shares.append(scored / 3000)
    assert np.mean(shares) < 0.6


def test_most_similar_over_many_blocks(spark):
    rng = np.random.default_rng(4)
    docs = [(f"d{i}", own.tolist(), w.tolist()) for i, (own, w) in enumerate(sparse_rows(rng, 300))]
    docs += [("empty", [], []), ("copy", *docs[5][1:])]
    schema = "indices array<int>, weights array<double>"
    queries = docs[:20] + [("none", [], []), ("unknown", [9999], [1.0])]
    found = most_similar(spark.createDataFrame(queries, "query string, " + schema), spark.createDataFrame(docs, "doc string, " + schema), 3, block=50)
    got = {}
    for r in found.orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.doc, r.similarity))
    vectors = {i: dict(zip(own, w)) for i, own, w in docs}
    for query, own, w in queries:
        exact = [(-round(sum(x * v.get(t, 0) for t, x in zip(own, w)), 8), i) for i, v in vectors.items()]
        assert got[query] == [(i, pytest.approx(-s, abs=2e-8)) for s, i in sorted(exact)[:3]]


def test_novelty_of_copies_and_of_unknown_words(spark):
    products = spark.createDataFrame([("b", "red cotton shirt"), ("a", "blue steel pan"), ("c", None), (None, "red pan")], "productid string, description string")
    concepts = spark.createDataFrame([(1, "Shirt COTTON red"), (2, "zzz"), (3, None), (4, "zzz")], "id int, description string")
    found = sorted((r.id, r["rank"], r.similar_id, r.novelty) for r in tf.concept_novelty(concepts, products).collect())
    assert found == [(1, 1, "b", 0.0), (1, 2, "a", 0.0), *[(i, k, p, 1.0) for i in (2, 3, 4) for k, p in ((1, "a"), (2, "b"))]]
    assert tf.concept_novelty(concepts, products.limit(0)).count() == 0
