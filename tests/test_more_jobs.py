"""Ingest, pages, approximate neighbours, plug points and the incremental sentiment run."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sentiment as sent
from shelfwise.operators import similarity
from shelfwise.operators import vectors as vec
from shelfwise.plans import catalogue as C
from shelfwise.plans import reviews as R
from shelfwise.plans import vectors as V
from tests.conftest import assert_same_rows, data_dir


def test_ingest_matches_sql(spark, base, odd):
    assert_same_rows(R.ingest_raw_reviews(spark, base), base, R.INGEST_RAW_REVIEWS_SQL)
    assert_same_rows(R.ingest_raw_reviews(spark, odd), odd, R.INGEST_RAW_REVIEWS_SQL)


def test_ingest_job_counts(spark, odd):
    root = tempfile.mkdtemp(prefix="ingest-")
    counts = R.run_ingest_raw_reviews(spark, f"{odd}/reviews.parquet", f"{root}/t", f"{root}/q")
    assert counts["read"] == counts["kept"] + counts["rejected"] + counts["repeated"]
    assert spark.read.parquet(f"{root}/q").filter("reason IS NULL").count() == 0


def test_page_rows(spark, base):
    assert_same_rows(C.page_rows(spark, base), base, C.PAGE_ROWS_SQL)
    pages = [C.page_rows(spark, base, size=37, number=i).collect() for i in range(7)]
    ids = [r["productid"] for p in pages for r in p]
    total = spark.read.parquet(f"{base}/products.parquet").count()
    assert len(ids) == len(set(ids)) == total and ids == sorted(ids)


def test_approx_neighbours_recall(spark, base):
    approx = V.approx_product_neighbours(spark, base).collect()
    exact = V.product_neighbours(spark, base).filter("similarity_score > 0").collect()
    got = {(r["productid"], r["neighbour_id"]) for r in approx}
    want = {}
    for r in exact:
        want.setdefault(r["productid"], set()).add(r["neighbour_id"])
    recalls = [len({(p, n) for n in ns} & got) / len(ns) for p, ns in want.items()]
    assert sum(recalls) / len(recalls) >= 0.9
    scores = {(r["productid"], r["neighbour_id"]): r["similarity_score"] for r in exact}
    for r in approx:
        key = (r["productid"], r["neighbour_id"])
        if key in scores:
            assert r["similarity_score"] == pytest.approx(scores[key], abs=1e-8)


@pytest.mark.parametrize("copies", [1, 20])
def test_approx_neighbours_keep_their_recall_on_larger_catalogues(spark, copies):
    # catalogue made up for the test: the given vectors, and noisy copies of them
    vectors = V.description_items(spark, data_dir("sf0.1")).where("vec IS NOT NULL")
    items = vectors.select(F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"), "id", "vec").select(
        F.concat_ws("-", "id", "copy").alias("id"),
        F.transform("vec", lambda x, i: x + F.when(F.col("copy") > 1, 0.1).otherwise(0.0) * (
            F.pmod(F.xxhash64("id", "copy", i), F.lit(2001)) / 1000 - 1)).alias("vec"))
    approx = similarity.approx_top_neighbours(items)
    some = items.withColumn("depth", F.when(F.pmod(F.xxhash64("id"), F.lit(copies * 4)) == 0, 8))
    exact = similarity.top_neighbours(some, "depth").where("sim > 0").select("seed_id", "neighbour_id")
    assert exact.join(approx, ["seed_id", "neighbour_id"]).count() >= 0.9 * exact.count() > 0


def test_large_vector_file_is_read_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="vecfile-large-")
    want = {f"B{i:05d}": [i / 7, -1.5e-7 * i] for i in range(20000)} | {"none": None, "no numbers": []}
    with open(os.path.join(folder, "vectors.json"), "w") as fh:
        fh.write(json.dumps(want)[:-1] + ', "B00000": [5]}\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert spark.read.text(folder, lineSep="]").rdd.getNumPartitions() > 4
        got = {r[0]: r[1] for r in vec.read_vector_file(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == want | {"B00000": [5.0]}


def test_broken_vector_file_stops_the_job(spark):
    folder = tempfile.mkdtemp(prefix="vecfile-broken-")
    with open(os.path.join(folder, "vectors.json"), "w") as fh:
        fh.write('{"B]1": [1, 2]}')
    with pytest.raises(Exception, match="not an object of vectors"):
        vec.read_vector_file(spark, folder).collect()


def test_failed_model_batches_keep_their_rows_and_reason(spark):
    def broken(texts):
        if "b" in set(texts):
            raise OSError("model is away")
        return [[1.0, 2.0, 3.0]] * len(texts)

    products = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", None)], "productid string, title string")
    rows = vec.embed_with(products.coalesce(1), broken, "title", batch_size=1).collect()
    assert {(r["productid"], r["vector"] is None, r["error"]) for r in rows} == {
        ("p1", False, None), ("p2", True, "OSError('model is away')")}
    docs = spark.createDataFrame([("p1", "u", "a"), ("p2", "u", "b")], "product_id string, user_id string, document string")
    rows = sent.score_with(docs.coalesce(1), broken, "m", batch_size=1).collect()
    assert {(r["product_id"], r["logit_pos"], r["error"]) for r in rows} == {
        ("p1", 3.0, None), ("p2", None, "OSError('model is away')")}


def test_vector_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="vecfile-")
    with open(os.path.join(folder, "vectors.json"), "w") as fh:
        fh.write('{"B01": [1, 2.5], "B02": [0.0, -1e-3], "B01": [3, 4]}')
    got = {r[0]: list(r[1]) for r in vec.read_vector_file(spark, folder).collect()}
    assert got == {"B01": [3.0, 4.0], "B02": [0.0, -0.001]}
    assert vec.read_vector_file(spark, os.path.join(folder, "missing")).count() == 0
    empty = tempfile.mkdtemp(prefix="vecfile-empty-")
    open(os.path.join(empty, "vectors.json"), "w").close()
    assert vec.read_vector_file(spark, empty).count() == 0
    assert json.loads('{"a": 1, "a": 2}')["a"] == 2


def test_encoders(spark, base):
    hashed = V.embed_products(spark, base)
    n = spark.read.parquet(f"{base}/products.parquet").filter("description IS NOT NULL").count()
    assert hashed.count() == n
    assert hashed.filter(F.size("vector") != 32).count() == 0

    def fake_encoder(texts):
        return [[float(len(t)), 1.0] for t in texts]

    products = spark.read.parquet(f"{base}/products.parquet")
    out = vec.embed_with(products, fake_encoder, "title", batch_size=7)
    assert out.count() == products.filter("title IS NOT NULL").count()


def test_sentiment_model_plug_point(spark, base):
    reviews = spark.read.parquet(f"{base}/reviews.parquet")
    docs = sent.review_documents(reviews)
    lex = R.score_review_sentiment_model(spark, base)
    assert lex.count() == docs.count()

    def fake_scorer(texts):
        return [(0.1, 0.2, float(len(t) % 3)) for t in texts]

    scored = sent.score_with(docs, fake_scorer, "test-model", batch_size=100)
    assert scored.count() == docs.count()
    pairs = sent.pair_sentiments(scored)
    assert pairs.filter((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1)).count() == 0


def test_refresh_run_is_idempotent(spark, base):
    logits = spark.read.parquet(f"{base}/review_logits.parquet")
    reviews = spark.read.parquet(f"{base}/reviews.parquet")
    cut = F.lit("2026-02-15 00:00:00").cast("timestamp")
    root = tempfile.mkdtemp(prefix="sentiments-") + "/table"
    first = R.run_refresh_sentiments(spark, reviews, logits.filter(F.col("scored_at") < cut),
                                     root, "r1")
    assert first.filter("origin = 'stored'").count() == 0
    second = R.run_refresh_sentiments(spark, reviews, logits.filter(F.col("scored_at") >= cut),
                                      root, "r2")
    again = R.run_refresh_sentiments(spark, reviews, logits.filter(F.col("scored_at") >= cut),
                                     root, "r2")
    cols = ["product_id", "user_id", "sentiment_score", "origin"]
    assert sorted(map(tuple, second.select(*cols).collect())) == \
        sorted(map(tuple, again.select(*cols).collect()))
    assert second.groupBy("product_id", "user_id").count().filter("count > 1").count() == 0


def test_hashed_encoder_gives_unit_or_zero_vectors(spark, base):
    vectors = V.embed_products(spark, base, "title")
    norms = vectors.select(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
                           .alias("n")).collect()
    assert norms and all(abs(r["n"] - 1.0) < 1e-9 or r["n"] == 0.0 for r in norms)
