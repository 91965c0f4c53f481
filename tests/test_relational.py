"""Keyed change operators, positions and JSON rows on small hand-made tables."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import relational as rel
from shelfwise.operators import vectors as vec
from shelfwise.operators.positions import with_positions


def test_merge_upsert_by_order_and_self_law(spark):
    target = spark.createDataFrame([("a", "x", 1, "old"), ("b", "x", 5, "keep")],
                                   "k string, f string, t int, v string")
    source = spark.createDataFrame([("a", "x", 2, "new"), ("b", "x", 3, "stale"),
                                    ("c", "x", 1, "insert")], "k string, f string, t int, v string")
    out = {r["k"]: r["v"] for r in rel.merge_upsert(target, source, ["k", "f"], "t").collect()}
    assert out == {"a": "new", "b": "keep", "c": "insert"}
    merged = rel.merge_upsert(target, source, ["k", "f"], "t")
    again = rel.merge_upsert(merged, merged, ["k", "f"], "t")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    plain = {r["k"]: r["v"] for r in rel.merge_upsert(target, source, ["k", "f"]).collect()}
    assert plain == {"a": "new", "b": "stale", "c": "insert"}


def test_current_vectors_upsert_law(spark, base):
    vectors = spark.read.parquet(f"{base}/product_vectors.parquet")
    cur = vec.current_vectors(vectors).drop("versions")
    again = vec.upsert_vectors(cur, cur)
    a = sorted((r[0], r[1], r[2], tuple(r[3])) for r in cur.collect())
    b = sorted((r[0], r[1], r[2], tuple(r[3])) for r in again.collect())
    assert a == b


def test_overlay_and_delete(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, None)],
                                   "k string, n int, s string")
    updates = spark.createDataFrame([("a", None), ("c", "z"), ("d", "ignored")],
                                    "k string, s string")
    out = {r["k"]: (r["n"], r["s"]) for r in rel.overlay(target, updates, "k", ["s"]).collect()}
    assert out == {"a": (1, None), "b": (2, "y"), "c": (3, "z")}
    keys = spark.createDataFrame([("b",), (None,)], "k string")
    assert sorted(r["k"] for r in rel.delete_keys(target, keys, ["k"]).collect()) == ["a", "c"]


def test_column_rules_and_flags(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "22")], "k string, v string")
    assert rel.ensure_column(df, "w", T.IntegerType()).schema["w"].dataType == T.IntegerType()
    assert rel.ensure_column(df, "v", T.IntegerType()).schema["v"].dataType == T.IntegerType()
    ok, bad = rel.enforce_lengths(df, {"v": 1})
    assert [r["k"] for r in ok.collect()] == ["a"]
    assert [r["reason"] for r in bad.collect()] == ["v longer than 1"]
    keys = spark.createDataFrame([("a",), ("a",)], "k string")
    flags = {r["k"]: r["seen"] for r in rel.exists_flags(df, keys, "k", "seen").collect()}
    assert flags == {"a": True, "b": False}


def test_positions_within_groups_with_nulls(spark):
    rows = [(g, i) for g in ["x", None, "y"] for i in range(25)]
    df = spark.createDataFrame(rows, "g string, i int")
    out = with_positions(df, ["i"], ["g"], partitions=7).collect()
    for r in out:
        assert r["pos"] == r["i"]
    assert len(out) == len(rows)


def test_page_beyond_end_is_empty(spark):
    df = spark.createDataFrame([(f"p{i}",) for i in range(10)], "k string")
    assert rel.page(df, "k", 4, 2).count() == 2
    assert rel.page(df, "k", 4, 3).count() == 0


def test_top_n_per_group_partial_limit_in_plan(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), "id")
    out = rel.top_n_per_group(df, ["g"], [F.desc("id")], 2)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert out.count() == 6


def test_small_column_functions(spark):
    from shelfwise.functions.columns import combined_score, contains_any
    df = spark.createDataFrame([(0.123456789, None, "A Prat and a NERK"),
                                (0.5, 0.25, None)], "s double, t double, x string")
    got = df.select(combined_score("s", "t").alias("c"),
                    contains_any("x", ["nerk", "prat", "zzz"]).alias("m")).collect()
    assert got[0]["c"] == 0.12345679 and got[1]["c"] == 0.75
    assert list(got[0]["m"]) == ["nerk", "prat"] and list(got[1]["m"]) == []


def test_exclusion_scopes_and_titles(spark):
    from shelfwise.operators import recommend as rec
    cands = spark.createDataFrame([("u1", "p1"), ("u1", "p2"), ("u2", "p1"), ("u2", "p3")],
                                  "user_id string, neighbour_id string")
    ratings = spark.createDataFrame([(1, "u1", "p1", 3.0, False), (2, "u3", "p3", 1.0, None),
                                     (3, "u2", None, 1.0, None)],
                                    "review_id long, user_id string, parent_asin string, "
                                    "rating double, favorite boolean")
    mine = sorted(map(tuple, rec.exclude_rated(cands, ratings, "user").collect()))
    anyone = sorted(map(tuple, rec.exclude_rated(cands, ratings, "anyone").collect()))
    assert mine == [("u1", "p2"), ("u2", "p1"), ("u2", "p3")]
    assert anyone == [("u1", "p2")]
    products = spark.createDataFrame([("p1", "One"), ("p2", None)], "productid string, title string")
    titled = sorted(map(tuple, rec.with_titles(cands, products).select(
        "user_id", "neighbour_id", "title").collect()), key=str)
    assert titled == sorted([("u1", "p1", "One"), ("u1", "p2", None), ("u2", "p1", "One")], key=str)


def test_trust_base_weight(spark):
    from shelfwise.operators import sentiment as sent
    reviews = spark.createDataFrame([("P", "a", 0), ("P", "b", 2)],
                                    "parent_asin string, user_id string, helpful_vote int")
    for c in ["rating", "title", "text", "images", "asin", "ts", "verified_purchase"]:
        reviews = reviews.withColumn(c, F.lit(None))
    sents = spark.createDataFrame([("P", "a", 1.0), ("P", "b", 1.0)],
                                  "product_id string, user_id string, sentiment_score double")
    # w = 3: ((0/2 + 3)/4 + (2/2 + 3)/4) / 2 = (0.75 + 1.0) / 2
    got = sent.trust_scores(reviews, sents, base_weight=3.0).first()["trust_score"]
    assert got == 0.875


def test_missing_declared_column_reads_as_nulls(spark, base):
    import tempfile
    from shelfwise.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{base}/products.parquet").drop("summary").write.parquet(
        f"{folder}/products.parquet")
    df = read_table(spark, folder, "products")
    assert "summary" in df.columns and df.filter(F.col("summary").isNotNull()).count() == 0
