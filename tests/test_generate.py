"""Concept parsing, new product rows, prompts and completer calls."""

import tempfile

from pyspark.sql import functions as F

from shelfwise.operators import generate as gen
from shelfwise.plans import generate as P
from tests.conftest import assert_same_rows


def test_parse_concepts_matches_sql(spark, base, odd):
    assert_same_rows(P.parse_concepts(spark, base), base, P.PARSE_CONCEPTS_SQL)
    assert_same_rows(P.parse_concepts(spark, odd), odd, P.PARSE_CONCEPTS_SQL)


def test_parse_edge_replies(spark):
    # replies made up for the test
    rows = [("u1", 1, "intro @@@  Title  \n@@@ Sum @@@ Desc @@@ extra"),
            ("u2", 1, "I cannot help with that."),
            ("u3", 1, "@@@ Only title"),
            ("u4", 1, "@@@@@@ two markers")]
    df = spark.createDataFrame(rows, "user_id string, attempt int, reply string").withColumn(
        "created_at", F.current_timestamp())
    got = {r[0]: (r[3], r[4], r[5]) for r in gen.parse_concepts(df).collect()}
    assert got == {"u1": ("Title", "Sum", "Desc"), "u2": ("", "", ""),
                   "u3": ("Only title", "", ""), "u4": ("", "two markers", "")}


def test_new_products_rows_and_ids(spark, base):
    rows = P.new_products(spark, base)
    assert_same_rows(rows.drop("productid"), base, P.NEW_PRODUCTS_ROWS_SQL)
    ids = [r[0] for r in rows.select("productid").collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 12 for i in ids)


def test_length_limits_reject_not_cut(spark):
    parsed = spark.createDataFrame(
        [("u1", 1, "T", "s" * 1024, "d" * 2048), ("u2", 1, "T", "s" * 1025, "d"),
         ("u3", 1, "T", "s", "d" * 2049), ("u4", 1, "", "s", "d")],
        "user_id string, attempt int, title string, summary string, description string"
    ).withColumn("created_at", F.current_timestamp())
    ok, bad = gen.new_products(parsed)
    assert [r[0] for r in ok.select("user_id").collect()] == ["u1"]
    assert sorted(r[0] for r in bad.select("user_id").collect()) == ["u2", "u3"]


def test_run_new_products_appends(spark, base):
    root = tempfile.mkdtemp(prefix="generated-")
    replies = spark.read.parquet(f"{base}/concept_replies.parquet")
    first = P.run_new_products(spark, replies, f"{root}/table", f"{root}/rejected")
    second = P.run_new_products(spark, replies, f"{root}/table", f"{root}/rejected2")
    assert second["appended"] == first["appended"] > 0
    ids = [r[0] for r in spark.read.parquet(f"{root}/table").select("productid").collect()]
    assert len(ids) == len(set(ids)) == 2 * first["appended"]


def test_prompts_and_concepts(spark, base):
    prompts = P.concept_prompts(spark, base).collect()
    assert prompts and all(len(r["domains"].split(", ")) == 4 for r in prompts)
    known = {r[0] for r in spark.read.parquet(f"{base}/products.parquet").select("main_category").collect()}
    assert all(len(set(r["domains"].split(", ")) & known) == 4 for r in prompts)
    again = P.concept_prompts(spark, base).collect()
    assert {(r[0], r[1]) for r in prompts} == {(r[0], r[1]) for r in again}
    replies = P.generate_product_concepts(spark, base)
    parsed = gen.parse_concepts(replies)
    assert parsed.filter(F.col("title") == "").count() == 0
    assert replies.count() == len(prompts)
