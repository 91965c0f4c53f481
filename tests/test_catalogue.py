"""Catalogue jobs against SQL, plus the laws of each stage."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalogue as cat
from shelfwise.plans import catalogue as P
from tests.conftest import assert_same_rows

CASES = [
    (P.load_blocked_phrases, P.LOAD_BLOCKED_PHRASES_SQL),
    (P.flag_inappropriate_products, P.FLAG_INAPPROPRIATE_PRODUCTS_SQL),
    (P.purge_inappropriate_products, P.PURGE_INAPPROPRIATE_PRODUCTS_SQL),
    (P.extract_main_image, P.EXTRACT_MAIN_IMAGE_SQL),
    (P.fill_descriptions, P.FILL_DESCRIPTIONS_SQL),
    (P.fill_summaries, P.FILL_SUMMARIES_SQL),
    (P.pending_products, P.PENDING_PRODUCTS_SQL),
    (P.split_summary_on_emoji, P.SPLIT_SUMMARY_ON_EMOJI_SQL),
    (P.image_locations, P.IMAGE_LOCATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalogue_job_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalogue_job_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_main_image_cases(spark):
    rows = [("a", '[{"thumb": "t", "large": "L", "hi_res": "H"}]'),
            ("b", '[{"large": "L", "hi_res": null}]'),
            ("c", "[]"), ("d", "http://x/y.jpg"), ("e", None),
            ("f", '[{"thumb": "t"}]'), ("g", "{not json")]
    df = spark.createDataFrame(rows, "productid string, image string")
    got = {r[0]: (r[1], r[2]) for r in cat.extract_main_image(df).collect()}
    assert got == {"a": ("H", True), "b": ("L", True), "c": ("[]", False),
                   "d": ("http://x/y.jpg", False), "e": (None, False),
                   "f": (None, True), "g": ("{not json", False)}


def test_phrase_matching_inside_words_and_case(spark):
    products = spark.createDataFrame(
        [("p1", "Super PRATfall", None, None, "[]"), ("p2", None, None, None, None),
         ("p3", "fine", "Nerk Toys", "x", "[]")],
        "productid string, title string, store string, original_description string, "
        "original_features string")
    phrases = cat.normalise_phrases(spark.createDataFrame(
        [(" prat ",), ("NERK\t",), ("",), ("   ",), ("prat",)], "phrase string"))
    got = {r[0]: (r[1], list(r[2])) for r in cat.flag_inappropriate(products, phrases).collect()}
    assert got == {"p1": (True, ["prat"]), "p2": (False, []), "p3": (True, ["nerk"])}
    empty = spark.createDataFrame([], "phrase string")
    kept, _ = cat.purge_inappropriate(products, empty)
    assert kept.count() == 3


def test_long_phrase_lists_are_matched_alike(spark, base):
    products = spark.read.parquet(f"{base}/products.parquet")
    phrases = cat.normalise_phrases(spark.read.parquet(f"{base}/blocked_phrases.parquet"))
    more = spark.range(6000).select(F.concat(F.lit("no such phrase "), "id").alias("phrase"))
    found = [cat.flag_inappropriate(products, p) for p in (phrases, phrases.union(more))]
    assert found[0].exceptAll(found[1]).count() == found[1].exceptAll(found[0]).count() == 0


def test_main_image_needs_a_whole_list_and_strings(spark):
    cases = {
        None: None, "[]": "[]", "http://x/y.jpg": "http://x/y.jpg", '{"hi_res": "h"}': '{"hi_res": "h"}',
        '[{"hi_res": "h", "large": "l"}]': "h", '\n [{"hi_res": null, "large": "l"}, 3] ': "l",
        '[{"hi_res": true, "large": "l"}]': "l", '[{"hi_res": {"a": "h"}, "large": "l"}]': "l", '[{"large": 5}]': None,
    }
    for text in ('[{"hi_res": "x"}] junk', '[{"hi_res": "x"}], 1', '[{"hi_res": "x"}]]', '[{"hi_res": "x"}]} 1', '["x"]', '[{"hi_res": "x"}'):
        cases[text] = text  # stays as it was
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(cases)], "productid string, image string")
    got = {int(r.productid): r.image for r in cat.extract_main_image(rows).collect()}
    assert got == dict(enumerate(cases.values()))


def test_prompts_and_completer(spark, base):
    prompts = P.build_text_prompts(spark, base)
    pending = P.pending_products(spark, base)
    n = pending.agg(F.sum(F.col("needs_description").cast("int") +
                          F.col("needs_summary").cast("int"))).first()[0]
    assert prompts.count() == n
    replies = P.complete_product_text(spark, base)
    assert replies.count() == n


def test_catalogue_refresh_reads_products_once(spark, base):
    plan = P.catalogue_refresh(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [productid#") == 3  # the products, and the replies for each field
