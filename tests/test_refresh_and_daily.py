"""Neighbour upkeep, the daily job, popular products and model comparison."""

import math
import random
import tempfile
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.operators import evaluate
from shelfwise.operators import ratings as rt
from shelfwise.operators.disguise import flag_disguised
from shelfwise.operators.vectors import product_neighbours
from shelfwise.plans import catalogue, events, recommend
from shelfwise.plans.daily import run_daily_recommendations
from tests.conftest import assert_same_rows

ITEMS = "id string, vec array<double>"


def _lists(df):
    return sorted((r.productid, r.rank, r.neighbour_id, round(r.similarity_score, 7)) for r in df.collect())


def test_daily_run(spark, base, odd):
    for folder in (base, odd):
        root = tempfile.mkdtemp(prefix="daily-")
        paths = run_daily_recommendations(spark, folder, root, "monday")
        tables = {name: spark.read.parquet(path) for name, path in paths.items()}
        recs = tables["recommendations"].collect()
        accounts = {r.user_id for r in tables["accounts"].collect()}
        old = {r.user_id for r in spark.read.parquet(f"{folder}/accounts.parquet").collect()}
        assert accounts > old
        rated = defaultdict(set)
        for r in tables["ratings"].where("parent_asin is not null").collect():
            rated[r.user_id].add(r.parent_asin)
        given = defaultdict(list)
        for r in recs:
            given[r.user_id].append(r)
        assert given.keys() <= accounts and accounts - given.keys() <= rated.keys()
        for user, rows in given.items():
            picked = {r.product_id for r in rows}
            assert len(picked) == len(rows) and not picked & rated.get(user, set())
            assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
            assert {r.source for r in rows} == {"personal" if user in rated else "cold_start"}
            assert user in rated or (len(rows) == 8 and all(r.score is None for r in rows))
        requests = spark.read.parquet(f"{folder}/rating_requests.parquet")
        refused = {r.request_id for r in rt.refused_requests(requests, spark.read.parquet(f"{folder}/ratings.parquet")).collect()}
        assert {r.request_id for r in tables["refused"].collect()} == refused
        assert tables["quarantine"].count() == requests.where("parent_asin is null").count()
        assert run_daily_recommendations(spark, folder, root, "monday") == paths  # nothing is done twice


def test_comparison_equals_sql(spark, base, odd):
    for folder in (base, odd):
        assert_same_rows(recommend.compare_recommenders(spark, folder), folder, recommend.COMPARE_RECOMMENDERS_SQL)


def test_hold_out(spark):
    rows = [(1, "a", "x", 5.0), (2, "a", "y", 3.0), (3, "a", "x", 1.0), (4, "b", "x", 5.0), (5, "b", None, 5.0), (6, "c", "x", None), (7, "c", "y", 4.0),
            (8, "d", "x", 1.0), (9, "d", "y", 2.0)]
    held, history = evaluate.hold_out(spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string, rating double"))
    assert sorted(map(tuple, held.collect())) == [("a", "x"), ("c", "y")]
    assert sorted(r.review_id for r in history.join(held.select("user_id"), "user_id").collect()) == [2, 6]


def test_trusted_products_come_up_more_often(spark, base):
    everything = recommend.trust_weighted_cold_start(spark, base, 10_000, 1)
    mean, n = everything.agg(F.avg("trust_score"), F.count("*")).first()
    draws = [recommend.trust_weighted_cold_start(spark, base, n // 4, seed).agg(F.avg("trust_score")).first()[0] for seed in range(4)]
    assert sum(draws) / 4 > mean and len(set(draws)) == 4


def test_sliding_rate(spark, base, odd):
    for folder in (base, odd):
        found = events.sliding_recommendation_rate(spark, folder)
        assert_same_rows(found, folder, events.SLIDING_RECOMMENDATION_RATE_SQL)
        whole = found.where("unix_seconds(window_end) % 300 = 0")
        assert sorted(map(str, whole.collect())) == sorted(map(str, events.recommendation_rate_5m(spark, folder).collect()))


def test_latency_from_hourly_summaries(spark, base, odd):
    for folder in (base, odd):
        values = defaultdict(list)
        for r in spark.read.parquet(f"{folder}/api_events.parquet").where("kind = 'request' and latency_s is not null").dropDuplicates(
                ["event_id"]).select("endpoint", F.date_format("ts", "yyyy-MM-dd").alias("day"), "latency_s").collect():
            for period in (r.day, "all"):
                values[r.endpoint, period].append(r.latency_s)
        found = {(r.endpoint, r.period): r for r in events.latency_rollup(spark, folder).collect()}
        assert found.keys() == values.keys()
        for key, row in found.items():
            seen, n = sorted(values[key]), len(values[key])
            assert row.requests == n
            for q, value in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
                assert any(math.fabs(i + 1 - q * n) <= 0.01 * n + 1 for i, v in enumerate(seen) if v == value)


LOOKS = dict(zip("01l34@5$7аеіорсух", "oiieaasst" + "aeiopcyx", strict=True))


def _words(text):
    wide = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text)
    plain = "".join(c for c in unicodedata.normalize("NFD", wide.lower()) if not unicodedata.category(c).startswith("M"))
    folded = "".join(LOOKS.get(c, c) for c in plain if c not in "­​‌‍⁠﻿")
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in folded).split()


def _found(texts, phrases):
    out = []
    for phrase in phrases:
        want = _words(phrase)
        if want and any(want == have[i:i + len(want)] for t in texts if t is not None for have in [_words(t)] for i in range(len(have))):
            out.append(phrase)
    return sorted(out)


def test_disguised_words(spark, base, odd):
    # invented words and listings, made up for the test
    rows = [(1, "Big $NÄRK1Ë toy", None), (2, "snarkles", "s n a r k l e"), (3, "ｓｎａｒｋｌｅ", None), (4, "сnаrk snar​kle", None), (5, None, None),
            (6, "very", "bad"), (7, "VERY--b4d thing", None), (8, "", "unvery bad"), (9, "ѕnarkle İl", None), (1, "very b@d", "snarkle")]
    phrases = ["snarkle", "very bad", "!!", "bad thing", "iİ"]
    found = flag_disguised(spark.createDataFrame(rows, "id long, a string, b string").where("id <> 1"), "id", ["a", "b"],
                           spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    assert sorted((r.id, r.flagged, r.matched) for r in found.collect()) == sorted(
        (i, bool(m), m) for i, *texts in rows if i != 1 for m in [_found(texts, phrases)])
    for folder in (base, odd):
        listed = [r.phrase for r in catalogue.load_blocked_phrases(spark, folder).collect()]
        listings = {r.listing_id: r[1:] for r in spark.read.parquet(f"{folder}/new_listings.parquet").select(
            "listing_id", "title", "store", "original_description", "original_features").collect()}
        found = catalogue.flag_disguised_words(spark, folder).collect()
        assert len(found) == len(listings) and any(r.flagged for r in found)
        assert all((r.matched, r.flagged) == (m, bool(m)) for r in found for m in [_found(listings[r.listing_id], listed)])
