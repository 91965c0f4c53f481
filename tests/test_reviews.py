"""Sentiment, trust score and review work-list jobs against SQL and laws."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sentiment as sent
from shelfwise.plans import reviews as P
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (P.sentiment_from_logits, P.SENTIMENT_FROM_LOGITS_SQL),
    (P.review_sentiments, P.REVIEW_SENTIMENTS_SQL),
    (P.trust_scores, P.TRUST_SCORES_SQL),
    (P.trust_scores_fanout, P.TRUST_SCORES_FANOUT_SQL),
    (P.unscored_reviews, P.UNSCORED_REVIEWS_SQL),
    (P.table_counts, P.TABLE_COUNTS_SQL),
    (P.reviewed_product_ids, P.REVIEWED_PRODUCT_IDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_job_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_job_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_trust_edge_cases(spark):
    reviews = spark.createDataFrame(
        [("P1", "u1", 0), ("P1", "u2", 0),          # all votes zero -> 0.0
         ("P2", "u1", None), ("P2", "u2", 4),       # null vote counts as 0
         ("P3", "u1", 3),                            # no sentiment -> absent
         ("P4", "u1", 2), ("P4", "u1", 2)],          # exact repeat counts once
        "parent_asin string, user_id string, helpful_vote int")
    for c in ["rating", "title", "text", "images", "asin", "ts", "verified_purchase"]:
        reviews = reviews.withColumn(c, F.lit(None))
    sents = spark.createDataFrame(
        [("P1", "u1", 0.5), ("P1", "u2", -0.5), ("P2", "u1", 1.0), ("P2", "u2", 0.5),
         ("P4", "u1", 0.25)], "product_id string, user_id string, sentiment_score double")
    got = {r["product_id"]: r for r in sent.trust_scores(reviews, sents).collect()}
    assert got["P1"]["trust_score"] == 0.0
    # P2: m = 4; (1.0*(0/4+1)/2 + 0.5*(4/4+1)/2) / 2 = (0.5 + 0.5) / 2
    assert got["P2"]["trust_score"] == pytest.approx(0.5)
    assert "P3" not in got
    assert got["P4"]["scored_reviews"] == 1 and got["P4"]["trust_score"] == 0.25


def test_sentiment_laws(spark, base):
    df = P.sentiment_from_logits(spark, base)
    bad = df.filter((F.abs(F.col("p_neg") + F.col("p_neu") + F.col("p_pos") - 1) > 1e-9)
                    | (F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1))
    assert bad.count() == 0
    logits = spark.read.parquet(f"{base}/review_logits.parquet")
    shifted = logits.select("product_id", "user_id", *[(F.col(c) + 7.5).alias(c) for c in
                                                       ["logit_neg", "logit_neu", "logit_pos"]])
    a = sorted(r[0] for r in sent.logit_sentiments(logits).select("sentiment_score").collect())
    b = sorted(r[0] for r in sent.logit_sentiments(shifted).select("sentiment_score").collect())
    assert a == pytest.approx(b, abs=1e-8)


def test_approx_reviewers_error_bound(spark, base):
    got = {r[0]: (r[1], r[2]) for r in P.approx_reviewers_per_product(spark, base).collect()}
    _, rows = duck_rows(base, "SELECT parent_asin, count(DISTINCT user_id), count(*) "
                              "FROM reviews GROUP BY 1")
    assert len(rows) == len(got)
    for key, true, n in rows:
        est, rows_n = got[key]
        assert rows_n == n
        assert abs(est - true) <= max(2, 0.05 * true)


def test_refresh_sentiments_keeps_stored_and_adds_pending(spark, base):
    logits = spark.read.parquet(f"{base}/review_logits.parquet")
    cut = F.lit("2026-02-15 00:00:00").cast("timestamp")
    stored = sent.pair_sentiments(logits.filter(F.col("scored_at") < cut)).drop("review_count")
    reviews = spark.read.parquet(f"{base}/reviews.parquet")
    out = sent.refresh_sentiments(reviews, logits.filter(F.col("scored_at") >= cut), stored)
    assert out.groupBy("product_id", "user_id").count().filter("count > 1").count() == 0
    assert out.filter("origin = 'stored'").count() == stored.count()
    again = sent.refresh_sentiments(reviews, logits.filter(F.col("scored_at") >= cut),
                                    out.drop("origin"))
    assert again.filter("origin = 'new'").count() == 0
